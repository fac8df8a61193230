"""Detect benchmark contamination in documents, including copies with a few word-level edits.

Items and item-sized document windows are hashed to LSH keys by :mod:`tallywell.llm.cgk`. When a
window shares a key with an item, the candidate is verified by its exact edit distance to the
surrounding words. Matching ignores case, punctuation and whitespace.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from tallywell.llm import cgk, frames
from tallywell.llm.blocks import (
    TextBlock,
    block_slices,
    differs_from_previous,
    expand_counts,
    runs,
)
from tallywell.llm.frames import DOCUMENT_KEY_COLUMNS, write_intermediate

_MATCH_COLUMNS = (*DOCUMENT_KEY_COLUMNS, "item_id", "edit_distance", "end_word")
_MATCH_SCHEMA = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
# In scripts that are written without spaces, each character counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# The item indices in one bucket, and the offsets of a text's windows that hash to it.
_Hit = tuple[np.ndarray, list[int]]


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and search settings for contamination detection.

    A passage matches an item if their word-level edit distance is at most ``edit_rate`` times the
    item's length. Exact copies are always found; copies with the maximum allowed edits at random
    positions are found with a probability of at least ``recall``. Items with fewer than
    ``min_words`` words are too generic to indicate contamination and never match.
    """

    edit_rate: float = 0.15
    recall: float = 0.95
    min_words: int = 8
    seed: int = 0
    # The benchmark is broadcast in chunks of this many characters, with one corpus scan per chunk.
    part_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if not (0 <= self.edit_rate < 1 and 0 < self.recall < 1 and self.min_words > 0):
            raise ValueError(f"Invalid {self}")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``(doc_id, text_hash, item_id, edit_distance, end_word)`` per document-item match.

    ``benchmark`` has an integer ``item_id`` and a ``text``. ``end_word`` is the exclusive end word
    offset of the closest passage, with ties going to the first. Texts are never truncated or
    shuffled. Null and empty texts never match, and null ids are preserved. Duplicate documents
    produce duplicate matches, while benchmark rows are deduplicated. Extra columns are ignored,
    and the result is empty if either input is empty.
    """
    corpus = frames.select_id_and_text(docs).withColumns(frames.document_key())
    schemes: dict[int, cgk.EmbeddingScheme] = {}
    match_dfs = []
    for ids, texts in _split_benchmark(benchmark, config.part_chars):
        symbols, lengths = _words(pa.array(texts, pa.string()))
        widths = np.array(
            [cgk.window_width(n) if n >= config.min_words else 0 for n in lengths]
        )
        for width in set(widths.tolist()) - {0, *schemes}:
            schemes[width] = cgk.calibrate_scheme(
                width, config.edit_rate, config.recall, config.seed
            )
        broadcast_chunk = docs.sparkSession.sparkContext.broadcast(
            (ids, symbols, lengths, widths)
        )
        scan = partial(_scan_batches, broadcast_chunk, dict(schemes), config.edit_rate)
        match_dfs.append(corpus.mapInArrow(scan, _MATCH_SCHEMA))
    if not match_dfs:
        return docs.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    return reduce(DataFrame.union, match_dfs)


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, closest_item, edit_distance)`` for every document.

    Results are aggregated by ``doc_id``, with all null ids grouped into one row.
    """
    matches_and_ids = find_contamination(docs, benchmark, config).unionByName(
        docs.select("doc_id"), True
    )
    match_sort_key = when(
        isnotnull("edit_distance"), struct("edit_distance", "item_id")
    )
    return matches_and_ids.groupBy("doc_id").agg(
        (count("edit_distance") > 0).alias("contaminated"),
        count("edit_distance").alias("n_items"),
        F.min(match_sort_key)["item_id"].alias("closest_item"),
        F.min("edit_distance").alias("edit_distance"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. Rows sharing an id are checked separately."""
    contaminated_keys = write_intermediate(
        find_contamination(docs, benchmark, config)
        .select(*DOCUMENT_KEY_COLUMNS)
        .distinct()
    )
    keyed_docs = frames.add_working_columns(docs, **frames.document_key())
    return frames.restore_columns(
        frames.broadcast_or_salted_join(
            keyed_docs, contaminated_keys, DOCUMENT_KEY_COLUMNS, "anti"
        ),
        docs,
    )


def find_closest_passage(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``item``.

    Uses Myers' bit-parallel algorithm (1999): ``vertical_pos`` and ``vertical_neg`` encode the
    +1 and -1 deltas down one column of the dynamic programming matrix.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(item):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << len(item) - 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(item)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            ((match_or_neg & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_or_neg
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        best = min(best, (distance, end))
        if not distance:
            break
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & full_mask
        vertical_pos = (
            (horizontal_neg << 1) | ~((horizontal_pos << 1) | diagonal_zero)
        ) & full_mask
    return best


def _split_benchmark(
    benchmark: DataFrame, max_chars: int
) -> Iterator[tuple[list, list]]:
    """Yield item ids and texts in chunks. Only a single-item chunk can exceed ``max_chars``."""
    items = benchmark.select(col("item_id").cast("bigint"), col("text").cast("string"))
    ids, texts, n_chars = [], [], 0
    for item_id, text in write_intermediate(
        items.filter("text <> ''").distinct()
    ).toLocalIterator():
        if ids and n_chars + len(text) > max_chars:
            yield ids, texts
            ids, texts, n_chars = [], [], 0
        ids.append(item_id)
        texts.append(text)
        n_chars += len(text)
    if ids:
        yield ids, texts


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the case-folded word hashes and each text's word count."""
    normalized = pc.utf8_lower(texts)
    for letter, replacement in (("ß", "ss"), ("ς", "σ")):
        normalized = pc.replace_substring_regex(normalized, letter, replacement)
    normalized = pc.replace_substring_regex(
        normalized,
        f"({_UNSPACED_SCRIPT_PATTERN})|{_NON_ASCII_SEPARATOR_PATTERN}",
        r" \1 ",
    )
    block = TextBlock(normalized)
    starts, ends = runs(_IS_WORD_BYTE.take(block.data))
    return block.hashes(starts, ends), np.diff(np.searchsorted(starts, block.bounds))


@dataclass(frozen=True)
class _BenchmarkChunk:
    """A chunk of tokenized benchmark items. Items that are too short have a window width of 0."""

    ids: list[int | None]
    symbols: np.ndarray
    lengths: np.ndarray
    widths: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def words(self, item_index: int) -> list[int]:
        return self.symbols[self.starts[item_index] :][
            : self.lengths[item_index]
        ].tolist()

    def absent_words(self, item_indices: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Count each item's words that are absent from ``text``, a lower bound on edit distance."""
        word_to_item, word_offsets = expand_counts(self.lengths[item_indices])
        item_words = self.symbols[
            self.starts[item_indices[word_to_item]] + word_offsets
        ]
        sorted_text = np.sort(text)
        absent = (
            sorted_text.take(sorted_text.searchsorted(item_words), mode="clip")
            != item_words
        )
        return np.bincount(word_to_item[absent], minlength=len(item_indices))


class _HashTable:
    """Sorted keys and their items, with a bitmap prefilter that rejects most missing keys.

    (key, item) pairs are deduplicated, so a window repeated within an item is stored once.
    """

    def __init__(self, keys: np.ndarray, items: np.ndarray) -> None:
        order = np.lexsort((items, keys))
        order = order[
            differs_from_previous(keys[order]) | differs_from_previous(items[order])
        ]
        self.keys = keys[order]
        self.items = items[order].astype(np.int32)
        bits = max(17, len(keys).bit_length() + 3)
        self.shift = np.uint64(64 - bits)
        self.present = np.zeros(1 << bits, bool)
        self.present[keys >> self.shift] = True

    def buckets(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of the query keys that are found, and their ranges in ``items``."""
        candidates = np.flatnonzero(
            self.present.take((keys >> self.shift).view(np.int64))
        )
        starts, ends = (
            np.searchsorted(self.keys, keys[candidates], side)
            for side in ("left", "right")
        )
        found = starts < ends
        return candidates[found], starts[found], ends[found]


class _WindowIndex:
    """An LSH index over all items that use one window width."""

    def __init__(self, chunk: _BenchmarkChunk, scheme: cgk.EmbeddingScheme) -> None:
        self.scheme = scheme
        item_indices, offsets = scheme.windows(
            chunk.lengths * (chunk.widths == scheme.width), 1
        )
        starts = chunk.starts[item_indices] + offsets
        self.tables = [
            _HashTable(keys, item_indices)
            for keys in scheme.keys(chunk.symbols, starts)
        ]

    def collisions(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, _Hit]]:
        """Yield (text index, hit) per matched bucket, without copying or cross-joining items."""
        text_indices, offsets = self.scheme.windows(lengths, self.scheme.stride)
        starts = (np.cumsum(lengths) - lengths)[text_indices] + offsets
        for table, keys in zip(self.tables, self.scheme.keys(symbols, starts)):
            windows, bucket_starts, bucket_ends = table.buckets(keys)
            buckets = zip(
                text_indices[windows].tolist(),
                bucket_starts.tolist(),
                bucket_ends.tolist(),
            )
            offsets_by_bucket = defaultdict(list)
            for bucket, offset in zip(buckets, offsets[windows].tolist()):
                offsets_by_bucket[bucket].append(offset)
            for (text_index, start, end), hit_offsets in offsets_by_bucket.items():
                yield text_index, (table.items[start:end], hit_offsets)


def _scan_batches(
    shared: Broadcast,
    schemes: Mapping[int, cgk.EmbeddingScheme],
    edit_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk = _BenchmarkChunk(*shared.value)
    indexes = [
        _WindowIndex(chunk, schemes[width])
        for width in set(chunk.widths.tolist()) - {0}
    ]
    max_edits = np.array(
        [cgk.allowed_edits(length, edit_rate) for length in chunk.lengths]
    )
    for batch in batches:
        for block_slice in block_slices(batch["text"]):
            rows = batch[block_slice]
            symbols, lengths = _words(rows["text"])
            hits = defaultdict(list)
            for index in indexes:
                for text_index, hit in index.collisions(symbols, lengths):
                    hits[text_index].append(hit)

            ends, matches = np.cumsum(lengths), []
            for text_index in hits:
                words = symbols[
                    ends[text_index] - lengths[text_index] : ends[text_index]
                ]
                matches += [
                    (text_index, *match)
                    for match in _match_candidates(
                        chunk, max_edits, words, hits[text_index]
                    )
                ]
            if matches:
                text_indices, *match_columns = (
                    pa.array(column, pa.int64()) for column in zip(*matches)
                )
                key_columns = [
                    rows[name].take(text_indices) for name in DOCUMENT_KEY_COLUMNS
                ]
                yield pa.record_batch([*key_columns, *match_columns], _MATCH_COLUMNS)


def _match_candidates(
    chunk: _BenchmarkChunk,
    max_edits: np.ndarray,
    words: np.ndarray,
    hits: Sequence[_Hit],
) -> Iterator[tuple[int | None, int, int]]:
    """Verify one text's candidates and yield ``(item_id, edit_distance, end_word)`` per match.

    Thousands of items may share a prompt, and therefore a bucket. Counting their absent words
    prunes most of them cheaply, without dropping any that are within their edit limit.
    """
    is_candidate = np.zeros(len(max_edits), bool)
    for bucket, _ in hits:
        is_candidate[bucket] = True
    candidates = np.flatnonzero(is_candidate)
    is_candidate[candidates] = (
        chunk.absent_words(candidates, words) <= max_edits[candidates]
    )
    if not is_candidate.any():
        return
    offsets_by_item = defaultdict(list)
    for bucket, offsets in hits:
        for item_index in bucket[is_candidate[bucket]].tolist():
            offsets_by_item[item_index].append(offsets)
    for item_index, offset_lists in offsets_by_item.items():
        distance, end = _verify_candidate(
            chunk.words(item_index),
            words,
            sorted(set().union(*offset_lists)),
            max_edits[item_index],
        )
        if distance <= max_edits[item_index]:
            yield chunk.ids[item_index], distance, end


def _verify_candidate(
    item: list[int], words: np.ndarray, offsets: list[int], max_edits: int
) -> tuple[int, int]:
    """Find the closest passage near the sorted ``offsets``, merging overlaps to avoid rescans."""
    radius, regions = len(item) + max_edits, []
    for offset in offsets:
        if regions and offset - radius <= regions[-1][1]:
            regions[-1][1] = offset + radius
        else:
            regions.append([max(offset - radius, 0), offset + radius])
    passages = (
        (start, find_closest_passage(item, words[start:stop].tolist()))
        for start, stop in regions
    )
    return min((distance, start + end) for start, (distance, end) in passages)
