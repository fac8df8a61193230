"""Deduplicate sentence spans across a corpus, keeping the first occurrence of each."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from tallywell.llm import blocks, frames
from tallywell.llm.frames import DOCUMENT_KEY_COLUMNS
from tallywell.operators.joins import salted_lookup

_SPAN_SCHEMA = (
    "doc_id bigint, text_hash bigint, span bigint, start int, end int, seen boolean"
)
_STOPS, _CLOSERS = list(b".!?"), list(b"\"')]")
# Run-on sentences are split before each word whose hash is the minimum within this many words.
_LOCAL_MINIMUM_RADIUS = 2

# Concatenate the text outside the removed ranges. The outer lambda casts it to binary only once.
_REMAINING_TEXT_SQL = """
transform(array(cast(text AS binary)), bytes -> array_join(
    zip_with(
        array_prepend(cuts.end, 0), array_append(cuts.start, length(bytes)),
        (after, before) -> cast(substring(bytes, after + 1, greatest(before - after, 0)) AS string)
    ), ''
))[0]
"""


@dataclass(frozen=True)
class SpanConfig:
    """Minimum lengths for a repeated span to count as a duplicate rather than a chance match.

    A span needs ``sentences`` sentences and ``words`` words, or ``words_alone`` words in any number
    of sentences. A sentence ends at a newline, or at a word ending in ``.``, ``!`` or ``?`` and an
    optional closing quote or bracket. Words must match exactly; whitespace may differ.

    A sentence of ``run_on_words`` or more could contain an entire duplicate passage, so it is split
    by content-defined chunking. This gives a passage the same boundaries wherever it appears.
    """

    sentences: int = 3
    words: int = 20
    words_alone: int = 30
    run_on_words: int = 50

    def __post_init__(self) -> None:
        if min(self.sentences, self.words, self.words_alone, self.run_on_words) < 1:
            raise ValueError(f"Invalid {self}")


def find_repeated_spans(docs: DataFrame, rule: SpanConfig = SpanConfig()) -> DataFrame:
    """Return ``(doc_id, text_hash, start, end)`` byte ranges for spans that occurred earlier.

    Spans are the shortest sentence sequences that satisfy ``rule`` and start or end at each
    sentence; together they cover any longer duplicate passage. Occurrences are ordered by document
    id (nulls last), then text hash, then byte offset. Rows with the same id and text count as one
    document. Overlapping spans may be merged into one range.
    """
    corpus = frames.select_id_and_text(docs).withColumns(frames.document_key())
    spans = corpus.mapInArrow(partial(_extract_batch_spans, rule), _SPAN_SCHEMA)
    # Only the first occurrence in each batch needs a global rank. The rest are known duplicates and
    # are salted to avoid skew, so a very common span sends only one row per batch to its task.
    salt = when(col("seen"), F.hash(*DOCUMENT_KEY_COLUMNS, "start")).otherwise(0)
    span_window = Window.partitionBy("span", salt)
    rank = F.rank().over(
        span_window.orderBy(asc_nulls_last("doc_id"), "text_hash", "start")
    )
    duplicates = spans.withColumn("place", rank).filter("seen OR place > 1")
    return duplicates.select(*DOCUMENT_KEY_COLUMNS, "start", "end")


def remove_repeated_spans(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove duplicate spans from each row's ``text`` and add a ``removed_bytes`` column.

    Sentences are removed with their trailing whitespace. Texts without duplicates are unchanged,
    including null, empty and very long ones; a later copy of an entire text becomes empty. Rows
    with the same id and text get the same result. An existing ``removed_bytes`` column is
    overwritten and other columns are preserved. Empty input gives empty output.
    """
    # No span is strictly contained in another, so sorting by start also sorts by end.
    sorted_ranges = sort_array(collect_set(struct("start", "end"))).alias("cuts")
    ranges_by_doc = frames.write_intermediate(
        find_repeated_spans(docs, rule)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sorted_ranges)
    )
    df = frames.add_working_columns(
        docs, **frames.document_key(), text=col("text").cast("string")
    )
    remaining_text = when(isnull("cuts"), col("text")).otherwise(
        expr(_REMAINING_TEXT_SQL)
    )
    # The ranges grow with the corpus, so use a sort-merge join at every scale and never broadcast.
    df = salted_lookup(
        df, ranges_by_doc.hint("merge"), DOCUMENT_KEY_COLUMNS, "left"
    ).withColumn("rest", remaining_text)
    removed_bytes = coalesce(octet_length("text") - octet_length("rest"), lit(0))
    return frames.restore_columns(
        df, docs, text=col("rest"), removed_bytes=removed_bytes.cast("bigint")
    )


def _extract_batch_spans(
    rule: SpanConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's spans, setting ``seen`` on those that occur earlier in the same batch."""
    for batch in filter(len, batches):
        indexed_keys = pa.table(batch.select(DOCUMENT_KEY_COLUMNS)).append_column(
            "row", [np.arange(len(batch))]
        )
        distinct_keys = indexed_keys.group_by(
            list(DOCUMENT_KEY_COLUMNS), use_threads=False
        ).aggregate([("row", "min")])
        sorted_keys = distinct_keys.sort_by(
            [(name, "ascending") for name in DOCUMENT_KEY_COLUMNS]
        )
        batch = batch.take(sorted_keys["row_min"].combine_chunks())

        block_spans = [
            _extract_spans(batch["text"], row_slice, rule)
            for row_slice in blocks.block_slices(batch["text"])
        ]
        row_indices, hashes, starts, ends = map(np.concatenate, zip(*block_spans))
        seen = np.ones(len(hashes), bool)
        seen[np.unique(hashes, return_index=True)[1]] = False
        # Merge overlapping known duplicates into one range before the shuffle.
        is_range_start = blocks.differs_from_previous(row_indices) | ~seen
        is_range_start[1:] |= ~seen[:-1] | (starts[1:] > ends[:-1])
        row_indices, hashes, starts, seen = (
            column[is_range_start] for column in (row_indices, hashes, starts, seen)
        )
        ends = ends[np.roll(is_range_start, -1)]
        doc_keys = {
            name: pc.take(batch[name], row_indices) for name in DOCUMENT_KEY_COLUMNS
        }
        offsets = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
        yield pa.record_batch(
            {**doc_keys, "span": hashes.view(np.int64), **offsets, "seen": seen}
        )


def _extract_spans(
    texts: pa.Array, row_slice: slice, rule: SpanConfig
) -> tuple[np.ndarray, ...]:
    """Return the row index, hash and byte range of each span in a slice, in document order."""
    block = blocks.TextBlock(texts[row_slice])
    starts, word_counts, hashes = _split_sentences(block, rule)
    text_indices = block.owners(starts)
    n_sentences = len(starts)
    ends = np.minimum(
        np.append(starts[1:], len(block.data)), block.bounds[text_indices + 1] - 1
    )

    sentence_indices = np.arange(n_sentences)
    first = np.concatenate(
        [sentence_indices, n_sentences - _run_ends(word_counts[::-1], rule)[::-1]]
    )
    last = np.concatenate([_run_ends(word_counts, rule) - 1, sentence_indices])
    in_bounds = (first >= 0) & (last < n_sentences)
    first, last = first[in_bounds], last[in_bounds]
    span_keys = np.sort(
        (first * n_sentences + last)[text_indices[first] == text_indices[last]]
    )
    first, last = np.divmod(
        span_keys[blocks.differs_from_previous(span_keys)], max(n_sentences, 1)
    )

    text_starts = block.bounds[text_indices[first]]
    span_hashes = blocks.run_hashes(hashes, first, last - first + 1)
    return (
        text_indices[first] + row_slice.start,
        span_hashes,
        starts[first] - text_starts,
        ends[last] - text_starts,
    )


def _run_ends(word_counts: np.ndarray, rule: SpanConfig) -> np.ndarray:
    """Return the exclusive end index of the shortest qualifying span starting at each sentence."""
    offsets = np.concatenate([[0], np.cumsum(word_counts)])
    words_end, words_alone_end = (
        offsets.searchsorted(offsets[:-1] + n) for n in (rule.words, rule.words_alone)
    )
    return np.minimum(
        np.maximum(np.arange(len(word_counts)) + rule.sentences, words_end),
        words_alone_end,
    )


def _split_sentences(
    block: blocks.TextBlock, rule: SpanConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starting byte offset, word count and hash of each sentence."""
    starts, ends = blocks.runs(~block.spaces())
    last_char_offsets = ends - 1 - np.isin(block.data[ends - 1], _CLOSERS)
    is_sentence_start = np.concatenate(
        [[True], np.isin(block.data[last_char_offsets], _STOPS)]
    )
    is_sentence_start[starts.searchsorted(np.flatnonzero(block.data == ord("\n")))] = (
        True
    )
    word_hashes = block.hashes(starts, ends)
    is_sentence_start = is_sentence_start[:-1]
    word_counts = np.diff(np.flatnonzero(is_sentence_start), append=len(word_hashes))
    run_on_indices = np.flatnonzero(
        np.repeat(word_counts >= rule.run_on_words, word_counts)
    )
    is_sentence_start[run_on_indices] |= _local_minima(
        word_hashes[run_on_indices], np.cumsum(is_sentence_start[run_on_indices])
    )
    sentence_starts = np.flatnonzero(is_sentence_start)
    word_counts = np.diff(sentence_starts, append=len(word_hashes))
    return (
        starts[sentence_starts],
        word_counts,
        blocks.run_hashes(word_hashes, sentence_starts, word_counts),
    )


def _local_minima(word_hashes: np.ndarray, sentence_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words whose hash is a local minimum within their sentence."""
    is_minimum = np.ones(len(word_hashes), bool)
    for step in range(1, _LOCAL_MINIMUM_RADIUS + 1):
        crosses_boundary = sentence_ids[step:] != sentence_ids[:-step]
        is_minimum[step:] &= crosses_boundary | (
            word_hashes[step:] <= word_hashes[:-step]
        )
        is_minimum[:-step] &= crosses_boundary | (
            word_hashes[:-step] <= word_hashes[step:]
        )
    return is_minimum
