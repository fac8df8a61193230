"""Text statistics used by the quality rules and the quality classifier.

Words are delimited by ASCII whitespace and lines by line feeds. Words, lines and word n-grams are
compared by 64-bit hash, and only within the same text.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallywell.llm.blocks import (
    TextBlock,
    block_slices,
    coverage_mask,
    differs_from_previous,
    runs,
    window_hashes,
    salt_hashes_by_text,
)

_SYMBOLS = "#*$%&|<>"
_SENTENCE_TERMINATORS = ".?"
# Byte values to count, keyed by output field. Bytes from 0xC0 up are the UTF-8 lead bytes of
# non-ASCII characters.
_BYTE_CLASSES = {
    "n_symbols": _SYMBOLS.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": _SENTENCE_TERMINATORS.encode(),
    "n_commas": b",",
    "n_marks": string.punctuation.encode().translate(
        None, f"{_SYMBOLS}{_SENTENCE_TERMINATORS},".encode()
    ),
    "n_wide_chars": bytes(range(0xC0, 0x100)),
}
_BYTE_TO_CLASS = np.zeros(256, np.uint8)
for _kind, _members in enumerate(_BYTE_CLASSES.values(), 1):
    _BYTE_TO_CLASS[list(_members)] = _kind

SHORT_WORD, LONG_WORD = 3, 16
REPEAT_WINDOW, PHRASE_WINDOW = 8, 3

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_long_words",
    "n_distinct_words",
    "n_top_word",
    "n_doubled_words",
    "n_phrase_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTE_CLASSES,
)

# Numerator and denominator fields of each ratio. A ratio is 0 when its denominator is 0.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "short_word_share": ("n_short_words", "n_words"),
    "long_word_share": ("n_long_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "phrase_share": ("n_phrase_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "stops_per_word": ("n_stops", "n_words"),
    "commas_per_word": ("n_commas", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "wide_char_share": ("n_wide_chars", "word_chars"),
}


def text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for the full text, all 0 if it is null or empty.

    ``word_chars`` counts code points. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` and ``n_phrase_words`` count the words in
    repeated 8-grams and 3-grams respectively, including the first occurrence.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in COUNT_FIELDS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        counts = count_texts(texts)
        return pa.StructArray.from_arrays(
            [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
        )

    return compute_counts(text)


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNT_FIELDS`` for each text in a non-empty batch."""
    block_counts = [
        _count_block(TextBlock(texts[row_slice])) for row_slice in block_slices(texts)
    ]
    return {
        name: np.concatenate([counts[name] for counts in block_counts])
        for name in COUNT_FIELDS
    }


def _count_block(block: TextBlock) -> dict[str, np.ndarray]:
    starts, ends = runs(~block.spaces())
    text_indices = block.owners(starts)
    word_hashes = block.hashes(starts, ends)
    lengths = ends - starts
    continuation_offsets = np.flatnonzero(block.data >> 6 == 0b10)
    np.subtract.at(lengths, np.searchsorted(ends, continuation_offsets), 1)

    salted_hashes = salt_hashes_by_text(word_hashes, text_indices)
    order = np.argsort(salted_hashes)
    group_starts = np.flatnonzero(differs_from_previous(salted_hashes[order]))
    top_word_counts = np.zeros(block.size, np.int64)
    np.maximum.at(
        top_word_counts,
        text_indices[order[group_starts]],
        np.diff(group_starts, append=len(word_hashes)),
    )
    return {
        "n_words": block.count(text_indices),
        "word_chars": block.count(text_indices, lengths),
        "n_short_words": block.count(text_indices[lengths <= SHORT_WORD]),
        "n_long_words": block.count(text_indices[lengths >= LONG_WORD]),
        "n_distinct_words": block.count(text_indices[order[group_starts]]),
        "n_top_word": top_word_counts,
        "n_doubled_words": block.count(
            text_indices[~differs_from_previous(salted_hashes)]
        ),
        "n_phrase_words": block.count(
            text_indices[_repeated_ngram_mask(word_hashes, text_indices, PHRASE_WINDOW)]
        ),
        "n_repeat_words": block.count(
            text_indices[_repeated_ngram_mask(word_hashes, text_indices, REPEAT_WINDOW)]
        ),
        **_count_lines(block, starts),
        **_count_bytes(block),
    }


def _repeated_ngram_mask(
    word_hashes: np.ndarray, text_indices: np.ndarray, ngram_size: int
) -> np.ndarray:
    ngram_hashes = window_hashes(word_hashes, ngram_size)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[ngram_size - 1 :]
    )
    ngram_hashes = salt_hashes_by_text(ngram_hashes[starts], text_indices[starts])
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(~differs_from_previous(ngram_hashes[order]))
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    return coverage_mask(repeat_starts, repeat_starts + ngram_size, len(word_hashes))


def _count_lines(block: TextBlock, word_starts: np.ndarray) -> dict[str, np.ndarray]:
    starts, ends = runs(block.data != ord("\n"))
    has_words = np.searchsorted(word_starts, ends) > np.searchsorted(
        word_starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    text_indices = block.owners(starts)
    _, unique_indices = np.unique(
        salt_hashes_by_text(block.hashes(starts, ends), text_indices), return_index=True
    )
    line_counts = block.count(text_indices)
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts - block.count(text_indices[unique_indices]),
    }


def _count_bytes(block: TextBlock) -> dict[str, np.ndarray]:
    class_ids = _BYTE_TO_CLASS.take(block.data)
    offsets = np.flatnonzero(class_ids > 0)
    text_indices, class_ids = block.owners(offsets), class_ids[offsets]
    return {
        name: block.count(text_indices[class_ids == class_id])
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }
