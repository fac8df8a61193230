"""Exact token counts for byte-level BPE vocabularies, without generating token ids."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import product
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallywell.llm.blocks import block_slices
from tallywell.llm.frames import select_id_and_text

# The tokenizer file is broadcast, so larger files are rejected.
MAX_TOKENIZER_BYTES = 64 << 20
# Cache limits per Python worker: number of chunks, number of words, and key length in characters.
MEMO_CHUNKS = 1_000_000
MEMO_WORDS = 200_000
MEMO_CHARS = 40

# Python treats four separator control characters as whitespace, but Unicode does not.
_SPACE = r"[^\S\x1c-\x1f]"
_NO_SPACE = r"[\S\x1c-\x1f]"
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]++")
# A chunk is a word with its leading whitespace; tokens never span chunks. Punctuation after a plain
# word goes into the next chunk, so the word needs only one cache entry regardless of context.
_CHUNK_PATTERN = re.compile(
    f"{_PLAIN_WORD_PATTERN.pattern}(?=[ .,;:!?])|{_SPACE}*+{_NO_SPACE}+|{_SPACE}+"
)
_PROBE_TEXT = "One, two.\n\n  3 'tis  \tdone!\n e.g. café: why?! so;1"
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, in one pass without a shuffle.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Counts match that library's
    without BOS/EOS tokens, truncation or padding; a special token in the text counts as one token.
    Null and empty texts count as 0, and long texts are counted in full. Duplicate rows and null ids
    are preserved, extra columns are ignored, and empty input gives an empty result.
    """
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    definition = json.loads(path.read_text(encoding="utf-8"))
    TokenCounter(definition).check_chunking()
    # Workers reuse a broadcast value across tasks, so the counter's cache is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        if "counter" not in broadcast_state.value:
            broadcast_state.value["counter"] = TokenCounter(
                broadcast_state.value["definition"]
            )
        count = broadcast_state.value["counter"].count
        batches = (texts[row_slice].to_pylist() for row_slice in block_slices(texts))
        return pa.array(
            [count(text or "") for batch in batches for text in batch], pa.int64()
        )

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    counts = [n_bytes.alias("n_bytes"), count_tokens_udf("text").alias("n_tokens")]
    return select_id_and_text(docs).select("doc_id", *counts)


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, repeatedly merging the lowest-ranked adjacent pair (leftmost on ties).

    Symbols are stored in a doubly linked list and candidate pairs in a heap. Stale heap entries
    are skipped when popped, so a word of n symbols takes O(n log n).
    """
    get_rank, size = ranks.get, len(symbols)
    # A single None is the sentinel for both ends of the list, at indices ``size`` and -1.
    tokens = [*symbols, None]
    prev_index = list(range(-1, size))
    next_index = list(range(1, size + 1))
    pair_ranks = enumerate(map(get_rank, zip(symbols, symbols[1:])))
    heap = [(rank, i) for i, rank in pair_ranks if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((tokens[left], tokens[right])) != rank:
            continue
        n_merges += 1
        merged = tokens[left] = tokens[left] + tokens[right]
        tokens[right] = None
        previous = prev_index[left]
        following = next_index[right]
        next_index[left], prev_index[following] = following, left
        if (rank := get_rank((tokens[previous], merged))) is not None:
            heappush(heap, (rank, previous))
        if (rank := get_rank((merged, tokens[following]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Count tokens, splitting text into words with the tokenizer's normalizer and pre-tokenizer."""

    def __init__(self, definition: Mapping) -> None:
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        self.suffix = model.get("end_of_word_suffix") or ""
        alphabet = {
            symbol + suffix
            for symbol in ByteLevel.alphabet()
            for suffix in ("", self.suffix)
        }
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(definition["pre_tokenizer"])
            or not alphabet <= model["vocab"].keys()
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
            )
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self.specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        empty_model = {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        steps = {step: definition[step] for step in ("normalizer", "pre_tokenizer")}
        self.splitter = Tokenizer.from_str(json.dumps(empty_model | steps))

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        segments = self.specials.split(text)
        get_count = self._chunk_counts.__getitem__
        return (
            len(segments)
            - 1
            + sum(sum(map(get_count, _CHUNK_PATTERN.findall(s))) for s in segments)
        )

    def check_chunking(self) -> None:
        """Raise ``ValueError`` if chunking the probe text changes how it is pre-tokenized."""
        chunked_words = [
            word
            for chunk in _CHUNK_PATTERN.findall(_PROBE_TEXT)
            for word in self._words(chunk)
        ]
        if chunked_words != self._words(_PROBE_TEXT):
            raise ValueError(
                "This tokenizer joins words with the space or punctuation after them"
            )

    @cached_property
    def _chunk_counts(self) -> _BoundedCache:
        word_counts = _BoundedCache(self._count_word, MEMO_WORDS)
        char_map = self._plain_spelling()

        def count_chunk(chunk: str) -> int:
            if char_map and _PLAIN_WORD_PATTERN.fullmatch(chunk):
                return self._count_word(chunk.translate(char_map))
            return sum(map(word_counts.__getitem__, self._words(chunk)))

        return _BoundedCache(count_chunk, MEMO_CHUNKS)

    def _plain_spelling(self) -> dict[int, str]:
        """Build a translation table for plain words; empty if it doesn't match the pre-tokenizer."""
        char_map = {
            ord(letter): "".join(self._words(letter)) for letter in _LATIN_LETTERS
        }
        char_map[ord(" ")] = "".join(self._words(" a")).removesuffix(char_map[ord("a")])
        all_pairs = "".join(
            first + second for first, second in product(_LATIN_LETTERS, repeat=2)
        )
        probes = [all_pairs, f" {all_pairs}", *_LATIN_LETTERS]
        matches_tokenizer = all(
            self._words(probe) == [probe.translate(char_map)] for probe in probes
        )
        return char_map if matches_tokenizer else {}

    def _words(self, chunk: str) -> list[str]:
        if normalizer := self.splitter.normalizer:
            chunk = normalizer.normalize_str(chunk)
        return [word for word, _ in self.splitter.pre_tokenizer.pre_tokenize_str(chunk)]

    def _count_word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self.suffix
        return len(symbols) - count_merges(symbols, self.ranks)


class _BoundedCache(dict):
    """A size-limited cache of a function's results for short strings.

    When full, it evicts the newer half of its entries, since frequent strings tend to appear early.
    """

    def __init__(self, function: Callable[[str], int], capacity: int) -> None:
        self.function, self.capacity = function, capacity

    def __missing__(self, key: str) -> int:
        result = self.function(key)
        if len(key) <= MEMO_CHARS:
            if len(self) >= self.capacity:
                while len(self) > self.capacity // 2:
                    self.popitem()
            self[key] = result
        return result
