"""Tests for token counts, using the tokenizers library as the reference."""

from __future__ import annotations

import json
import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywell.llm import queries
from tallywell.llm.tokens import TokenCounter, count_merges, count_tokens
from tests.llm.corpus import make_edge_case_rows, generate_prose
from tests.support import assert_rows_match

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "aaaa",
    "ΑΣ",
    "12",
]
FRAGMENTS += [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\N{EM SPACE}", "İ", "."]
FRAGMENTS += ["\N{ZERO WIDTH SPACE}", "\N{COMBINING ACUTE ACCENT}"]
FRAGMENTS += ["Word", "ÿÉß", "×", ",", "?!", "\N{DEVANAGARI LETTER QA}"]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=12).map(
    "".join
)


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def load_token_counters(name=queries.TOKENIZER_FILE):
    config_json = get_tokenizer_path(name).read_text(encoding="utf-8")
    reference_tokenizer = Tokenizer.from_str(config_json)
    counter = TokenCounter(json.loads(config_json))
    return counter.count, lambda text: len(
        reference_tokenizer.encode(text, add_special_tokens=False)
    )


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=500)
@given(text=texts)
def test_token_counts_match_reference_tokenizer(name, text):
    count_fn, reference_count_fn = load_token_counters(name)
    assert count_fn(text) == reference_count_fn(text)


def test_full_cache_retains_earliest_entries_without_affecting_counts(rng, monkeypatch):
    monkeypatch.setattr("tallywell.llm.tokens.MEMO_CHUNKS", 20)
    counter = TokenCounter(json.loads(get_tokenizer_path().read_text(encoding="utf-8")))
    text = f"First {generate_prose(rng, 2000)}"
    assert counter.count(text) == load_token_counters()[1](text)
    assert "First" in counter._chunk_counts and len(counter._chunk_counts) <= 20


def test_respects_pre_tokenizer_that_splits_on_uppercase():
    config = json.loads(get_tokenizer_path().read_text(encoding="utf-8")) | {
        "normalizer": None
    }
    config["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {
        "Regex": r"\p{Lu}?\p{Ll}+|\S"
    }
    text = "camelCase, theEnd ÉtéÀParis."
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    assert TokenCounter(config).count(text) == len(reference_tokenizer.encode(text))


def test_count_tokens_handles_edge_case_rows(odd_docs):
    _, reference_count_fn = load_token_counters()
    rows = [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()]
    expected = [
        (doc_id, len(text.encode()), reference_count_fn(text)) for doc_id, text in rows
    ]
    assert_rows_match(count_tokens(odd_docs, get_tokenizer_path()), expected)


def test_count_tokens_handles_empty_input(no_docs):
    assert count_tokens(no_docs, get_tokenizer_path()).collect() == []


def test_rejects_unsupported_tokenizer():
    config = json.loads(get_tokenizer_path().read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-level"):
        TokenCounter(config)
