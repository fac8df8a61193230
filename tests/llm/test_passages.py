"""Tests for passage deduplication, checked against a brute-force scan of all sentence spans."""

from __future__ import annotations

import re
from itertools import combinations

import pytest

from tallywell.llm.passages import SpanConfig, remove_repeated_spans
from tallywell.session import override_conf
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_rows_match

SENTENCE_PATTERN = re.compile(
    r"""\S.*?(?:(?:(?<=[.!?])|(?<=[.!?]["')\]]))\s+|\s*\n\s*|\s*$)"""
)


def reference_deduplicate_passages(rows, config):
    seen = set()
    for doc_id, text in sorted(rows):
        sentences, removed_indices = SENTENCE_PATTERN.findall(text), set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            span = tuple(tuple(sentence.split()) for sentence in sentences[start:end])
            num_words = sum(map(len, span))
            if num_words >= config.words_alone or (
                num_words >= config.words and len(span) >= config.sentences
            ):
                removed_indices.update(range(start, end) if span in seen else ())
                seen.add(span)
        yield doc_id, "".join(
            s for i, s in enumerate(sentences) if i not in removed_indices
        )


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_span_removal_matches_brute_force(
    spark, rng, too_large_to_broadcast, batch_rows
):
    sentences = [
        generate_prose(rng, n) + rng.choice([".", "?", '!"'])
        for n in (1, 1, 2, 3, 5, 7)
    ]
    sentences.append("a long one " * 4 + "ends.")
    whitespace_variants = [
        sentence + separator
        for sentence in sentences
        for separator in (" ", "\n", "  \n ")
    ]
    rows = [
        (n, "".join(rng.choices(whitespace_variants, k=rng.randrange(12))))
        for n in range(80)
    ]
    config = SpanConfig(sentences=3, words=8, words_alone=12)
    with override_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        result_df = remove_repeated_spans(
            documents(spark, rng.sample(rows, len(rows))), config
        )
    assert_rows_match(
        result_df.select("doc_id", "text"), reference_deduplicate_passages(rows, config)
    )


def test_keeps_only_first_occurrence_of_frequent_passage(spark, rng):
    passage = generate_prose(rng, 56) + "\n"
    unique_parts = [
        (generate_prose(rng, 24), generate_prose(rng, 24)) for _ in range(90)
    ]
    rows = [
        (n, f"{a} {passage * (n % 3 == 1)}{b}") for n, (a, b) in enumerate(unique_parts)
    ]
    has_duplicate = [n % 3 == 1 and n > 1 for n in range(90)]
    passage_bytes = len(passage.encode())
    expected = [
        (
            (n, " ".join(unique_parts[n]), passage_bytes)
            if has_duplicate[n]
            else (n, text, 0)
        )
        for n, text in rows
    ]
    result_df = remove_repeated_spans(documents(spark, rows)).select(
        "doc_id", "text", "removed_bytes"
    )
    assert_rows_match(result_df, expected)


def test_detects_duplicate_passage_without_sentence_boundaries(spark, rng):
    def make_unpunctuated_text(stem, num_words):
        return " ".join(f"{stem}{i}" for i in range(num_words))

    passage = make_unpunctuated_text("shared", 55)
    unique_parts = [
        [make_unpunctuated_text(f"{side}{n}-", rng.randrange(1, 40)) for side in "ab"]
        for n in range(40)
    ]
    rows = [
        (n, f"{prefix} {passage} {suffix}")
        for n, (prefix, suffix) in enumerate(unique_parts)
    ]
    rows += [
        (40, make_unpunctuated_text("clean", 500)),
        (41, "echo " * 300),
        (42, "echo " * 77),
    ]
    text_by_id = dict(
        remove_repeated_spans(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert [text_by_id[n] for n in (0, 40, 41, 42)] == [
        rows[0][1],
        rows[40][1],
        "echo ",
        "",
    ]
    for n, (prefix, suffix) in enumerate(unique_parts[1:], 1):
        assert text_by_id[n].startswith(prefix) and text_by_id[n].endswith(suffix)
        assert text_by_id[n].count("shared") < 15


def test_preserves_edge_case_rows_and_empties_later_duplicates(odd_docs):
    duplicates_df = odd_docs.filter("doc_id = 4").replace({4: None}, subset="doc_id")
    result_df = remove_repeated_spans(odd_docs.union(duplicates_df))
    assert result_df.columns == [*odd_docs.columns, "removed_bytes"]
    emptied_rows = [
        (None, "", *rest, len(text.encode()))
        for _, text, *rest in duplicates_df.collect()
    ]
    assert_rows_match(
        result_df, [*((*row, 0) for row in odd_docs.collect()), *emptied_rows]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_input_without_sentences_is_unchanged(spark, rows):
    assert_rows_match(
        remove_repeated_spans(documents(spark, rows)).select("doc_id", "text"), rows
    )
