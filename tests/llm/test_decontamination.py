"""Tests for benchmark contamination detection, checked against exact edit distances."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywell.llm import cgk
from tallywell.llm.decontamination import (
    ContaminationConfig,
    find_closest_passage,
    decontaminate,
    find_contamination,
    build_contamination_report,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_rows_match, create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
symbols = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_token in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(symbols, symbols)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert find_closest_passage(item, text)[0] == reference_edit_distance(item, text)


def test_edited_items_meet_target_recall_without_false_positives(spark, rng):
    config = ContaminationConfig()
    items = [generate_prose(rng, rng.randrange(8, 140)) for _ in range(100)]
    contaminated_texts = {}
    for doc_id in range(600):
        item = items[doc_id % 100]
        num_edits = (
            cgk.allowed_edits(len(item.split()), config.edit_rate)
            if doc_id >= 100
            else 0
        )
        prefix = generate_prose(rng, rng.randrange(40))
        contaminated_texts[doc_id] = (
            f"{prefix} {apply_random_edits(rng, item, num_edits)} {generate_prose(rng, 9)}"
        )
    clean_rows = [(doc_id, generate_prose(rng, 200)) for doc_id in range(600, 800)]
    docs_df = documents(spark, [*contaminated_texts.items(), *clean_rows])
    matches = find_contamination(
        docs_df, create_df(spark, enumerate(items), BENCHMARK_SCHEMA), config
    ).collect()

    matched_ids = {match.doc_id for match in matches}
    assert set(range(100)) <= matched_ids <= contaminated_texts.keys()
    assert len(matched_ids) - 100 >= config.recall * 500
    for match in matches[::5]:
        texts = items[match.item_id], contaminated_texts[match.doc_id]
        assert match.edit_distance == reference_edit_distance(
            *(t.replace(".", "").split() for t in texts)
        )


def test_matching_ignores_case_and_punctuation_across_benchmark_chunks(spark, rng):
    items = [generate_prose(rng, 20) for _ in range(3)]
    rows = [
        (1, items[0].upper().replace(" ", " —\n")),
        (2, " ".join(items)),
        (3, items[0][:50]),
    ]
    benchmark_df = create_df(spark, [*enumerate(items)] * 2, BENCHMARK_SCHEMA)
    report_df = build_contamination_report(
        documents(spark, rows), benchmark_df, ContaminationConfig(part_chars=100)
    )
    assert_rows_match(
        report_df, [(1, True, 1, 0, 0), (2, True, 3, 0, 0), (3, False, 0, None, None)]
    )


def test_repetitive_item_and_text_are_compared_once_per_window(spark):
    rows = [(1, "0 " * 400_000), (2, "0 " * 2_000), (3, ("0 " * 999 + "1 ") * 4)]
    matches_df = find_contamination(
        documents(spark, rows), create_df(spark, [(7, "0 " * 3_000)], BENCHMARK_SCHEMA)
    )
    result_df = matches_df.select("doc_id", "edit_distance", "end_word")
    assert_rows_match(result_df, [(1, 0, 3_000), (3, 3, 2_999)])


def test_shared_prompt_alone_is_not_contamination(spark, rng):
    prompt = generate_prose(rng, 40)
    items = [f"{prompt} {generate_prose(rng, 20)}" for _ in range(3_000)]
    rows = [
        (n, f"{generate_prose(rng, 30)} {prompt} {generate_prose(rng, 30)}")
        for n in range(200)
    ]
    rows += [(200, items[5]), (201, f"{prompt} {apply_random_edits(rng, items[9], 2)}")]
    matches_df = find_contamination(
        documents(spark, rows), create_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert_rows_match(matches_df.select("doc_id", "item_id"), [(200, 5), (201, 9)])


def test_decontaminate_checks_full_text_of_each_edge_case_row(spark, odd_docs):
    contaminated_texts = [make_edge_case_rows()[i][1] for i in (3, 4, 7)]
    items = [
        *((None, text[-190:]) for text in contaminated_texts),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "é"),
    ]
    clean_df = decontaminate(odd_docs, create_df(spark, items, BENCHMARK_SCHEMA))
    assert clean_df.columns == odd_docs.columns
    assert_rows_match(
        clean_df,
        [row for row in odd_docs.collect() if row.text not in contaminated_texts],
    )


@pytest.mark.parametrize("items", [[], [(1, "too short")], [(1, "word " * 9)]])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_reports_no_contamination_for_empty_or_short_inputs(spark, items, rows):
    report_df = build_contamination_report(
        documents(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert_rows_match(report_df, [(doc_id, False, 0, None, None) for doc_id, _ in rows])
