"""Tests for data mixing: per-source token targets, scheduling and block packing."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from tallywell.llm.mixing import (
    MixConfig,
    cyclic_weights,
    golden_stride,
    named_weights,
    plan_mix,
)
from tests.llm.corpus import documents, make_edge_case_rows, split_words
from tests.support import assert_rows_match


def reference_capped_targets(rows, max_epochs=3):
    """Return source sizes and token targets, redistributing until no source exceeds its cap."""
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle([5, 2, 1]))
    )
    capped_targets = {}
    while True:
        rate = (sizes.total() - sum(capped_targets.values())) / sum(weights.values())
        sources_over_cap = [
            source
            for source, w in weights.items()
            if w * rate > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return sizes, capped_targets | {
                source: w * rate for source, w in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = max_epochs * sizes[source]
            del weights[source]


def assert_usage_matches_targets(usage, rows):
    sizes, targets = reference_capped_targets(rows)
    expected = [
        (n, len(split_words(text)), sizes[s], targets[s]) for n, text, _, s in rows
    ]
    assert_rows_match([row[:4] for row in usage], expected)
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 0.5
        )


@pytest.fixture
def rows(rng):
    sources = (
        ["Z"] * 2 + ["a"] * 300 + ["b"] * 40 + ["é"] * 50 + ["😀"] * 60 + [None] * 48
    )
    return [
        (n, "w " * rng.randrange(60), "en", source) for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize("slots", [1, 2, 6, 100, 1024, 30030, 999_983])
def test_golden_stride_yields_low_discrepancy_permutation(slots):
    points = np.arange(slots) * golden_stride(slots) % slots
    assert len(np.unique(points)) == slots
    for source_slots in (slots // 3, slots // 10):
        error = (
            np.cumsum(points < source_slots)
            - np.arange(1, slots + 1) * source_slots / slots
        )
        assert np.abs(error).max() <= 1 + math.log(slots)


def test_blocks_are_fully_packed_and_interleaved_by_weight(spark, rows):
    mix = plan_mix(
        documents(spark, rows), cyclic_weights(5, 2, 1), MixConfig(block_tokens=32)
    )
    assert_usage_matches_targets(mix.usage().collect(), rows)

    blocks = defaultdict(list)
    for segment in mix.pieces.orderBy("slot", "position").collect():
        assert segment.position == sum(
            previous.tokens for previous in blocks[segment.slot]
        )
        assert (
            0
            <= segment.first_token
            < segment.first_token + segment.tokens
            <= segment.size
        )
        blocks[segment.slot].append(segment)
    assert list(blocks) == list(range(len(blocks)))
    partial_block_sources = [
        segments[0].source
        for segments in blocks.values()
        if sum(s.tokens for s in segments) != 32
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))
    for source in {row[3] for row in rows}:
        source_mask = np.array(
            [segments[0].source == source for segments in blocks.values()]
        )
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 4


def test_document_sampling_matches_plan_regardless_of_row_order(spark, rows):
    docs_df = documents(spark, rows)
    weights = named_weights({"a": 1, "b": 2, None: 1, "absent": 9})
    usage = (
        plan_mix(documents(spark, rows[::-1]).repartition(3), weights).usage().collect()
    )
    copy_counts = Counter(
        row.doc_id for row in plan_mix(docs_df, weights).apply(docs_df).collect()
    )
    assert all(
        abs(copy_counts[row.doc_id] * row.size - row.taken) <= row.size / 2
        for row in usage
    )
    assert {row.source for row in usage if row.taken} == {"a", "b", None}
    assert {
        copy_counts[row.doc_id] for row in usage if row.source == "b" and row.size
    } == {3}


def test_mix_handles_edge_case_rows(odd_docs):
    mix = plan_mix(odd_docs, cyclic_weights(5, 2, 1))
    assert_usage_matches_targets(mix.usage().collect(), make_edge_case_rows())
    mixed_df = mix.apply(odd_docs)
    assert mixed_df.columns == odd_docs.columns
    assert Counter() < Counter(mixed_df.collect()) <= Counter(odd_docs.collect() * 3)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_produces_empty_mix(spark, rows):
    docs_df = documents(spark, rows)
    mix = plan_mix(docs_df, cyclic_weights(1))
    assert_rows_match(mix.usage(), [(n, 0, 0, 0.0, 0, "web") for n, _ in rows])
    assert mix.apply(docs_df).collect() == []
