"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywell.llm import jaccard
from tallywell.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similarity_groups,
)
from tallywell.llm.occurrence import merge_skip, find_similar_sets
from tests.brute_force import find_connected_components
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_rows_match


def brute_force_jaccard_components(rows, config):
    """Yield ``(doc_id, n_shingles, component_id, n_links)`` by comparing all document pairs."""
    shingle_sets, shingle_size = [], config.words
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= config.ratio * len(shingle_sets[a] | shingle_sets[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    for component in find_connected_components(range(len(shingle_sets)), edges):
        component_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        yield from (
            (rows[n][0], len(shingle_sets[n]), component_id, degrees[n])
            for n in component
        )


def generate_near_duplicate_corpus(rng):
    """Generate a near-duplicate cluster and chain, exact duplicates, boilerplate and short texts."""
    base_text = generate_prose(rng, 120)
    boilerplate = generate_prose(rng, 60)
    texts = [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(120)]
    texts += accumulate(
        range(15),
        lambda text, _: apply_random_edits(rng, text, 1),
        initial=generate_prose(rng, 90),
    )
    texts += [generate_prose(rng, 30)] * 60 + [
        generate_prose(rng, 50) for _ in range(30)
    ]
    texts += [
        f"{boilerplate} {generate_prose(rng, rng.randrange(14))}" for _ in range(40)
    ]
    texts += ["one", "ONE\n", "one two", "É", "é", "a a a a", "a a a a a a", "a a a"]
    return list(enumerate(rng.sample(texts, len(texts))))


@given(st.lists(st.sets(st.integers(0, 15), min_size=1), max_size=8), st.integers(1, 8))
def test_merge_skip_matches_naive_counting(posting_lists, min_count):
    entries = [entry for postings in posting_lists for entry in sorted(postings)]
    result = merge_skip(
        entries, pairwise(accumulate(map(len, posting_lists), initial=0)), min_count
    )
    assert list(result) == sorted(
        (e, n) for e, n in Counter(entries).items() if n >= min_count
    )


@pytest.mark.parametrize("seed", range(40))
def test_find_similar_sets_matches_brute_force(seed):
    rng = random.Random(seed)
    centres = [
        set(rng.sample(range(90), rng.randrange(5, 60)))
        for _ in range(rng.randint(1, 3))
    ]
    sets = [
        rng.choice(centres) ^ set(rng.sample(range(90), rng.randrange(5)))
        for _ in range(60)
    ]
    is_probe = np.array([rng.random() < seed % 3 / 3 for _ in sets])
    threshold = Fraction(rng.choice([50, 80, 85, 100]), 100)
    include_self_join = seed % 4 > 0
    elements = np.array([e for s in sets for e in s])
    sizes = np.array(list(map(len, sets)))
    result = find_similar_sets(elements, sizes, is_probe, threshold, include_self_join)
    assert sorted(sorted((a, b)) for a, matches in result for b in matches) == [
        [a, b]
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
        and (is_probe[a] != is_probe[b] or (include_self_join and not is_probe[a]))
    ]


def test_similarity_groups_match_brute_force(spark, rng):
    rows = generate_near_duplicate_corpus(rng)
    config = SimilarityConfig(words=4, threshold=0.85)
    # Documents 920 and 923 share 17 of 20 shingles, exactly the threshold; 999 falls just below it.
    tokens = [f"n{n}" for n in range(24)]
    rows += [(900 + n, " ".join(tokens[:n])) for n in (20, 23)] + [
        (999, " ".join(tokens[4:]))
    ]
    result_df = find_similarity_groups(documents(spark, rows), config).drop("text_hash")
    assert_rows_match(result_df, brute_force_jaccard_components(rows, config))
    assert_rows_match(
        result_df.filter("doc_id > 920"), [(923, 20, 920, 1), (999, 17, 999, 0)]
    )


def test_clusters_split_across_cells_keep_all_edges(spark, rng, too_large_to_broadcast):
    rows = generate_near_duplicate_corpus(rng)
    config = SimilarityConfig(cell_shingles=7_000)
    result_df = find_similarity_groups(documents(spark, rows).repartition(5), config)
    assert_rows_match(
        result_df.drop("text_hash"), brute_force_jaccard_components(rows, config)
    )


def test_large_near_duplicate_cluster_avoids_pairwise_search(spark, rng, monkeypatch):
    def search_spy(sets, assignments_df, config):
        assignment_counts.append(assignments_df.count())
        return original_search(sets, assignments_df, config)

    assignment_counts = []
    original_search = jaccard._search
    template = generate_prose(rng, 100)
    monkeypatch.setattr(jaccard, "_search", search_spy)
    rows = [(n, f"{template} page{n}") for n in range(3000)]
    rows.append((-1, f"{generate_prose(rng, 19)} {template}"))
    result_df = find_similarity_groups(
        documents(spark, rows), SimilarityConfig(cell_shingles=10_000)
    )
    assert_rows_match(
        result_df.groupBy("component_id", "n_links").count(), [(-1, 3000, 3001)]
    )
    assert assignment_counts[0] < 2 * len(rows)


def test_edge_case_rows_match_brute_force(odd_docs):
    result_df = find_similarity_groups(odd_docs).drop("text_hash")
    assert_rows_match(
        result_df,
        brute_force_jaccard_components(make_edge_case_rows(), SimilarityConfig()),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    duplicates_df = odd_docs.filter("doc_id IN (1, 4) OR doc_id IS NULL").fillna(
        {"doc_id": 90}
    )
    duplicates_df = duplicates_df.replace({1: 91, 4: 94}, subset="doc_id")
    expected_df = (
        odd_docs.filter("doc_id IS NOT NULL")
        .union(duplicates_df.filter("doc_id < 94"))
        .distinct()
    )
    deduplicated_df = drop_near_duplicates(odd_docs.union(duplicates_df))
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows_match(deduplicated_df, expected_df.collect())


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
