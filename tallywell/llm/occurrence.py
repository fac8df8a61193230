"""T-occurrence search with DivideSkip over a single task's inverted index.

See Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches"
(2008). A set that appears in T of a query's posting lists appears in at least T - L of them once
the L longest are excluded. Only the short lists are therefore merged; the long ones are probed.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

# The cost of a probe relative to a merge step, which determines how many lists count as long.
PROBE_COST = 0.0085
# A posting list is complemented if it contains most sets and has more than this many entries.
DENSE_THRESHOLD = 16
_PROBE_BATCH_SIZE = 1 << 15


def merge_skip(
    entries: Sequence[int], list_ranges: Iterable[tuple[int, int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(entry, count)`` for entries that appear in at least ``min_count`` posting lists.

    Each list is a non-empty, ascending range of ``entries``. If the smallest head appears in too
    few lists, so does every entry below the ``min_count``-th smallest head, so the preceding lists
    skip ahead to that value.
    """
    heap = [(entries[start], start, end) for start, end in list_ranges]
    heapify(heap)
    while len(heap) >= min_count:
        smallest, popped = heap[0][0], []
        while heap and heap[0][0] == smallest:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield smallest, len(popped)
            skip_target = smallest + 1
        else:
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            skip_target = heap[0][0]
        for _, position, end in popped:
            if (position := bisect_left(entries, skip_target, position, end)) < end:
                heappush(heap, (entries[position], position, end))


class InvertedIndex:
    """An index from token ids to sorted posting lists of set ids, stored in one flat array."""

    def __init__(self, tokens: np.ndarray, set_ids: np.ndarray, n_sets: int) -> None:
        self.n_sets = n_sets
        self.postings = np.sort(tokens * n_sets + set_ids)
        self.entries = memoryview(self.postings % n_sets)

    def search(
        self, tokens: np.ndarray, start_id: int, required_overlaps: np.ndarray
    ) -> np.ndarray:
        """Return the sets ``s >= start_id`` with at least ``required_overlaps[s]`` of the tokens.

        ``required_overlaps`` must be positive and non-decreasing from ``start_id`` onward.
        """
        list_keys = tokens * self.n_sets
        min_overlap = int(required_overlaps[start_id])
        starts, ends = (
            self.postings.searchsorted(list_keys + offset)
            for offset in (start_id, self.n_sets)
        )
        lengths = ends - starts
        n_nonempty = np.count_nonzero(lengths)
        if n_nonempty < min_overlap:
            return np.empty(0, np.intp)
        longest_first = np.argsort(-lengths)[:n_nonempty]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        long_lists = longest_first[:n_long]
        short_lists = longest_first[n_long:]
        list_ranges = zip(starts[short_lists].tolist(), ends[short_lists].tolist())
        merged = list(merge_skip(self.entries, list_ranges, min_overlap - n_long))
        candidates, counts = np.array(merged, np.intp).reshape(-1, 2).T
        return self._probe(
            list_keys[long_lists[::-1]],
            candidates,
            required_overlaps[candidates] - counts,
        )

    def _probe(
        self, list_keys: np.ndarray, candidates: np.ndarray, hits_needed: np.ndarray
    ) -> np.ndarray:
        """Binary-search the posting lists, pruning candidates that cannot reach ``hits_needed``."""
        while len(list_keys) and len(candidates):
            lists_per_batch = _PROBE_BATCH_SIZE // len(candidates) + 1
            probe_keys = list_keys[:lists_per_batch, None] + candidates
            list_keys = list_keys[lists_per_batch:]
            is_hit = (
                self.postings.take(self.postings.searchsorted(probe_keys), mode="clip")
                == probe_keys
            )
            hits_needed = hits_needed - is_hit.sum(axis=0)
            can_match = hits_needed <= len(list_keys)
            candidates = candidates[can_match]
            hits_needed = hits_needed[can_match]
        return candidates[hits_needed <= 0]


def find_similar_sets(
    elements: np.ndarray,
    sizes: np.ndarray,
    is_replica: np.ndarray,
    threshold: Fraction,
    include_local_pairs: bool = True,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set, matches)``, reporting each pair that meets the Jaccard threshold exactly once.

    ``elements`` holds the concatenated sets. Replicas are never compared with each other, and local
    (non-replica) sets are compared with each other only if ``include_local_pairs`` is true.

    A similarity of at least p/q means that (q + p) |x ^ y| <= (q - p) (|x| + |y|). Complementing a
    posting list preserves the symmetric difference. Doing so for the dense lists reduces each near
    duplicate to its few differences from the majority, which keeps large groups cheap to search.
    """
    n_sets, (p, q) = len(sizes), threshold.as_integer_ratio()
    tokens, set_ids = _complement_dense_postings(elements, sizes)
    # Two sets match if 2 (q + p) times their token overlap reaches the sum of their overlap bounds.
    overlap_bounds = (q + p) * np.bincount(set_ids, minlength=n_sets) - (q - p) * sizes
    offsets = set_ids.searchsorted(np.arange(n_sets + 1))
    # Each set searches only the sets ranked after it by bound, which raises T and shortens the merge.
    order = np.argsort(overlap_bounds)
    ranks = np.argsort(order)
    overlap_bounds = overlap_bounds[order]
    is_replica_by_rank = is_replica[order]
    local_index, replica_index = (
        InvertedIndex(tokens[mask], ranks[set_ids[mask]], n_sets)
        for mask in (~is_replica[set_ids], is_replica[set_ids])
    )
    searches = [
        (is_replica_by_rank | include_local_pairs, local_index, ~is_replica_by_rank)
    ]
    if is_replica.any():
        searches.append((~is_replica_by_rank, replica_index, is_replica_by_rank))
    for is_query, index, is_indexed in searches:
        for rank in np.flatnonzero(is_query[:-1]).tolist():
            query = order[rank]
            required_overlaps = -(
                (overlap_bounds[rank] + overlap_bounds) // (-2 * (q + p))
            )
            start_rank = max(rank + 1, int(required_overlaps.searchsorted(1)))
            matches = rank + 1 + np.flatnonzero(is_indexed[rank + 1 : start_rank])
            if start_rank < n_sets:
                index_matches = index.search(
                    tokens[offsets[query] : offsets[query + 1]],
                    start_rank,
                    required_overlaps,
                )
                matches = np.concatenate([matches, index_matches])
            if len(matches):
                yield query, order[matches]


def _complement_dense_postings(
    elements: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Complement the dense posting lists and return token ids and set ids, sorted by set id."""
    _, tokens, list_lengths = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    postings = np.repeat(np.arange(len(sizes)), sizes) * len(list_lengths) + tokens
    dense_tokens = np.flatnonzero(list_lengths > max(len(sizes) // 2, DENSE_THRESHOLD))
    if len(dense_tokens):
        full_postings = (
            np.arange(len(sizes))[:, None] * len(list_lengths) + dense_tokens
        )
        postings = np.setxor1d(postings, full_postings.ravel(), assume_unique=True)
    return postings % len(list_lengths), postings // len(list_lengths)
