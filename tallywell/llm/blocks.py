"""Vectorized tokenization and hashing helpers for the texts within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in blocks of about this size to bound each task's working memory.
BLOCK_BYTES = 1 << 20

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices with about ``BLOCK_BYTES`` of text. An oversized text gets its own block."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, start_offset + BLOCK_BYTES))
        )
        yield slice(start, stop)
        start = stop


class TextBlock:
    """A contiguous UTF-8 buffer of newline-terminated texts. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        _, offsets, data = terminated.buffers()
        self.size = len(terminated)
        self.bounds = np.frombuffer(offsets, np.int32, self.size + 1).astype(np.intp)
        padded = np.zeros(self.bounds[-1] + 8, np.uint8)
        self.data = padded[:-8]
        self.data[:] = np.frombuffer(data, np.uint8, len(self.data))
        self._eight_bytes = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def spaces(self) -> np.ndarray:
        """Return a boolean mask of ASCII whitespace bytes."""
        return (self.data == 32) | (self.data - np.uint8(9) < 5)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each byte position. Positions must be in ascending order."""
        return np.repeat(
            np.arange(self.size), np.diff(np.searchsorted(positions, self.bounds))
        )

    def count(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count items per text, or sum their integer ``weights`` if provided."""
        return np.bincount(text_indices, weights, self.size).astype(np.int64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
        lengths = ends - starts
        hashes = (
            mix64(self._load(starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_indices = np.flatnonzero(lengths > 8)
        range_indices, chunk_indices = expand_counts((lengths[long_indices] - 1) // 8)
        range_indices = long_indices[range_indices]
        offsets = 8 * (chunk_indices + 1)
        chunks = self._load(
            starts[range_indices] + offsets, lengths[range_indices] - offsets
        )
        np.add.at(
            hashes,
            range_indices,
            mix64(chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, k)`` with ``k < counts[i]`` as two arrays."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive groups of values. Hash sums wrap on overflow, and empty groups sum to 0."""
    prefix_sums = np.insert(np.cumsum(values), 0, 0)
    ends = np.cumsum(counts)
    return prefix_sums[ends] - prefix_sums[ends - counts]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, window_size):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + num_windows]
    return mix64(combined)


def run_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Combine each variable-length run of hashes into a single hash."""
    run_indices, offsets = expand_counts(lengths)
    return group_sums(
        mix64(
            hashes[starts[run_indices] + offsets]
            + offsets.astype(np.uint64) * GOLDEN_GAMMA
        ),
        lengths,
    )


def salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so equal hashes match only within the same text."""
    return hashes + text_indices.astype(np.uint64) * GOLDEN_GAMMA


def to_list_array(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Convert consecutive groups of hashes to an Arrow column of type ``array<bigint>``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
