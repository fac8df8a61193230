"""Locality-sensitive hashing (LSH) for edit distance.

The embedding of Chakraborty, Goldenberg and Koucký (2016) walks along a sequence. At every step it
emits the symbol under its pointer, and a random bit derived from the step and that symbol decides
whether the pointer advances. After an edit, the offset between two walks follows a random walk
until they realign, so a small edit distance maps to a small Hamming distance. Sampling output
positions gives a key on which similar sequences often collide, and repeating both steps raises the
collision probability to the required recall. See also Zhang and Zhang, "EmbedJoin" (2017).

Symbols are 64-bit hashes of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallywell.llm.blocks import GOLDEN_GAMMA, expand_counts

# Number of output positions sampled per key, and number of keys per walk.
SAMPLED_POSITIONS = 4
KEYS_PER_WALK = 3
# Window widths in symbols. Sequences longer than the largest width span several windows.
WINDOW_WIDTHS = (1, 3, 6, 12, 24, 48, 96)

_CALIBRATION_TRIALS = 1_000
_MAX_WALKS = 500


@dataclass(frozen=True)
class RandomWalk:
    """One random embedding: a hash multiplier per step, and the ascending steps sampled per key."""

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, width: int, rng: np.random.Generator) -> RandomWalk:
        """Generate a walk that covers most of a window, with stratified sampling of its steps."""
        stratum_size = math.ceil(1.6 * width / SAMPLED_POSITIONS)
        samples = rng.integers(stratum_size, size=(KEYS_PER_WALK, SAMPLED_POSITIONS))
        samples += stratum_size * np.arange(SAMPLED_POSITIONS)
        return cls(
            rng.integers(1 << 16, size=samples.max() + 1, dtype=np.uint16) | 1, samples
        )

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, width: int
    ) -> Iterator[np.ndarray]:
        """Embed all windows at once, and yield one array of keys per sample."""
        low_bits = symbols.astype(np.uint16)
        pointers = starts.copy()
        last_positions = starts + (width - 1)
        emitted = dict.fromkeys(self.samples.ravel().tolist())
        for step, multiplier in enumerate(self.coins):
            if step in emitted:
                emitted[step] = symbols.take(np.minimum(pointers, last_positions))
            pointers += low_bits.take(pointers, mode="clip") * multiplier >> 15
        for first_step, *remaining_steps in self.samples.tolist():
            key = emitted[first_step] * GOLDEN_GAMMA
            for step in remaining_steps:
                key += emitted[step]
                key *= GOLDEN_GAMMA
            yield key


@dataclass(frozen=True)
class EmbeddingScheme:
    """The random walks used to embed windows of one width.

    Query texts are embedded at every ``stride``-th symbol and indexed sequences at every symbol,
    so an exact copy always has a window that aligns with an indexed window.
    """

    width: int
    walks: tuple[RandomWalk, ...] = ()

    @property
    def stride(self) -> int:
        """The distance between consecutive window starts in a query text."""
        return max(1, self.width // 3)

    @property
    def shortest(self) -> int:
        """The minimum sequence length that contains a full query window at any alignment."""
        return self.width + self.stride - 1

    def windows(
        self, lengths: np.ndarray, stride: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence index and offset of every window, given the sequence lengths."""
        sequence_indices, window_indices = expand_counts(
            np.maximum((lengths - self.width) // stride + 1, 0)
        )
        return sequence_indices, window_indices * stride

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array of window keys per hash table."""
        for walk in self.walks:
            yield from walk.keys(symbols, starts, self.width)


def window_width(length: int) -> int:
    """Return the largest window width usable for a sequence of this length."""
    return max(
        width for width in WINDOW_WIDTHS if EmbeddingScheme(width).shortest <= length
    )


def allowed_edits(length: int, edit_rate: float) -> int:
    """Return the maximum number of edits allowed for a sequence of this length."""
    return math.floor(length * edit_rate + 1e-9)


def calibrate_scheme(
    width: int, edit_rate: float, recall: float, seed: int
) -> EmbeddingScheme:
    """Add walks until the scheme reaches ``recall`` on copies with the maximum allowed edits.

    The trials use the worst-case lengths for the width: the shortest, and the first that allows
    one more edit. The measured recall must exceed the target by two standard errors.
    """
    rng = np.random.default_rng([seed, width])
    base_scheme = EmbeddingScheme(width)
    lengths = [base_scheme.shortest]
    if edit_rate:
        next_edit_length = math.ceil(
            (allowed_edits(base_scheme.shortest, edit_rate) + 1) / edit_rate - 1e-9
        )
        lengths.append(min(next_edit_length, 2 * base_scheme.shortest))
    trials = [
        _generate_edited_copies(base_scheme, n, allowed_edits(n, edit_rate), rng)
        for n in lengths
    ]
    required_recall = min(
        1.0, recall + 2 * math.sqrt(recall * (1 - recall) / _CALIBRATION_TRIALS)
    )

    walks = []
    detected = np.zeros((len(trials), _CALIBRATION_TRIALS), bool)
    while detected.mean(axis=1).min() < required_recall:
        if len(walks) == _MAX_WALKS:
            raise ValueError(
                f"A recall of {recall} is out of reach at an edit rate of {edit_rate}"
            )
        walks.append(walk := RandomWalk.draw(width, rng))
        for hits, (originals, copies, window_to_copy) in zip(detected, trials):
            for index_keys, query_keys in zip(
                walk.keys(*originals, width), walk.keys(*copies, width)
            ):
                hits[window_to_copy[np.isin(query_keys, index_keys)]] = True
    return EmbeddingScheme(width, tuple(walks))


def _generate_edited_copies(
    scheme: EmbeddingScheme, length: int, n_edits: int, rng: np.random.Generator
) -> tuple:
    """Generate random sequences and edited copies padded with random symbols.

    Return both as (symbols, window starts), followed by the copy index of each query window.
    """

    def random_symbols(*shape: int) -> np.ndarray:
        return rng.integers(1 << 64, size=shape, dtype=np.uint64)

    originals = random_symbols(_CALIBRATION_TRIALS, length)
    copies = random_symbols(_CALIBRATION_TRIALS, length + n_edits + 2 * scheme.stride)
    for original, copy in zip(originals, copies):
        # Each edit is a deletion (0 repeats), a substitution (1) or an insertion (2).
        edit_positions = rng.permutation(length)[:n_edits]
        repeats = np.ones(length, int)
        repeats[edit_positions] = rng.integers(3, size=n_edits)
        edited = np.repeat(original, repeats)
        overwritten = (
            np.cumsum(repeats)[edit_positions[repeats[edit_positions] > 0]] - 1
        )
        edited[overwritten] = random_symbols(len(overwritten))
        shift = rng.integers(scheme.stride)
        copy[shift : shift + len(edited)] = edited

    def build_windows(sequences: np.ndarray, stride: int) -> tuple[tuple, np.ndarray]:
        sequence_indices, offsets = scheme.windows(
            np.full(_CALIBRATION_TRIALS, sequences.shape[1]), stride
        )
        return (
            sequences.ravel(),
            sequence_indices * sequences.shape[1] + offsets,
        ), sequence_indices

    return build_windows(originals, 1)[0], *build_windows(copies, scheme.stride)
