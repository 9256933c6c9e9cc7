"""ProbMinHash signatures of weighted word shingles (Ertl, 2020) and the probability Jaccard similarity they estimate.

Each shingle generates a Poisson process with a rate proportional to its weight. Each arrival is assigned to a random
register, which stores the shingle with the earliest arrival. The probability that two texts match in a register
equals their probability Jaccard similarity, which reduces to ordinary Jaccard similarity when no shingle repeats.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.functions.runs import run_offsets, run_ids, positions_in_run
from shoptrail.llm.hashing import GOLDEN_GAMMA, Words, count_per_text, mix64

_REGISTER_BITS = np.uint64(20)
_MAX_ARRIVALS = 1 << 17


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles for a batch of texts, sorted by text and then hash, and weighted by occurrence count."""

    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build lowercase n-grams of ``width`` words. A shorter or empty text yields a single shingle."""
        words = Words.of(pc.utf8_lower(texts))
        padded_counts = np.maximum(words.counts, width)
        text_offsets = run_offsets(padded_counts)
        padded_hashes = np.zeros(text_offsets[-1], np.uint64)
        padded_hashes[
            np.repeat(text_offsets[:-1], words.counts) + positions_in_run(words.counts)
        ] = words.hashes()
        window_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
        for i in range(width):
            window_hashes = (
                window_hashes * GOLDEN_GAMMA + padded_hashes[i : i + len(window_hashes)]
            )
        shingle_counts = padded_counts - width + 1
        shingle_hashes = window_hashes[
            np.repeat(text_offsets[:-1], shingle_counts)
            + positions_in_run(shingle_counts)
        ]
        text_indices, hashes, weights = count_per_text(
            run_ids(shingle_counts), mix64(shingle_hashes)
        )
        return cls(
            text_indices, hashes, weights, run_offsets(np.bincount(text_indices))
        )

    def totals(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return the hash of the earliest-arriving shingle for each text and register.

    Sampling stops for a shingle once its arrival time passes the maximum across its text's registers, since it can
    no longer update any. In long texts nearly all stop after one arrival, so the cost is about one draw per shingle.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    text_indices = shingles.owners
    hashes = shingles.hashes.view(np.uint64)
    mean_intervals = shingles.totals()[text_indices] / shingles.weights
    last_times = np.zeros(len(text_indices))
    num_drawn = 0
    while len(text_indices):
        batch_size = max(1, min(num_drawn // 2, _MAX_ARRIVALS // len(text_indices)))
        draws = mix64(
            hashes
            + np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
        )
        times = _to_exponential(draws) * mean_intervals
        times[0] += last_times
        for arrival in range(1, batch_size):
            times[arrival] += times[arrival - 1]
        register_indices = text_indices * num_registers + _to_register_index(
            draws, num_registers
        )
        np.minimum.at(min_times, register_indices.ravel(), times.ravel())
        is_min = times == min_times[register_indices]
        signatures[register_indices[is_min]] = np.broadcast_to(hashes, is_min.shape)[
            is_min
        ]
        is_active = (
            times[-1]
            < min_times.reshape(num_texts, num_registers).max(axis=1)[text_indices]
        )
        text_indices = text_indices[is_active]
        hashes = hashes[is_active]
        mean_intervals = mean_intervals[is_active]
        last_times = times[-1][is_active]
        num_drawn += batch_size
    return signatures.reshape(num_texts, num_registers)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of consecutive registers to an LSH bucket key, mixing in positions to keep bands distinct."""
    register_hashes = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (
        register_hashes.reshape(len(register_hashes), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact similarity: the sum over shared shingles i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    After sorting by ``x / y``, the max is the ``y`` term up to i and the ``x`` term after it, so prefix sums suffice.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    right_indices = np.searchsorted(right_hashes, left_hashes) % len(right_hashes)
    is_shared = right_hashes[right_indices] == left_hashes
    x = left_weights[is_shared]
    y = right_weights[right_indices[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(
            1
            / (
                (left_weights.sum() - x.cumsum()) / x
                + (right_weights.sum() - y.sum() + y.cumsum()) / y
            )
        )
    )


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(
        ((draws >> _REGISTER_BITS).view(np.int64) + 0.5)
        / 2.0 ** (64 - int(_REGISTER_BITS))
    )


def _to_register_index(draws: np.ndarray, num_registers: int) -> np.ndarray:
    low_bits = draws & np.uint64((1 << int(_REGISTER_BITS)) - 1)
    return (low_bits * np.uint64(num_registers) >> _REGISTER_BITS).view(np.int64)
