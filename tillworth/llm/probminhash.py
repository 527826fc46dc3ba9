"""ProbMinHash signatures (Ertl 2020) and the probability Jaccard similarity they estimate."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillworth.llm.words import mix_bits, shingle_hashes

_STREAM_STEP = 0x9E3779B97F4A7C15
_MAX_BURST_SIZE = 64


class WeightedShingles(NamedTuple):
    """A text's distinct shingle hashes in ascending order, and their weights."""

    shingles: np.ndarray
    weights: np.ndarray


def compute_weighted_shingles(
    texts: Sequence[bytes], shingle_words: int
) -> list[WeightedShingles]:
    """Weight each text's shingles by ``1 + ln(count)``, so a heavily repeated line cannot dominate the text."""
    shingle_counts = (
        np.unique(hashes, return_counts=True)
        for hashes in shingle_hashes(texts, shingle_words)
    )
    return [
        WeightedShingles(shingles, 1 + np.log(counts))
        for shingles, counts in shingle_counts
    ]


def compute_signatures(profiles: Sequence[WeightedShingles], size: int) -> np.ndarray:
    """Compute each profile's signature: the first shingle to arrive at each of ``size`` registers, or zeros if empty.

    Each shingle seeds a Poisson process with its weight as the rate, and each arrival goes to a random register.
    A process stops once its arrival time exceeds its text's largest register time, since it can no longer update any
    register. This takes about ``n + size * ln(size)`` arrivals for ``n`` shingles, versus ``n * size`` for plain MinHash.
    """
    shingles = np.concatenate([profile.shingles for profile in profiles])
    rates = np.concatenate([profile.weights for profile in profiles])
    text_indices = np.repeat(
        np.arange(len(profiles)), [len(profile.shingles) for profile in profiles]
    )
    min_times = np.full(len(profiles) * size, np.inf)
    signatures = np.zeros(len(profiles) * size, np.uint64)
    last_times, n_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        draw_indices = np.arange(
            n_draws,
            n_draws := n_draws + min(n_draws // 2 + 1, _MAX_BURST_SIZE),
            dtype=np.uint64,
        )
        bits = mix_bits(shingles + draw_indices[:, None] * _STREAM_STEP)
        intervals = -np.log(((bits >> 24).view(np.int64) + 0.5) / 2**40) / rates
        times = last_times + np.cumsum(intervals, axis=0)
        registers = text_indices * size + (
            (bits & 0xFFFFFF).view(np.int64) * size >> 24
        )
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[registers])
        signatures[registers.ravel()[min_indices]] = shingles[
            min_indices % len(shingles)
        ]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, size).max(axis=1)[text_indices]
        )
        shingles = shingles[active]
        rates = rates[active]
        text_indices = text_indices[active]
        last_times = times[-1, active]
    return signatures.reshape(-1, size)


def band_hashes(registers: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding with the band index so that hashes differ between bands."""
    hashes = np.arange(n_bands, dtype=np.uint64)
    for row in np.moveaxis(registers.reshape(len(registers), n_bands, -1), 2, 0):
        hashes = mix_bits(hashes * _STREAM_STEP + row)
    return hashes.view(np.int64)


def probability_jaccard(left: WeightedShingles, right: WeightedShingles) -> float:
    """Compute the exact similarity: the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared shingles ``i``.

    With shingles sorted by ``x / y``, the maximum is the ``y`` term before ``i`` and the ``x`` term from ``i`` onward.
    """
    if not len(right.shingles):
        return 0.0
    indices = np.searchsorted(right.shingles[:-1], left.shingles)
    is_shared = right.shingles[indices] == left.shingles
    x = left.weights[is_shared]
    y = right.weights[indices[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = left.weights.sum() - (np.cumsum(x) - x)
    y_prefix_sum = right.weights.sum() - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))
