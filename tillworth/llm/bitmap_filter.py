"""A guaranteed upper bound on probability Jaccard similarity, using bitmaps about a tenth the size of the text.

Each shingle flips one bit of its text's bitmap (Sandes, Teodoro and Melo 2020). Shared shingles cancel, so the Hamming
distance between two bitmaps is a lower bound on the number of unshared shingles. Every shingle has a weight of at
least 1, which bounds the odds described in ``tillworth.llm.prefix_filter``. Unlike a signature, the bound is tight
enough to prune two edits of the same text that fall just below the near-duplicate threshold.
"""

from collections.abc import Sequence

import numpy as np

from tillworth.llm.probminhash import WeightedShingles
from tillworth.llm.words import mix_bits

BITMAP_TYPE = "bits binary, size int, total double"

_MIN_BITS_PER_SHINGLE = 4


def bitmap(profile: WeightedShingles) -> dict:
    """Build a text's bitmap: ``bits`` (a power of two in length), ``size`` (shingle count) and ``total`` weight."""
    n_bits = max(1 << (_MIN_BITS_PER_SHINGLE * len(profile.shingles)).bit_length(), 64)
    flip_counts = np.bincount(
        mix_bits(profile.shingles).view(np.int64) & (n_bits - 1), minlength=n_bits
    )
    return {
        "bits": np.packbits(flip_counts & 1).tobytes(),
        "size": len(profile.shingles),
        "total": profile.weights.sum(),
    }


class Bitmaps:
    """Bitmaps for a batch of texts. When two differ in length, the longer is XOR-folded to the shorter length."""

    def __init__(self, bitmaps: Sequence[dict]):
        self._words = [np.frombuffer(entry["bits"], np.uint64) for entry in bitmaps]
        self._lengths = np.array(list(map(len, self._words)))
        self._sizes, self._totals = (
            np.array([entry[name] for entry in bitmaps]) for name in ("size", "total")
        )
        self._folded = {}

    def most_similarity(self, text_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the similarity between a text and each candidate."""
        lengths = np.minimum(self._lengths[candidates], self._lengths[text_index])
        distances = np.zeros(len(candidates))
        for length in set(lengths.tolist()):
            row_indices, matrix = self._fold(length)
            diff_bits = (
                matrix[row_indices[candidates[lengths == length]]]
                ^ matrix[row_indices[text_index]]
            )
            distances[lengths == length] = np.bitwise_count(diff_bits).sum(axis=1)
        size_a = self._sizes[text_index]
        sizes_b = self._sizes[candidates]
        max_overlap = np.minimum(
            (size_a + sizes_b - distances) / 2, np.minimum(size_a, sizes_b)
        )
        frac_a = 1 - (size_a - max_overlap) / self._totals[text_index]
        frac_b = 1 - (sizes_b - max_overlap) / self._totals[candidates]
        return (
            frac_a
            * frac_b
            / np.maximum(frac_a + frac_b - frac_a * frac_b, np.finfo(float).tiny)
        )

    def _fold(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """XOR-fold bitmaps of at least ``length`` words to that length. Return each text's row index and the matrix."""
        if length not in self._folded:
            folded = [
                np.bitwise_xor.reduce(words.reshape(-1, length))
                for words in self._words
                if len(words) >= length
            ]
            self._folded[length] = np.cumsum(self._lengths >= length) - 1, np.array(
                folded
            )
        return self._folded[length]
