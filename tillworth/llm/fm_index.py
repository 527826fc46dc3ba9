"""FM-index over a single shard (Ferragina and Manzini 2000). All queries are vectorized."""

import numpy as np

SAMPLE_EVERY = 16
NO_SYMBOL = -1


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self.words)
        self.before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree in wavelet matrix layout: one bit vector per level, zeros first (Claude and Navarro 2012).

    It branches on the least significant bit first, so the leaves are sorted by symbol. A traversal therefore
    ends at the symbol's rank plus the count of all smaller symbols, which is the last-to-first (LF) mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self.levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. Defaults to the symbol at that position."""
        for level, bits in enumerate(self.levels):
            goes_right = (
                bits.get(positions) if symbols is None else symbols & (1 << level) != 0
            )
            n_ones = bits.rank(positions)
            positions = np.where(goes_right, bits.zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """An index over a sequence of positive integers that stores neither the sequence nor its full suffix array."""

    def __init__(self, symbols: np.ndarray):
        terminated = np.append(symbols, 0).astype(
            np.min_scalar_type(symbols.max(initial=0))
        )
        suffix_array = _sort_suffixes(terminated)
        is_sampled = suffix_array % SAMPLE_EVERY == 0
        self.size = len(terminated)
        self.preceding = WaveletTree(terminated[suffix_array - 1])
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match, using backward search.

        Each row is one pattern, left-padded with ``NO_SYMBOL``. Its symbols must all occur in the indexed sequence.
        """
        ranges = np.tile([0, self.size], (len(patterns), 1))
        active = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            active = active[
                (patterns[active, column] != NO_SYMBOL)
                & (ranges[active, 0] < ranges[active, 1])
            ]
            ranges[active] = self.preceding.sorted_rank(
                ranges[active], patterns[active, column, None]
            )
        counts = ranges[:, 1] - ranges[:, 0]
        rows = np.arange(counts.sum()) + np.repeat(
            ranges[:, 1] - np.cumsum(counts), counts
        )
        return np.repeat(np.arange(len(patterns)), counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to positions by following the LF mapping until a sampled suffix is reached."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_EVERY):
            is_sampled = self.sampled.get(rows)
            starts[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.preceding.sorted_rank(rows[~is_sampled])
        return starts


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. In prose, few remain after four words."""
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    keys, prefix_len = symbols.astype(np.int64), 1
    while len(tied):
        keys, order = _sort_with_order(keys)
        suffix_array[tied] = reordered = suffix_array[tied[order]]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[reordered] = group_ranks = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        keys = (
            group_ranks[still_tied] * size + ranks[reordered[still_tied] + prefix_len]
        )
        prefix_len *= 2
    return suffix_array


def _sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When the indices fit in the keys' low bits, sorting the packed values is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
