"""Build a shard's suffix array by induced sorting, and its permuted longest common prefix (PLCP) array.

SA-IS follows Nong, Zhang and Chan (2009), and PLCP follows Kärkkäinen, Manzini and Puglisi (2009). The input
is a sequence of non-negative integers terminated by a unique 0 sentinel.
"""

import numpy as np

_EMPTY = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    counts = np.bincount(symbols)
    suffixes = np.empty(len(symbols), np.intp)
    if counts.max() == 1:
        suffixes[np.cumsum(counts)[symbols] - 1] = np.arange(len(symbols))
        return suffixes
    symbols = symbols.astype(np.min_scalar_type(len(counts)))
    is_s_type = _classify_suffixes(symbols)
    l_sorter = _InducedSorter(symbols, ~is_s_type, len(counts))
    is_s_type[-1] = False
    s_sorter = _InducedSorter(len(counts) - 1 - symbols, is_s_type, len(counts))

    def induce(lms_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        l_suffixes = l_sorter.order(lms_positions)
        s_suffixes = s_sorter.order(s_sorter.seeds_among(l_suffixes)[::-1])
        return l_suffixes, np.append(s_suffixes, len(symbols) - 1)[::-1]

    # Inducing from any order within their buckets sorts the leftmost S-type (LMS) suffixes by their LMS substrings.
    lms_positions = l_sorter.seeds
    sorted_lms = l_sorter.seeds_among(
        induce(lms_positions[np.argsort(symbols[lms_positions], kind="stable")])[1]
    )
    l_suffixes, s_suffixes = induce(
        lms_positions[
            build_suffix_array(_rank_lms_substrings(symbols, lms_positions, sorted_lms))
        ]
    )
    sizes = np.column_stack([l_sorter.counts, counts - l_sorter.counts]).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(counts)), sizes)
    suffixes[is_l_slot], suffixes[~is_l_slot] = l_suffixes, s_suffixes
    return suffixes


def compute_permuted_lcp(
    symbols: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and the length of their common prefix, in text order.

    If both suffixes are preceded by the same symbol, the LCP is that of the previous position minus one. Only the
    remaining (irreducible) positions are compared directly.
    """
    size = len(symbols)
    predecessors = np.empty(size, np.intp)
    predecessors[suffixes] = np.roll(suffixes, 1)
    preceding_symbols = np.roll(symbols, 1)
    irreducible = np.flatnonzero(preceding_symbols != preceding_symbols[predecessors])
    match_ends = np.arange(size)
    match_ends[irreducible] += _common_prefix_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(size)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (those smaller than the next). A run of equal symbols takes the type of its last position."""
    run_ends = np.flatnonzero(np.append(symbols[:-1] != symbols[1:], True))
    is_ascending = np.append(symbols[:-1] < symbols[1:], True)
    return np.repeat(is_ascending[run_ends], np.diff(run_ends, prepend=-1))


class _InducedSorter:
    """An induced sorting pass for one suffix type, seeded by the ordered suffixes that follow each run of that type.

    Each scanned suffix inserts the suffix one position earlier at the head of the latter's bucket. Slots up to the
    first empty one are processed as a batch, which is equivalent to a sequential scan and processes each slot once.
    """

    def __init__(self, symbols: np.ndarray, is_induced: np.ndarray, alphabet_size: int):
        self.symbols = symbols
        self.induces = np.append(False, is_induced[:-1])
        self.seeds = np.flatnonzero(self.induces & ~is_induced)
        self.counts = np.bincount(symbols.compress(is_induced), minlength=alphabet_size)
        sizes = np.column_stack(
            [self.counts, np.bincount(symbols[self.seeds], minlength=alphabet_size)]
        ).ravel()
        self.heads = (np.cumsum(sizes) - sizes)[::2]
        self.holds_seed = np.repeat(np.tile([False, True], alphabet_size), sizes)

    def seeds_among(self, suffixes: np.ndarray) -> np.ndarray:
        """Filter suffixes of the opposite type to those that are seeds."""
        return suffixes.compress(self.induces.take(suffixes))

    def order(self, seeds: np.ndarray) -> np.ndarray:
        """Return the induced suffixes in sorted order."""
        slots = np.full(len(self.holds_seed), _EMPTY)
        heads = self.heads.copy()
        slots[self.holds_seed] = seeds
        indices = np.arange(len(slots))
        scanned = 0
        lookahead = 64
        while scanned < len(slots):
            batch = slots[scanned : scanned + lookahead]
            min_index = batch.argmin()
            if batch[min_index] == _EMPTY:
                batch = batch[:min_index]
            scanned = scanned + len(batch)
            lookahead = min(lookahead // 2 + 2 * len(batch), 1 << 14)
            induced = batch.compress(self.induces.take(batch)) - 1
            buckets = self.symbols.take(induced)
            order = buckets.argsort(kind="stable")
            buckets = buckets.take(order).astype(np.intp)
            offsets = indices[: len(order)]
            # The last write to a bucket wins: the reversed update uses its first offset, the forward update its last.
            heads[buckets[::-1]] -= offsets[::-1]
            positions = heads.take(buckets) + offsets
            slots[positions], heads[buckets] = induced.take(order), positions + 1
        return slots[~self.holds_seed]


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    lms_indices = np.empty(len(symbols), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices[sorted_lms]
    lengths = np.diff(lms_positions, append=len(symbols) - 1)[lms_indices] + 1
    differs = np.append(False, lengths[1:] != lengths[:-1])
    tied, depth = np.flatnonzero(~differs)[1:], 0
    while len(tied):
        mismatch = symbols[depth:].take(sorted_lms[tied]) != symbols[depth:].take(
            sorted_lms[tied - 1]
        )
        differs[tied] = mismatch
        depth += 1
        tied = tied.compress(~mismatch & (lengths[tied] > depth))
    ranks = np.empty(len(lms_positions), np.intp)
    ranks[lms_indices] = np.cumsum(differs)
    return ranks


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of distinct suffixes, comparing eight bytes at a time."""
    stride = 8 // symbols.itemsize
    chunks = np.ndarray(
        len(symbols), "<u8", np.pad(symbols, (0, stride)), strides=symbols.itemsize
    )
    lengths = np.empty(len(left), np.intp)
    pending = np.arange(len(left))
    depth = 0
    while len(pending):
        difference = chunks[depth:][left] ^ chunks[depth:][right]
        equal_bits = np.bitwise_count(~difference & (difference - 1)).astype(np.intp)
        lengths[pending] = depth + equal_bits // (8 * symbols.itemsize)
        matching = np.flatnonzero(difference == 0)
        pending = pending[matching]
        left = left[matching]
        right = right[matching]
        depth = depth + stride
    return lengths
