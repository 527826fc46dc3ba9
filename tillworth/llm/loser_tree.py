"""K-way merge of sorted runs using a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = object()


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Yield the items of all runs in sorted order. The merge is stable: ties go to the earlier run.

    Each internal node stores the run that lost the comparison at that node. When the winning run advances, only
    the path from its leaf to the root is re-evaluated, at a cost of one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]

    def precedes(i: int, j: int) -> bool:
        if heads[i] is _EXHAUSTED or heads[j] is _EXHAUSTED:
            return heads[j] is _EXHAUSTED
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    n_runs = len(iterators)
    losers = [0] * n_runs
    winners = [*[0] * n_runs, *range(n_runs)]
    for node in reversed(range(1, n_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    while iterators and heads[winner := winners[1]] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = n_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
        winners[1] = winner
