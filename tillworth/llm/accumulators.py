"""Term-at-a-time ranking of one shard with a limited number of accumulators (Moffat and Zobel 1996).

Query terms are processed rarest first. Initially, any posting may create an accumulator. Once the remaining terms
cannot raise a new document to the k-th best partial score, no more accumulators are created. The long posting lists
of common terms are then probed only for the remaining candidates, so their scores stay exact.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """A term's posting list: ascending shard document indices (``places``), ``impacts``, and max impact (``bound``)."""

    places: np.ndarray
    impacts: np.ndarray
    bound: int


class TopKResult(NamedTuple):
    """The top document indices (``places``) in rank order, their ``scores``, and the number of accumulators used."""

    places: np.ndarray
    scores: np.ndarray
    n_accumulators: int


def top_documents(
    terms: Sequence[tuple[int, Postings]], n_docs: int, k: int, other_scores: np.ndarray
) -> TopKResult:
    """Return the top ``k`` documents with a positive score, given weighted terms ordered rarest first.

    Ties are broken by document index. ``other_scores`` holds final scores from other shards. A document is pruned
    if ``k`` others outscore it, including those from other shards.
    """

    def get_kth_best(scores: np.ndarray) -> int:
        all_scores = np.concatenate([other_scores, scores])
        return (
            max(int(np.partition(all_scores, -k)[-k]), 1) if len(all_scores) >= k else 1
        )

    remaining_bound = total_bound = sum(
        weight * postings.bound for weight, postings in terms
    )
    accumulators = np.zeros(n_docs, np.int64)
    threshold = get_kth_best(other_scores[:0])
    n_processed = 0
    while remaining_bound >= threshold:
        weight, (doc_indices, impacts, max_impact) = terms[n_processed]
        accumulators[doc_indices] += weight * impacts
        remaining_bound = remaining_bound - weight * max_impact
        n_processed = n_processed + 1
        # No partial score can exceed the remaining bound until half of the total bound has been processed.
        if 2 * remaining_bound < total_bound:
            threshold = get_kth_best(accumulators[accumulators >= threshold])

    candidates = np.flatnonzero(accumulators >= threshold - remaining_bound)
    scores = accumulators[candidates]
    for weight, (doc_indices, impacts, max_impact) in terms[n_processed:]:
        if not len(candidates):
            break
        positions = doc_indices[:-1].searchsorted(candidates)
        scores += weight * impacts[positions] * (doc_indices[positions] == candidates)
        remaining_bound -= weight * max_impact
        can_reach_top_k = scores >= get_kth_best(scores) - remaining_bound
        candidates, scores = candidates[can_reach_top_k], scores[can_reach_top_k]
    top_k = np.argsort(-scores, kind="stable")[:k]
    return TopKResult(candidates[top_k], scores[top_k], np.count_nonzero(accumulators))
