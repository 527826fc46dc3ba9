"""Marginals of a linear-chain conditional random field (Lafferty, McCallum and Pereira 2001).

All sequences in a shard are concatenated and split into equal-length lanes that are processed in lockstep, so a very
long text takes no more steps than a short one. Each lane starts from a guess of its input message and is recomputed
whenever the previous lane's output changes, until convergence. The result matches a single sequential pass.
"""

import math
from typing import NamedTuple

import numpy as np

_MAX_LANE_LENGTH = 256
_CONVERGENCE_TOLERANCE = 1e-12


class Marginals(NamedTuple):
    """The probability of each label at each position, and the expected count of each transition."""

    labels: np.ndarray
    transitions: np.ndarray


def marginals(
    scores: np.ndarray,
    is_start: np.ndarray,
    transitions: np.ndarray,
    initial: np.ndarray,
) -> Marginals:
    """Run forward-backward on one row of label ``scores`` per position. ``is_start`` marks where sequences begin.

    ``transitions[a, b]`` scores label ``b`` after ``a``, and ``initial`` a sequence's first label. All are in log space.
    """
    emissions = np.ascontiguousarray(scores.T, float)
    emissions = np.exp(emissions - emissions.max(axis=0))
    transmat = np.exp(transitions.astype(float) - transitions.max())
    alpha = emissions * _forward_messages(
        emissions, is_start, transmat.T, np.exp(initial - initial.max())
    )
    beta = _forward_messages(
        emissions[:, ::-1], np.roll(is_start, -1)[::-1], transmat, np.ones(len(initial))
    )[:, ::-1]
    posteriors = alpha * beta
    left = alpha[:, :-1]
    right = (emissions * beta)[:, 1:]
    weights = ~is_start[1:] / np.sum(left * (transmat @ right), axis=0)
    return Marginals(
        (posteriors / posteriors.sum(axis=0)).T, transmat * ((left * weights) @ right.T)
    )


def _forward_messages(
    emissions: np.ndarray,
    is_start: np.ndarray,
    transmat: np.ndarray,
    initial: np.ndarray,
) -> np.ndarray:
    """Return each position's incoming message from earlier in its sequence, one per column, up to a scale factor."""
    n_labels, size = emissions.shape
    length = min(math.isqrt(size) + 1, _MAX_LANE_LENGTH)
    # The last lane ends in padding, so its output message is never needed.
    n_lanes = size // length + 1
    initial = initial[:, None]
    padding = (0, n_lanes * length - size)
    lanes = (
        np.pad(emissions, ((0, 0), padding), constant_values=1)
        .reshape(n_labels, n_lanes, length)
        .transpose(2, 0, 1)
    )
    lanes = lanes.copy()
    resets = np.pad(is_start, padding).reshape(n_lanes, length).T
    incoming = np.empty_like(lanes)
    lane_inputs = np.tile(initial, n_lanes + 1)
    pending = np.arange(n_lanes)
    while len(pending):
        message = lane_inputs[:, pending]
        for step, (emission, reset) in enumerate(
            zip(lanes.take(pending, axis=2), resets[:, pending], strict=True)
        ):
            incoming[step][:, pending] = message = np.where(reset, initial, message)
            message = transmat @ (message * emission)
            message /= message.sum(axis=0)
        has_changed = (
            np.abs(message - lane_inputs[:, pending + 1])
            > _CONVERGENCE_TOLERANCE * message
        ).any(axis=0)
        lane_inputs[:, pending + 1] = message
        pending = pending[has_changed & (pending + 1 < n_lanes)] + 1
    return incoming.transpose(1, 2, 0).reshape(n_labels, -1)[:, :size]
