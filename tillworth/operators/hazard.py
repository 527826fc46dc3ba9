"""Proportional hazards model of the time between a customer's purchases (Cox 1972; Breslow 1974).

Each purchase period starts an interval that ends at the customer's next period (the event). The last interval is
right-censored at its duration so far. Dropping censored intervals would underestimate the time to repurchase.

Durations are whole weeks, so intervals can be aggregated by duration before taking cumulative sums. A Newton step is
then one Spark aggregation with a row per duration. The date range bounds that row count, regardless of log size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworth.functions.calendar import running_week
from tillworth.functions.literals import array_literal, literal_table
from tillworth.operators.history import Purchases, ShortLogError, customer_window
from tillworth.sources.scratch import materialize

HORIZON_WEEKS = 13
MAX_PASSES = 60

# Covariates known at the start of an interval.
FEATURES = {
    "timelag": "double(timelag)",
    "log_purchases": "ln(purchase_seq)",
    "log_gross": "IF(gross < 0, 0, log1p(double(gross)))",
}

# A fit has converged when no coefficient would move by more than this per standard deviation of its feature.
_STEP_TOLERANCE = 1e-8
# Minimum eigenvalue of the information matrix, per event, for a direction to be treated as identifiable.
_MIN_INFORMATION = 1e-10
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class HazardModel:
    """A fitted Cox model: ``coefficients`` by feature, plus event count and cumulative hazard per duration in ``weeks``.

    The ``cumulative`` hazard is evaluated at the feature means, ``centre``. ``converged`` is false when a coefficient
    diverges to infinity, which happens when a feature perfectly orders the durations (monotone likelihood).
    """

    coefficients: dict[str, float]
    centre: np.ndarray
    weeks: np.ndarray
    n_ended: np.ndarray
    cumulative: np.ndarray
    converged: bool

    def baseline(self) -> Iterator[tuple[int, int, float]]:
        """Return each duration with its event count and baseline cumulative hazard (all features 0)."""
        baseline_hazard = self.cumulative * np.exp(
            -self.centre @ list(self.coefficients.values())
        )
        return zip(
            self.weeks.tolist(),
            self.n_ended.tolist(),
            baseline_hazard.tolist(),
            strict=True,
        )


class _LikelihoodEvaluation(NamedTuple):
    """The log partial likelihood, its derivatives and the cumulative hazard for one coefficient vector."""

    likelihood: float
    gradient: np.ndarray
    information: np.ndarray
    weeks: np.ndarray
    n_ended: np.ndarray
    cumulative: np.ndarray


def build_purchase_intervals(purchases: Purchases) -> DataFrame:
    """Materialise one interval per period: duration in running ``weeks``, event flag ``ended`` and the ``FEATURES``.

    Open intervals are censored at the log's latest week. A period with a null amount has a null ``log_gross``.
    """
    next_week = F.lead(running_week()).over(customer_window())
    latest_week = purchases.periods().agg(F.max(running_week())).first()[0]
    weeks = (F.coalesce(next_week, F.lit(latest_week)) - running_week()).alias("weeks")
    features = (F.expr(sql).alias(name) for name, sql in FEATURES.items())
    return materialize(
        purchases.history().select(
            "cust_key", weeks, next_week.isNotNull().alias("ended"), *features
        )
    )


def fit_hazard(intervals: DataFrame) -> HazardModel:
    """Maximise the partial likelihood over intervals with no missing features, using Breslow's method for ties.

    An interval is at risk up to and including its duration. A constant feature gets a coefficient of 0.
    """
    complete_cases = intervals.dropna(subset=list(FEATURES))
    means = F.array(*map(F.avg, FEATURES))
    inverse_sds = F.array(
        *(
            F.when(F.min(x) < F.max(x), 1 / F.stddev_pop(x)).otherwise(0.0)
            for x in FEATURES
        )
    )
    n_events, centre, scale = map(
        np.array, complete_cases.agg(F.count_if("ended"), means, inverse_sds).first()
    )
    if not n_events:
        raise ShortLogError(
            "Cannot fit the hazard: no customer has bought again after a period with a known amount."
        )

    beta = np.zeros(len(FEATURES))
    step = 0
    best = None
    ranks = []
    for _ in range(MAX_PASSES):
        trial = _evaluate_partial_likelihood(
            complete_cases, beta + step * scale, centre
        )
        if (
            best
            and not best.likelihood * (1 + _ROUNDING_TOLERANCE) - _ROUNDING_TOLERANCE
            <= trial.likelihood
            < np.inf
        ):
            step = step / 2
            continue
        beta, best = beta + step * scale, trial
        eigvals, eigvecs = np.linalg.eigh(best.information * np.outer(scale, scale))
        identifiable = eigvals > _MIN_INFORMATION * n_events
        step = eigvecs[:, identifiable] @ (
            eigvecs[:, identifiable].T @ (best.gradient * scale) / eigvals[identifiable]
        )
        ranks.append(identifiable.sum())
        if within_tolerance := np.abs(step).max() < _STEP_TOLERANCE:
            break
    coefficients = dict(zip(FEATURES, beta.tolist(), strict=True))
    # The information matrix loses rank as a coefficient diverges, so convergence also requires an unchanged rank.
    converged = bool(within_tolerance and ranks[-1] == ranks[0])
    return HazardModel(
        coefficients, centre, best.weeks, best.n_ended, best.cumulative, converged
    )


def predict_return_probabilities(
    intervals: DataFrame, model: HazardModel, horizon_weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Return each customer's ``idle_weeks`` and ``p_return``, the probability of a purchase within the horizon.

    ``intervals`` must be the data the model was fitted on. ``p_return`` is null if the open interval lacks a feature.
    """
    if horizon_weeks < 0:
        raise ValueError(f"horizon_weeks must be 0 or more, not {horizon_weeks}.")
    deltas = (
        model.cumulative[
            np.searchsorted(model.weeks, model.weeks + horizon_weeks, "right") - 1
        ]
        - model.cumulative
    )
    lookup = literal_table(
        intervals.sparkSession,
        zip(model.weeks.tolist(), deltas.tolist()),
        "weeks int, ahead double",
    )
    hazard = F.col("ahead") * _relative_hazard(
        np.array(list(model.coefficients.values())), model.centre
    )
    return (
        intervals.filter("NOT ended")
        .join(F.broadcast(lookup), "weeks", "left")
        .select(
            "cust_key",
            F.col("weeks").alias("idle_weeks"),
            (0.0 - F.expm1(-hazard)).alias("p_return"),
        )
    )


def _centre_features(centre: np.ndarray) -> list[Column]:
    return [
        F.col(name) - mean for name, mean in zip(FEATURES, centre.tolist(), strict=True)
    ]


def _relative_hazard(beta: np.ndarray, centre: np.ndarray) -> Column:
    coefficients = array_literal(beta.tolist(), "double")
    return F.exp(
        sum(
            coefficients[index] * feature
            for index, feature in enumerate(_centre_features(centre))
        )
    )


def _evaluate_partial_likelihood(
    intervals: DataFrame, beta: np.ndarray, centre: np.ndarray
) -> _LikelihoodEvaluation:
    """Evaluate the likelihood and its derivatives from per-duration event sums and hazard-weighted feature moments."""
    terms = [F.lit(1.0), *_centre_features(centre)]
    event_sums = (F.sum(F.when(F.col("ended"), term).otherwise(0.0)) for term in terms)
    weighted_sums = (
        F.sum(F.col("r") * left * right)
        for left, right in combinations_with_replacement(terms, 2)
    )
    sums = (
        intervals.withColumn("r", _relative_hazard(beta, centre))
        .groupBy("weeks")
        .agg(*event_sums, *weighted_sums)
    )
    weeks, *columns = (
        column.to_numpy() for column in sums.toArrow().sort_by("weeks").columns
    )
    event_totals, moments = np.split(np.column_stack(columns), [len(terms)], axis=1)

    at_risk, (row_idx, col_idx) = np.empty(
        (len(weeks), len(terms), len(terms))
    ), np.triu_indices(len(terms))
    at_risk[:, row_idx, col_idx] = at_risk[:, col_idx, row_idx] = np.cumsum(
        moments[::-1], axis=0
    )[::-1]
    n_events = event_totals[:, 0]
    observed = event_totals[:, 1:].sum(axis=0)
    # An oversized step may overflow. The likelihood is then non-finite, and the caller backtracks.
    with np.errstate(all="ignore"):
        total_risk = np.where(n_events > 0, at_risk[:, 0, 0], 1)
        means = at_risk[:, 0, 1:] / total_risk[:, None]
        second_moments = at_risk[:, 1:, 1:] / total_risk[:, None, None]
        information = (
            np.tensordot(n_events, second_moments, 1) - means.T * n_events @ means
        )
        likelihood = (
            observed @ beta - n_events @ np.log(total_risk)
            if np.isfinite(information).all()
            else np.nan
        )
        cumulative = np.cumsum(n_events / total_risk)
        gradient = observed - n_events @ means
    return _LikelihoodEvaluation(
        likelihood,
        gradient,
        information,
        weeks.astype(int),
        n_events.astype(int),
        cumulative,
    )
