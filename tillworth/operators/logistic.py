"""Unpenalised logistic regression that fits one or more models in shared passes over the data.

Rows with identical features are first aggregated into binomial counts. Each Newton step is then one grouped sum
of the gradient and the information matrix, regardless of the number of models. MLlib would need separate passes
for every fold or segment, and its convergence criterion ignores feature scale, which matters when one account's
amounts are a million times larger than the rest.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworth.functions.literals import array_literal
from tillworth.functions.numeric import logistic
from tillworth.sources.scratch import materialize

INTERCEPT = "intercept"
MAX_ITERATIONS = 100

# A fit has converged when the relative change in every coefficient is within this tolerance.
_STEP_TOLERANCE = 1e-5
# Separable classes have no finite optimum, so also stop when the predicted deviance reduction is this small.
_GAIN_TOLERANCE = 1e-16
# A feature is collinear if the preceding terms leave less than this fraction of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


class UnfinishedFitError(RuntimeError):
    """Raised when a fit reaches its iteration or attempt limit. The model is not published."""


class SingleClassError(ValueError):
    """Raised when the training labels do not include both classes."""

    def __init__(self, n_rows: int, positives: int):
        super().__init__(
            f"Cannot fit a model: the training labels have one class ({positives} of {n_rows} rows are positive)."
            " The log must be longer than the churn limit, and hold both churned and retained customers."
        )
        self.n_rows = n_rows
        self.positives = positives


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients keyed by ``intercept`` or feature column name. None marks a collinear feature."""

    coefficients: Mapping[str, float | None]

    def log_odds(self) -> Column:
        """Return the linear predictor, or null if any feature is null."""
        return F.expr(
            " + ".join(
                f"{value!r}D * double({column})" for column, value in self._terms()
            )
        )

    def exact_log_odds(self) -> Column:
        """Return the linear predictor using decimal arithmetic, so that mathematically equal scores tie."""
        format_decimal = partial(np.format_float_positional, precision=18, trim="-")
        return F.expr(
            " + ".join(
                f"{format_decimal(value)}BD * {column}"
                for column, value in self._terms()
            )
        )

    def probability(self) -> Column:
        """Return the probability of the positive class, or null if any feature is null."""
        return logistic(self.log_odds())

    def _terms(self) -> Iterator[tuple[str, float]]:
        for term, value in self.coefficients.items():
            yield "1" if term == INTERCEPT else f"`{term}`", float(value or 0)


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model with its statistics."""

    model: LogisticModel
    std_errors: Mapping[str, float | None]
    n_rows: int
    positives: int
    deviance: float
    iterations: int

    @property
    def n_estimated(self) -> int:
        """The number of estimated coefficients, excluding collinear terms."""
        return sum(value is not None for value in self.model.coefficients.values())

    @property
    def null_deviance(self) -> float:
        """The deviance of the intercept-only model."""
        return _null_deviance(self.n_rows, self.positives)


def aggregate_binomial_counts(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``trials`` and ``positives`` per distinct feature vector, dropping rows with a null feature or label.

    The counts are sufficient statistics for the likelihood. With features in months and cents, the number of
    distinct vectors levels off as the log grows, and so does the cost of an iteration.
    """
    complete_rows = df.dropna(subset=[*features, label])
    grouped = complete_rows.groupBy(
        *by, *(F.expr(f"double({name}) AS {name}") for name in features)
    )
    return materialize(
        grouped.agg(F.expr("count(*) AS trials"), F.expr(f"sum({label}) AS positives"))
    )


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> LogisticFit:
    """Fit a single model with an intercept to a 0/1 label, ignoring rows with a null feature or label."""
    return fit_logistic_models(
        aggregate_binomial_counts(df, features, label).selectExpr("*", "0 AS model"),
        features,
        1,
    )[0]


def fit_logistic_models(
    counts: DataFrame, features: Sequence[str], n_models: int
) -> list[LogisticFit]:
    """Fit one model to the binomial counts for each ``model`` column value from 0 to ``n_models - 1``."""
    likelihood = _LikelihoodAggregator(counts, features)
    n_terms = len(features) + 1
    stats_at_zero = likelihood.evaluate(
        dict.fromkeys(range(n_models), np.zeros(n_terms))
    )
    solvers = [_NewtonSolver(stats_at_zero.get(model)) for model in range(n_models)]
    while proposals := {
        model: solver.proposal
        for model, solver in enumerate(solvers)
        if not solver.converged
    }:
        if max(solver.iterations for solver in solvers) > MAX_ITERATIONS:
            raise UnfinishedFitError(
                f"A logistic fit had not converged after {MAX_ITERATIONS} iterations."
            )
        for model, stats in likelihood.evaluate(proposals).items():
            solvers[model].advance(stats)
    return [solver.result([INTERCEPT, *features]) for solver in solvers]


def _null_deviance(n_rows: int, positives: int) -> float:
    rate = positives / n_rows
    return -2 * (positives * math.log(rate) + (n_rows - positives) * math.log1p(-rate))


@dataclass(frozen=True)
class _LikelihoodStats:
    """Likelihood statistics for one model at given coefficients, computed in a single pass."""

    n_rows: int
    positives: int
    deviance: float
    gradient: np.ndarray
    information: np.ndarray


class _LikelihoodAggregator:
    """Computes likelihood statistics in a single Spark aggregation that returns one row per model."""

    def __init__(self, counts: DataFrame, features: Sequence[str]):
        self.cases = counts
        terms = ["1D", *features]
        self.size = len(terms)
        self.upper = np.triu_indices(self.size)
        self.log_odds = " + ".join(
            f"_beta[{i}] * {term}" for i, term in enumerate(terms)
        )
        gradient = ", ".join(f"sum(_residual * {term})" for term in terms)
        information = ", ".join(
            f"sum(_weight * {terms[i]} * {terms[k]})"
            for i, k in zip(*self.upper, strict=True)
        )
        aggs = (
            "sum(trials)",
            "sum(positives)",
            "2 * sum(_loss)",
            f"array({gradient})",
            f"array({information})",
        )
        self.sums = [F.expr(f"{agg} AS _sum{i}") for i, agg in enumerate(aggs)]

    def evaluate(
        self, coefficients: Mapping[int, np.ndarray]
    ) -> dict[int, _LikelihoodStats]:
        betas = [
            coefficients[m].tolist() if m in coefficients else None
            for m in range(max(coefficients) + 1)
        ]
        # Derive both class probabilities from exp(-|eta|) to avoid overflow and loss of precision near 1.
        scored = (
            self.cases.withColumn(
                "_beta", F.get(array_literal(betas, "array<double>"), "model")
            )
            .filter("_beta IS NOT NULL")
            .selectExpr("*", f"{self.log_odds} AS _eta")
            .selectExpr(
                "*", "exp(-abs(_eta)) AS _tail", "trials - positives AS _negatives"
            )
            .selectExpr(
                "*",
                "IF(_eta > 0, 1, _tail) / (1 + _tail) AS _yes",
                "IF(_eta > 0, _tail, 1) / (1 + _tail) AS _no",
            )
            .selectExpr(
                "*",
                "positives * _no - _negatives * _yes AS _residual",
                "trials * _yes * _no AS _weight",
                "trials * log1p(_tail) + IF(_eta > 0, _negatives, positives) * abs(_eta) AS _loss",
            )
        )
        return {
            row[0]: self._unpack(*row[1:])
            for row in scored.groupBy("model").agg(*self.sums).collect()
        }

    def _unpack(
        self, n_rows: int, positives: int, deviance: float, gradient: list, upper: list
    ) -> _LikelihoodStats:
        information = np.zeros((self.size, self.size))
        information[self.upper] = information.T[self.upper] = upper
        return _LikelihoodStats(
            n_rows, positives, deviance, np.array(gradient), information
        )


class _NewtonSolver:
    """Newton solver for one model. Starts from the intercept-only fit and halves any step that increases deviance."""

    def __init__(self, stats_at_zero: _LikelihoodStats | None):
        n_rows, positives = (
            (stats_at_zero.n_rows, stats_at_zero.positives) if stats_at_zero else (0, 0)
        )
        if not 0 < positives < n_rows:
            raise SingleClassError(n_rows, positives)
        # With zero coefficients every probability is 0.5, so the intercept-only statistics can be derived from these.
        rate = positives / n_rows
        gram = 4 * stats_at_zero.information
        gradient = stats_at_zero.gradient + (0.5 - rate) * gram[0]
        stats = _LikelihoodStats(
            n_rows,
            positives,
            _null_deviance(n_rows, positives),
            gradient,
            rate * (1 - rate) * gram,
        )
        self.scale = np.sqrt(np.diag(gram) / n_rows)
        self.free = _find_independent_terms(gram)
        self.iterations = 1
        self._accept(np.eye(len(gram))[0] * math.log(rate / (1 - rate)), stats)

    @property
    def proposal(self) -> np.ndarray:
        return self.beta + self.step

    def advance(self, proposal_stats: _LikelihoodStats) -> None:
        self.iterations += 1
        if proposal_stats.deviance <= self.sums.deviance * (1 + 1e-12):
            self._accept(self.proposal, proposal_stats)
        else:
            self.step = self.step / 2

    def _accept(self, beta: np.ndarray, stats: _LikelihoodStats) -> None:
        self.beta, self.sums = beta, stats
        self.covariance = np.zeros_like(stats.information)
        free_block = np.ix_(self.free, self.free)
        self.covariance[free_block] = _invert_psd_matrix(stats.information[free_block])
        self.step = self.covariance @ stats.gradient
        self.gain = float(self.step @ stats.gradient)
        within_tolerance = np.abs(self.step) * self.scale <= _STEP_TOLERANCE * (
            0.01 + np.abs(beta) * self.scale
        )
        self.converged = bool(within_tolerance.all()) or self.gain <= _GAIN_TOLERANCE

    def result(self, terms: Sequence[str]) -> LogisticFit:
        def key_by_term(values: np.ndarray) -> dict[str, float | None]:
            return {
                term: float(values[i]) if i in self.free else None
                for i, term in enumerate(terms)
            }

        # The final step is too small to need checking, so apply it without another pass.
        beta, gain = (self.proposal, self.gain) if self.converged else (self.beta, 0.0)
        return LogisticFit(
            LogisticModel(key_by_term(beta)),
            key_by_term(np.sqrt(np.diag(self.covariance))),
            self.sums.n_rows,
            self.sums.positives,
            max(self.sums.deviance - gain, 0.0),
            self.iterations,
        )


def _invert_psd_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive semi-definite matrix whose terms may differ in scale by many orders of magnitude."""
    scale = np.sqrt(np.maximum(np.diag(matrix), 1e-200))
    eigvals, eigvecs = np.linalg.eigh(matrix / np.outer(scale, scale))
    return (eigvecs / np.maximum(eigvals, 1e-14)) @ eigvecs.T / np.outer(scale, scale)


def _find_independent_terms(gram: np.ndarray) -> list[int]:
    """Return the indices of terms that are linearly independent of the preceding terms, given their Gram matrix."""
    independent = [0]
    for term in range(1, len(gram)):
        cross = gram[independent, term]
        residual_ss = (
            gram[term, term]
            - cross @ _invert_psd_matrix(gram[np.ix_(independent, independent)]) @ cross
        )
        if residual_ss > _COLLINEARITY_TOLERANCE * gram[term, term]:
            independent.append(term)
    return independent
