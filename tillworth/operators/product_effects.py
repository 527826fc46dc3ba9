"""Association between product lines and churn: the churn model plus one ridge-penalised indicator per product line.

Each pass over the periods computes the gradient (slope) and Hessian diagonal (curvature) for one L-BFGS step.
MLlib cannot leave selected terms unpenalised, and it scales features by their standard deviation, which for ``gross``
is dominated by a few outlier accounts that barely affect the fit. Here each term is scaled by its curvature.

Coefficients are sent to tasks as a broadcast variable of at most 8 MB, so the query plan does not grow with the model.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworth.operators.churn import CHURN_FEATURES
from tillworth.operators.history import PERIOD_KEY
from tillworth.operators.joins import attach_lookup, join_large
from tillworth.operators.logistic import INTERCEPT, fit_logistic
from tillworth.operators.ranking import with_row_number
from tillworth.sources.scratch import materialize

MAX_PRODUCT_LINES = 1_000_000
MAX_PASSES = 300

_BASE_TERMS = (INTERCEPT, *CHURN_FEATURES)
_LBFGS_HISTORY_SIZE = 30
# The penalty alone has curvature 1, so at this tolerance every effect is within about 0.001 of its optimum.
_GAIN_TOLERANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-14

Evaluation = tuple[float, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ProductEffects:
    """Counts and ``effect`` per product line, the base term coefficients, and whether the fit converged."""

    effects: DataFrame
    base: dict[str, float]
    converged: bool


def fit_product_effects(labelled: DataFrame, lines: DataFrame) -> ProductEffects:
    """Fit product line effects from labelled periods and their dated lines. Every period must have an amount."""
    periods = materialize(labelled.select(*PERIOD_KEY, *CHURN_FEATURES, "churned"))
    base_coefficients = fit_logistic(
        periods, CHURN_FEATURES, "churned"
    ).model.coefficients
    period_products = (
        lines.filter("product_desc IS NOT NULL")
        .select(*PERIOD_KEY, "product_desc")
        .distinct()
    )
    product_labels = materialize(
        join_large(
            period_products, periods.select(*PERIOD_KEY, "churned"), list(PERIOD_KEY)
        )
    )
    count_aggs = (
        F.expr("count(*) AS n_periods"),
        F.expr("sum(churned) AS churned_periods"),
    )
    numbered = with_row_number(
        product_labels.groupBy("product_desc").agg(*count_aggs),
        ["product_desc"],
        "term",
    )
    products = numbered.withColumn(
        "term", F.expr(f"int(term) + {len(_BASE_TERMS) - 1}")
    )
    if (n_products := products.count()) > MAX_PRODUCT_LINES:
        raise ValueError(
            f"{n_products} product lines are more than one model can hold; group them first."
        )

    terms = attach_lookup(
        product_labels,
        products.select("product_desc", "term"),
        "product_desc",
        spread_by="cust_key",
    )
    baskets = terms.groupBy(*PERIOD_KEY).agg(
        F.expr("collect_list(struct(term, 1D AS x)) AS basket")
    )
    # Omit collinear features from the training rows so that their coefficients stay 0.
    columns = zip(("1", *CHURN_FEATURES), base_coefficients.values(), strict=True)
    base = ", ".join(
        f"struct({n} AS term, double({x}) AS x)"
        for n, (x, b) in enumerate(columns)
        if b is not None
    )
    train_df = materialize(
        join_large(periods, baskets, list(PERIOD_KEY), "left").selectExpr(
            "churned", f"concat(array({base}), coalesce(basket, array())) AS terms"
        )
    )
    initial_beta = np.concatenate(
        [[value or 0.0 for value in base_coefficients.values()], np.zeros(n_products)]
    )
    beta, converged = _minimise_lbfgs(
        lambda point: _evaluate_loss(train_df, point), initial_beta
    )
    fitted = lines.sparkSession.createDataFrame(
        pa.table({"term": np.arange(len(beta)), "effect": beta})
    )
    effects = join_large(products, fitted, "term").drop("term")
    return ProductEffects(
        effects, dict(zip(_BASE_TERMS, beta.tolist(), strict=False)), converged
    )


def _evaluate_loss(train_df: DataFrame, beta: np.ndarray) -> Evaluation:
    """Compute the penalised loss, gradient and Hessian diagonal in a single aggregation."""
    coefficients = train_df.sparkSession.sparkContext.broadcast(beta)
    try:
        sums = _aggregate_by_term(train_df, coefficients).toArrow()
    finally:
        coefficients.destroy()
    losses, gradient, hessian_diag = term_stats = np.zeros((3, len(beta)))
    term_stats[:, sums["term"].to_numpy()] = [
        column.to_numpy() for column in sums.columns[1:]
    ]
    is_penalised = np.arange(len(beta)) >= len(_BASE_TERMS)
    penalty = is_penalised * beta
    return (
        losses[0] + penalty @ penalty / 2,
        gradient + penalty,
        np.maximum(hessian_diag + is_penalised, 1e-100),
    )


def _aggregate_by_term(train_df: DataFrame, coefficients: Broadcast) -> DataFrame:
    """Sum the loss, gradient and Hessian diagonal for each ``term`` over the rows that contain it.

    Each task pre-aggregates its partition and emits one row per term seen.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        beta = coefficients.value
        sums = np.zeros((3, len(beta)))
        for batch in batches:
            row_idx = batch["terms"].value_parent_indices().to_numpy()
            term, x = (field.to_numpy() for field in batch["terms"].flatten().flatten())
            # Use the log odds of the incorrect class to compute all three sums without overflow or cancellation.
            sign = 1 - 2 * batch["churned"].to_numpy()
            error_log_odds = sign * np.bincount(row_idx, beta[term] * x, len(batch))
            loss = np.logaddexp(0, error_log_odds)
            error_prob = np.exp(-np.logaddexp(0, -error_log_odds))
            np.add.at(sums[0], term, loss[row_idx])
            np.add.at(sums[1], term, (sign * error_prob)[row_idx] * x)
            np.add.at(sums[2], term, (error_prob * np.exp(-loss))[row_idx] * x * x)
        seen_terms = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [seen_terms, *sums[:, seen_terms]], ["term", "loss", "slope", "curvature"]
        )

    partial_sums = train_df.mapInArrow(
        aggregate_partition, "term bigint, loss double, slope double, curvature double"
    )
    return partial_sums.groupBy("term").sum("loss", "slope", "curvature")


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], Evaluation], point: np.ndarray
) -> tuple[np.ndarray, bool]:
    loss, grad, hess_diag = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = -grad / hess_diag
    predicted_gain = grad @ (grad / hess_diag)
    for _ in range(MAX_PASSES):
        if predicted_gain <= _GAIN_TOLERANCE:
            return point + step, True
        new_loss, new_grad, new_hess_diag = objective(point + step)
        if not new_loss <= loss * (1 + _ROUNDING_TOLERANCE) + 1e-4 * (step @ grad):
            step = step / 2
            continue
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        point = point + step
        loss = new_loss
        grad = new_grad
        hess_diag = new_hess_diag
        step = _lbfgs_direction(grad, hess_diag, history)
        predicted_gain = -step @ grad
    return point, False


def _lbfgs_direction(
    slope: np.ndarray, hess_diag: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion over past steps and gradient differences."""
    direction, alphas = -slope, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction / hess_diag
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
