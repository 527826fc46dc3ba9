"""Customer value estimation from latent purchase and dropout rates, without churn labels.

Purchases follow the modified BG/NBD model (Fader, Hardie and Lee 2005; Batislam, Denizel and Filiztekin
2007): each customer has a constant purchase rate and may drop out permanently after any purchase, including
the first. Spend per purchase follows the gamma-gamma model (Fader and Hardie 2013). Time is measured in running
weeks, and any week with at least one transaction line counts as one purchase.

Most customers first seen in the log's opening weeks were acquired before the log began, and are the ones
retained from earlier years. Treating them as new would overstate the retention of all new customers
(survivorship bias), so purchase parameters are fitted separately for the two origins.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworth.functions.calendar import running_week
from tillworth.functions.literals import array_literal
from tillworth.functions.numeric import log_gamma
from tillworth.operators.history import line_totals
from tillworth.operators.joins import attach_lookup, join_large
from tillworth.operators.logistic import UnfinishedFitError
from tillworth.sources.output import run_concurrently
from tillworth.sources.scratch import materialize

WEEKS_PER_MONTH = 365.25 / 12 / 7
OPENING_WEEKS = 13
ORIGINS = ("existing", "acquired")

# Log odds that a customer has dropped out by age t (in weeks), given x repeat purchases, the last at t_x.
_DROPOUT_LOG_ODDS = "ln(a / (b + x)) + (r + x) * ln((alpha + t) / (alpha + t_x))"

_MAX_PASSES = 200
_FINITE_DIFFERENCE_STEP = 1e-3
_MAX_STEP_SIZE = 1.5
# Parameters diverge for homogeneous customers. None is in currency units, and the fit is unchanged past this bound.
_LOG_PARAMETER_LIMIT = 15.0
_GAIN_TOLERANCE = 1e-7
_NODES_PER_SIDE = 30
_NODE_SPACING = 0.3


@dataclass(frozen=True)
class LatentModel:
    """Fitted parameters of the purchase and spend models.

    For each origin, purchase rates follow gamma(``r``, ``alpha``) and dropout probabilities beta(``a``, ``b``).
    Purchase amounts have shape ``p`` and a rate that follows gamma(1 + ``q``, ``gamma``); ``spend`` is None if
    nothing was spent. An origin without customers has no parameters.

    ``at_limit`` lists the ``parameters`` clipped at ``e^-15`` or ``e^15`` (for ``gamma``, in units of the typical
    purchase amount). Unbounded, they would tend to 0 or infinity, so only their ratios are meaningful.
    """

    purchases: Mapping[str, Mapping[str, float]]
    spend: Mapping[str, float] | None
    at_limit: tuple[str, ...] = ()

    def parameters(self) -> dict[str, float]:
        """Return all parameters as a flat dict, with purchase parameters prefixed by origin."""
        flat = {
            f"{origin}_{name}": value
            for origin, fit in self.purchases.items()
            for name, value in fit.items()
        }
        return {**flat, **(self.spend or {})}


def summarise_customer_purchases(
    lines: DataFrame, opening_weeks: int = OPENING_WEEKS
) -> DataFrame:
    """Return each customer's repeat purchase count ``x``, recency ``t_x`` and age ``t``.

    ``t_x`` and ``t`` are the weeks from the first purchase to the last purchase and to the end of the log.
    ``paid`` counts the purchases with a positive total, and ``spent`` is their sum. Customers in the first
    ``opening_weeks`` non-empty weekly cohorts have the ``origin`` 'existing'.
    """
    weekly_totals = line_totals(
        lines.withColumn("running_week", running_week()), ["cust_key", "running_week"]
    )
    customers = materialize(
        weekly_totals.groupBy("cust_key").agg(
            F.expr("int(count(*) - 1) AS x"),
            F.expr("min(running_week) AS first_week"),
            F.expr("max(running_week) AS last_week"),
            F.expr("count_if(gross > 0) AS paid"),
            F.expr("double(coalesce(sum(IF(gross > 0, gross, NULL)), 0)) AS spent"),
        )
    )
    cutoff_expr = (
        f"array_max(slice(sort_array(collect_set(first_week)), 1, {opening_weeks}))"
    )
    cutoff_week, current_week = customers.selectExpr(
        f"coalesce({cutoff_expr}, min(first_week) - 1, 0)",
        "coalesce(max(last_week), 0)",
    ).first()
    return customers.selectExpr(
        "cust_key",
        f"IF(first_week <= {cutoff_week}, 'existing', 'acquired') AS origin",
        "x",
        "last_week - first_week AS t_x",
        f"{current_week} - first_week AS t",
        "paid",
        "spent",
    )


def fit_latent_model(patterns: DataFrame) -> LatentModel:
    """Fit the purchase and spend models by maximum likelihood, using customer counts per purchase pattern."""
    fit_jobs = (
        partial(_fit_purchases, patterns.filter(f"origin = '{origin}'"))
        for origin in ORIGINS
    )
    *purchases, (spend, scale) = run_concurrently(
        patterns.sparkSession, *fit_jobs, partial(_fit_spend, patterns)
    )
    model = LatentModel(
        {origin: fit for origin, fit in zip(ORIGINS, purchases, strict=True) if fit},
        spend,
    )
    at_limit = (
        name
        for name, value in model.parameters().items()
        if abs(np.log(value)) > _LOG_PARAMETER_LIMIT - 1e-9
    )
    return LatentModel(
        model.purchases,
        spend and spend | {"gamma": spend["gamma"] * scale},
        tuple(at_limit),
    )


def _fit_purchases(patterns: DataFrame) -> dict[str, float] | None:
    log_likelihood = (
        (log_gamma("r + x") - log_gamma("r"))
        + (log_gamma("b + x + 1") - log_gamma("b"))
        - (log_gamma("a + b + x + 1") - log_gamma("a + b"))
        + F.expr("r * ln(alpha) - (r + x) * ln(alpha + t)")
        + F.expr(
            f"greatest({_DROPOUT_LOG_ODDS}, 0) + log1p(exp(-abs({_DROPOUT_LOG_ODDS})))"
        )
    )
    counts = materialize(patterns.groupBy("x", "t_x", "t").count())
    if counts.isEmpty():
        return None
    return _maximise_likelihood(
        counts, log_likelihood, {"r": 1.0, "alpha": 10.0, "a": 0.5, "b": 2.0}
    )


def _fit_spend(patterns: DataFrame) -> tuple[dict[str, float] | None, float | None]:
    """Fit the gamma-gamma model on normalised spend, and return its parameters and the scale factor.

    Spend is divided by the typical (geometric mean) purchase amount, so the fit is independent of the currency.
    """
    counts = materialize(patterns.filter("paid > 0").groupBy("paid", "spent").count())
    scale = counts.selectExpr(
        "exp(sum(count * ln(spent / paid)) / sum(count))"
    ).first()[0]
    if scale is None:
        return None, None
    log_likelihood = (
        log_gamma("p * paid + q + 1") - log_gamma("p * paid") - log_gamma("q + 1")
    ) - F.expr("(q + 1) * log1p(spent / gamma) + p * paid * log1p(gamma / spent)")
    scaled = counts.withColumn("spent", F.col("spent") / scale)
    return (
        _maximise_likelihood(
            scaled, log_likelihood, {"p": 2.0, "q": 4.0, "gamma": 2.5}
        ),
        scale,
    )


def _maximise_likelihood(
    counts: DataFrame, log_likelihood: Column, initial: Mapping[str, float]
) -> dict[str, float]:
    """Maximise the mean log-likelihood over positive parameters using damped Newton steps in log space.

    Each pass evaluates the likelihood at the current point and at every finite-difference stencil point needed
    for the gradient and Hessian, so a step costs a single aggregation that returns one value per point.
    """
    axes = np.eye(len(initial))
    pairs = list(combinations(range(len(initial)), 2))
    directions = np.array([*axes, *(axes[i] + axes[k] for i, k in pairs)])
    offsets = _FINITE_DIFFERENCE_STEP * np.array(
        [0 * axes[0], *directions, *-directions]
    )
    mean = F.sum(log_likelihood * F.col("count")) / F.sum("count")
    param_exprs = [f"_values[{i}] AS {name}" for i, name in enumerate(initial)]

    best_point = np.log(list(initial.values()))
    best_value = -np.inf
    step = 0.0
    for _ in range(_MAX_PASSES):
        point = np.clip(best_point + step, -_LOG_PARAMETER_LIMIT, _LOG_PARAMETER_LIMIT)
        stencil = F.posexplode(
            array_literal(np.exp(point + offsets).tolist(), "array<double>")
        )
        exploded = counts.select("*", stencil.alias("_probe", "_values")).selectExpr(
            "*", *param_exprs
        )
        values = np.array(
            [
                value
                for _, value in sorted(exploded.groupBy("_probe").agg(mean).collect())
            ]
        )
        if not values[0] >= best_value - _GAIN_TOLERANCE:
            step /= 2
            continue
        actual_gain = values[0] - best_value
        best_point = point
        best_value = values[0]
        step, predicted_gain = _newton_step(values, len(initial), pairs)
        if min(predicted_gain, actual_gain) < _GAIN_TOLERANCE:
            return dict(zip(initial, np.exp(best_point).tolist(), strict=True))
    raise UnfinishedFitError(
        f"The fit of {', '.join(initial)} had not converged after {_MAX_PASSES} passes."
    )


def _newton_step(
    values: np.ndarray, n_params: int, pairs: list[tuple[int, int]]
) -> tuple[np.ndarray, float]:
    """Return an ascent step computed from central differences, and its first-order predicted gain."""
    forward, backward = np.split(values[1:], 2)
    gradient = (forward - backward)[:n_params] / (2 * _FINITE_DIFFERENCE_STEP)
    second_derivs = (forward + backward - 2 * values[0]) / _FINITE_DIFFERENCE_STEP**2
    hessian = np.diag(second_derivs[:n_params])
    for (i, k), pair_deriv in zip(pairs, second_derivs[n_params:], strict=True):
        hessian[i, k] = hessian[k, i] = (
            pair_deriv - second_derivs[i] - second_derivs[k]
        ) / 2
    eigvals, eigvecs = np.linalg.eigh(hessian)
    step = eigvecs @ np.clip(
        eigvecs.T @ gradient / np.maximum(np.abs(eigvals), 1e-7),
        -_MAX_STEP_SIZE,
        _MAX_STEP_SIZE,
    )
    return step, float(step @ gradient)


def predict_customer_values(
    patterns: DataFrame, model: LatentModel, horizon: int, discount_rate: float
) -> DataFrame:
    """Predict each customer's probability of being alive, and expected purchases and value over ``horizon`` months.

    The value is discounted monthly.
    """

    def param_by_origin(name: str) -> Column:
        cases = (
            F.when(F.col("origin") == origin, fit[name])
            for origin, fit in model.purchases.items()
        )
        return F.coalesce(*cases, F.lit(None).cast("double"))

    param_cols = {name: param_by_origin(name) for name in ("r", "alpha", "a", "b")}
    # Conditional on being alive, many customers share the same forecast, so compute it once per pattern.
    keyed = patterns.selectExpr("*", "concat_ws(' ', origin, x, t) AS pattern")
    distinct_patterns = (
        keyed.select("pattern", "origin", "x", "t").distinct().withColumns(param_cols)
    )
    forecasts = _expected_purchases_if_alive(distinct_patterns, horizon, discount_rate)
    spend_expr = "double(NULL)"
    if model.spend:
        spend_expr = "{p!r}D * ({gamma!r}D + spent) / ({p!r}D * paid + {q!r}D)".format(
            **model.spend
        )
    return (
        attach_lookup(keyed, forecasts, "pattern", spread_by="cust_key")
        .withColumns(param_cols)
        .selectExpr(
            "*",
            f"1 / (1 + exp({_DROPOUT_LOG_ODDS})) AS alive_pr",
            f"{spend_expr} AS expected_spend",
        )
        .selectExpr(
            "cust_key",
            "x AS repeat_purchases",
            "t_x AS active_weeks",
            "t AS age_weeks",
            "origin",
            "alive_pr",
            "alive_pr * purchases AS expected_purchases",
            "expected_spend",
            "alive_pr * discounted * expected_spend AS expected_value",
        )
    )


def compare_with_actuals(
    predictions: DataFrame, holdout_lines: DataFrame, frequency_cap: int = 7
) -> DataFrame:
    """Compare mean expected and actual purchases and spend, grouped by the number of earlier repeat purchases.

    ``predictions`` must be undiscounted. Customers with ``frequency_cap`` or more repeat purchases form one group.
    """
    actuals = summarise_customer_purchases(holdout_lines).selectExpr(
        "cust_key", "x + 1 AS purchases", "spent"
    )
    return (
        join_large(predictions, actuals, "cust_key", "left")
        .groupBy(
            F.expr(f"least(repeat_purchases, {frequency_cap}) AS repeat_purchases")
        )
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("avg(expected_purchases) AS expected_purchases"),
            F.expr("avg(coalesce(purchases, 0)) AS actual_purchases"),
            F.expr("avg(expected_value) AS expected_value"),
            F.expr("avg(coalesce(spent, 0)) AS actual_value"),
        )
    )


def _expected_purchases_if_alive(
    patterns: DataFrame, horizon: int, discount_rate: float
) -> DataFrame:
    """Return each pattern's undiscounted and discounted expected purchases over the horizon, given no dropout yet.

    The expectation has a closed form for a fixed dropout probability. It is integrated numerically over that
    probability's beta posterior, on a log-odds grid that is dense at the mode and sparser in the tails. The
    standard hypergeometric series would overflow when customers are homogeneous and the parameters are large.
    """
    nodes = (
        patterns.selectExpr(
            "*",
            "b + x + 1 AS b_now",
            f"explode(sequence(-{_NODES_PER_SIDE}, {_NODES_PER_SIDE})) AS k",
        )
        .selectExpr(
            "*",
            f"least(sqrt(1 / a + 1 / b_now), 1) * sinh(k * {_NODE_SPACING}) AS shift",
        )
        .selectExpr(
            "*",
            "greatest(1 / (1 + b_now / a * exp(-shift)), 1e-30) AS leaving",
            f"""cosh(k * {_NODE_SPACING}) * exp(a * shift - (a + b_now) * log1p(a / (a + b_now) * expm1(shift)))
                AS weight""",
        )
    )
    exposure = f"leaving * month * {WEEKS_PER_MONTH!r}D / (alpha + t)"
    cumulative = nodes.selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS month"
    ).selectExpr(
        "pattern",
        "month",
        "weight",
        f"-expm1(-(r + x) * log1p({exposure})) / leaving AS so_far",
    )
    # Summation by parts turns the discounted monthly increments into a weighted sum of the running totals.
    discount_factor = 1 / (1 + discount_rate)
    discount_weight = f"pow({discount_factor!r}D, month) * IF(month = {horizon}, 1, {1 - discount_factor!r}D)"
    at_horizon = f"FILTER (WHERE month = {horizon})"
    return cumulative.groupBy("pattern").agg(
        F.expr(
            f"sum(weight * so_far) {at_horizon} / sum(weight) {at_horizon} AS purchases"
        ),
        F.expr(
            f"sum(weight * so_far * {discount_weight}) / sum(weight) {at_horizon} AS discounted"
        ),
    )
