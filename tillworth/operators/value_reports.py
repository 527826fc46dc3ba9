"""Customer value reports: concentration, scenarios, acquisition, risk and uncertainty."""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillworth.functions.literals import array_literal, literal_table
from tillworth.functions.money import total
from tillworth.operators.history import Purchases, line_totals
from tillworth.operators.joins import join_large, union_by_name
from tillworth.operators.ranking import with_row_number
from tillworth.operators.sampling import sampling_hash
from tillworth.operators.valuation import with_future_value
from tillworth.settings import Rules, Settings

SCENARIOS_PER_PASS = 64
_SCENARIO_SETTINGS = ["discount_rate", "life_extension", "churn_after"]
_SETTINGS_SCHEMA = "discount_rate double, life_extension bigint, churn_after int"
_SCENARIO_SCHEMA = (
    f"{_SETTINGS_SCHEMA}, total_clv double, churned_customers bigint, active_clv double"
)


def value_deciles(values: DataFrame) -> DataFrame:
    """Group customers with a non-null CLV into deciles, highest first, with the cumulative share of total value."""
    valued = values.filter("clv_hat IS NOT NULL").select("cust_key", "clv_hat")
    ranked = with_row_number(valued, [F.desc("clv_hat"), "cust_key"], "position")
    deciles = ranked.groupBy(
        F.expr(f"int(1 + 10 * (position - 1) div {ranked.count() or 1}) AS decile")
    ).agg(
        F.expr("count(*) AS customers"),
        F.expr("min(clv_hat) AS min_clv"),
        F.expr("max(clv_hat) AS max_clv"),
        F.expr("sum(clv_hat) AS total_clv"),
    )
    # These unpartitioned windows span only ten rows.
    return deciles.selectExpr(
        "*",
        "try_divide(sum(total_clv) OVER (ORDER BY decile), sum(total_clv) OVER ()) AS cum_share",
    )


def scenario_totals(
    states: DataFrame,
    scenarios: DataFrame,
    defaults: Settings,
    batch_size: int = SCENARIOS_PER_PASS,
) -> DataFrame:
    """Compute the total CLV of all customers and of active customers for each scenario.

    Null settings take the defaults, and a scenario with an out-of-range setting gets null results. Settings are
    deduplicated and inlined as literals, ``batch_size`` at a time. Totals are aggregated map-side, so only one
    row per combination of settings and task is shuffled.
    """
    filled = scenarios.select(
        "scenario_id",
        *(
            F.coalesce(name, F.lit(getattr(defaults, name))).alias(name)
            for name in _SCENARIO_SETTINGS
        ),
    )
    valid = filled.filter(
        "discount_rate BETWEEN 0 AND 1 AND life_extension >= 0 AND churn_after >= 0"
    )
    batches = batched(
        valid.select(_SCENARIO_SETTINGS).distinct().toLocalIterator(), batch_size
    )
    totals = [_aggregate_scenarios(states, batch) for batch in batches]
    results = union_by_name(
        literal_table(states.sparkSession, [], _SCENARIO_SCHEMA), *totals
    )
    return filled.join(results, _SCENARIO_SETTINGS, "left").drop(*_SCENARIO_SETTINGS)


def _aggregate_scenarios(states: DataFrame, settings: Sequence[Row]) -> DataFrame:
    settings_array = array_literal(
        (row.asDict() for row in settings), f"struct<{_SETTINGS_SCHEMA}>"
    )
    valued = with_future_value(
        states.select("*", F.inline(settings_array)),
        Rules.CORRECTED,
        F.col("discount_rate"),
        F.col("life_extension"),
    )
    contributions = valued.selectExpr(
        *_SCENARIO_SETTINGS,
        "clv_hat AS total_clv",
        "bigint(currentperiod > churn_after) AS churned_customers",
        "IF(currentperiod > churn_after, 0, clv_hat) AS active_clv",
    )
    zero_rows = literal_table(
        states.sparkSession, [(*row, 0.0, 0, 0.0) for row in settings], _SCENARIO_SCHEMA
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("total_clv", "churned_customers", "active_clv")
    ]
    return contributions.unionByName(zero_rows).groupBy(_SCENARIO_SETTINGS).agg(*sums)


def value_by_first_purchase(values: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Aggregate retention and value metrics by each text dimension of the customers' first purchase lines."""
    measures = ["npurchases", "churned", "histvalue", "clv_hat"]
    dimensions = [name for name in first_lines.columns if name != "cust_key"]
    return (
        join_large(values, first_lines, "cust_key")
        .unpivot(measures, dimensions, "dimension", "first_choice")
        .groupBy("dimension", "first_choice")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count_if(npurchases > 1) AS repeat_customers"),
            F.expr("sum(churned) AS churned_customers"),
            total("histvalue").alias("histvalue"),
            F.expr("avg(clv_hat) AS mean_clv"),
        )
    )


def compare_valuations(original: DataFrame, corrected: DataFrame) -> DataFrame:
    """Count customers per pair of churn flags, with the non-null CLV count and total CLV under each rule set."""
    by_rules = {Rules.ORIGINAL.value: original, Rules.CORRECTED.value: corrected}
    original_clv, corrected_clv = (
        values.selectExpr(
            "cust_key", f"churned AS churned_{rules}", f"clv_hat AS clv_{rules}"
        )
        for rules, values in by_rules.items()
    )
    return (
        join_large(original_clv, corrected_clv, "cust_key")
        .groupBy(*(f"churned_{rules}" for rules in by_rules))
        .agg(
            F.expr("count(*) AS customers"),
            *(F.expr(f"count(clv_{rules}) AS valued_{rules}") for rules in by_rules),
            *(F.expr(f"sum(clv_{rules}) AS clv_{rules}") for rules in by_rules),
        )
    )


def top_customers_by_value_at_risk(values: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` active customers, ranked by future value times churn probability."""
    candidates = values.filter("churned = 0 AND clv_hat > 0").selectExpr(
        "cust_key", "yhat", "clv_hat", "yhat * clv_hat AS value_at_risk"
    )
    # Round to six decimals so that floating-point noise does not break ties.
    sort_order = [F.round("value_at_risk", 6).desc(), "cust_key"]
    top_customers = candidates.orderBy(*sort_order).limit(top_n)
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return top_customers.select(
        "cust_key", rank.alias("target_rank"), "yhat", "clv_hat", "value_at_risk"
    )


def realized_values(
    purchases: Purchases, cutoff: int, discount_rate: float
) -> DataFrame:
    """Return each customer's revenue after month number ``cutoff``, discounted back to that month."""
    monthly = line_totals(
        purchases.lines_after(cutoff), ["cust_key", "ymo"]
    ).withColumn("j", purchases.months.number())
    present_value = F.col("gross").cast("double") / F.pow(
        F.lit(1 + discount_rate), F.col("j") - cutoff
    )
    return monthly.groupBy("cust_key").agg(F.sum(present_value).alias("realized_value"))


def bootstrap_mean_value(lines: DataFrame, n_resamples: int, seed: int) -> DataFrame:
    """Compute mean revenue per customer by entry year, with a bootstrap standard error and 95% confidence interval.

    Uses the Poisson bootstrap: each customer gets a Poisson(1) weight in each resample. This needs no
    coordination between tasks, so all resamples are aggregated in one pass, and only their sums are shuffled.
    """
    customers = lines.groupBy("cust_key").agg(
        F.expr("min(year) AS entry_year"),
        F.expr("double(coalesce(sum(gross), 0)) AS value"),
    )
    # Resample 0 gives every customer a weight of 1, which reproduces the original data.
    resampled = (
        customers.withColumn("_ticket", sampling_hash(["cust_key"], seed, "bootstrap"))
        .selectExpr("*", f"explode(sequence(0, {n_resamples})) AS resample")
        .selectExpr(
            "*", "shiftrightunsigned(xxhash64(_ticket, resample), 1) AS _uniform"
        )
        .withColumn(
            "times",
            F.when(F.col("resample") == 0, 1).otherwise(_sample_poisson("_uniform")),
        )
    )
    means = resampled.groupBy("entry_year", "resample").agg(
        F.expr("sum(times) AS size"),
        F.expr("try_divide(sum(times * value), sum(times)) AS mean"),
    )
    return means.groupBy("entry_year").agg(
        F.expr("max(size) FILTER (WHERE resample = 0) AS customers"),
        F.expr("max(mean) FILTER (WHERE resample = 0) AS mean_value"),
        F.expr("stddev_samp(mean) FILTER (WHERE resample > 0) AS std_error"),
        F.expr("percentile(mean, 0.025) FILTER (WHERE resample > 0) AS lwr"),
        F.expr("percentile(mean, 0.975) FILTER (WHERE resample > 0) AS upr"),
    )


def _sample_poisson(uniform_col: str) -> Column:
    """Sample Poisson(1) from a uniform 63-bit column by inverse CDF. The tail is truncated at 63-bit precision."""
    cases = []
    while tail := int(
        2**63
        / math.e
        * sum(1 / math.factorial(len(cases) + offset) for offset in range(1, 30))
    ):
        cases.append(f"WHEN {uniform_col} < {2**63 - tail}L THEN {len(cases)}")
    return F.expr(f"CASE {' '.join(cases)} ELSE {len(cases)} END")
