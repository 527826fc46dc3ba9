"""Customer acquisition, retention and churn metrics from the monthly history.

Most metrics need only each active month and the gap to the customer's next one, so they aggregate those without
generating rows for idle months. Unpartitioned windows here span at most one row per month of the log.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworth.functions.literals import literal_table
from tillworth.functions.money import TOTAL_TYPE, total_or_zero
from tillworth.operators.history import MonthIndex, customer_window


def with_absence(monthly: DataFrame, today: int) -> DataFrame:
    """Add ``absence``, the number of idle months after each active month, and whether the customer ``returned``."""
    with_next_month = monthly.withColumn(
        "_next", F.lead("j").over(customer_window(["ymo"]))
    )
    return with_next_month.selectExpr(
        "* EXCEPT (_next)",
        f"coalesce(_next - 1, {today}) - j AS absence",
        "_next IS NOT NULL AS returned",
    )


def build_monthly_panel(
    monthly: DataFrame, months: MonthIndex, churn_after: int
) -> DataFrame:
    """Return each customer's point-in-time state for every month from their first to the current one."""
    running_window = customer_window(["ymo"]).rowsBetween(Window.unboundedPreceding, 0)
    active = with_absence(
        monthly.withColumn("histvalue", F.sum("gross").over(running_window)),
        months.today,
    )
    panel = active.selectExpr(
        "*", "explode(sequence(0, absence)) AS idle_months"
    ).withColumn("j", F.expr("j + idle_months"))
    return panel.withColumn("ymo", months.month()).selectExpr(
        "cust_key",
        "ymo",
        "j",
        f"CAST(IF(idle_months = 0, coalesce(gross, 0), 0) AS {TOTAL_TYPE}) AS gross",
        "IF(idle_months = 0, num_sku, 0) AS num_sku",
        f"CAST(coalesce(histvalue, 0) AS {TOTAL_TYPE}) AS histvalue",
        "idle_months",
        f"int(idle_months > {churn_after}) AS churned",
    )


def compute_cohort_retention(history: DataFrame, months: MonthIndex) -> DataFrame:
    """Compute retention and cumulative revenue per customer by cohort and lifetime month, up to the current month."""
    observed = history.groupBy("customer_entry", "lifetime_seq").agg(
        F.expr("count(*) AS active"), total_or_zero().alias("gross")
    )
    cohort_window = "OVER (PARTITION BY customer_entry ORDER BY lifetime_seq)"
    end_seq = f"{months.today} - customer_entry + 2"
    gap_filled = observed.selectExpr(
        "*",
        f"first(active) {cohort_window} AS cohort_size",
        f"double(sum(gross) {cohort_window}) AS revenue",
        f"coalesce(lead(lifetime_seq) {cohort_window}, {end_seq}) - lifetime_seq - 1 AS silence",
    ).selectExpr("*", "explode(sequence(0, silence)) AS later")
    return gap_filled.withColumn(
        "entry_month", months.month("customer_entry")
    ).selectExpr(
        "customer_entry",
        "lifetime_seq + later AS lifetime_seq",
        "entry_month",
        "cohort_size",
        "IF(later = 0, active, 0) AS active",
        "IF(later = 0, active, 0) / cohort_size AS retention",
        f"CAST(IF(later = 0, gross, 0) AS {TOTAL_TYPE}) AS gross",
        "revenue / cohort_size AS cum_value",
    )


def customer_flow(
    history: DataFrame, months: MonthIndex, churn_after: int
) -> DataFrame:
    """Count new, retained, resumed, won-back and churned customers per month, with the resulting ``base``."""
    churn_lag = churn_after + 1
    flows = (
        with_absence(history, months.today)
        .groupBy("ymo", "j")
        .agg(
            F.expr("count_if(timelag = 0) AS joined"),
            F.expr("count_if(timelag = 1) AS retained"),
            F.expr(f"count_if(timelag > 1 AND timelag <= {churn_lag}) AS resumed"),
            F.expr(f"count_if(timelag > {churn_lag}) AS won_back"),
            F.expr(f"count_if(absence >= {churn_lag}) AS leaving"),
        )
    )
    return flows.selectExpr(
        "* EXCEPT (leaving)",
        f"lag(leaving, {churn_lag}, 0) OVER (ORDER BY j) AS newly_churned",
    ).selectExpr(
        "*", "sum(joined + won_back - newly_churned) OVER (ORDER BY j) AS base"
    )


def churn_limit_sensitivity(
    monthly: DataFrame, today: int, max_threshold: int
) -> DataFrame:
    """Compute the currently churned customers and the win-back rate for each churn threshold from 1 up."""
    absence_counts = (
        with_absence(monthly, today)
        .groupBy("absence", "returned")
        .agg(F.expr("count(*) AS n"))
        .unionByName(
            literal_table(
                monthly.sparkSession,
                [(0, False, 0)],
                "absence int, returned boolean, n bigint",
            )
        )
    )
    return (
        absence_counts.selectExpr(
            "*", f"explode(sequence(1, {max_threshold})) AS churn_after"
        )
        .groupBy("churn_after")
        .agg(
            F.expr(
                "sum(IF(absence > churn_after AND NOT returned, n, 0)) AS churned_now"
            ),
            F.expr("sum(IF(absence > churn_after AND returned, n, 0)) AS comebacks"),
        )
        .selectExpr(
            "*", "try_divide(comebacks, comebacks + churned_now) AS comeback_rate"
        )
    )


def compute_survival_curve(lifetimes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of customer lifetimes, treating customers who have not churned as censored."""
    observed = lifetimes.groupBy("lifetime").agg(
        F.expr("sum(churned) AS ended"), F.expr("sum(1 - churned) AS censored")
    )
    gap_filled = (
        observed.selectExpr(
            "*", "lag(lifetime, 1, 0) OVER (ORDER BY lifetime) AS previous"
        )
        .selectExpr("*", "explode(sequence(previous + 1, lifetime)) AS t")
        .selectExpr(
            "t",
            "IF(t = lifetime, ended, 0) AS ended",
            "IF(t = lifetime, censored, 0) AS censored",
        )
    )
    risk_table = gap_filled.selectExpr(
        "t AS lifetime",
        "sum(ended + censored) OVER (ORDER BY t DESC) AS at_risk",
        "ended",
        "censored",
    )
    lifetime_window = Window.orderBy("lifetime")
    curve = risk_table.withColumn(
        "survival", F.product(F.expr("1 - ended / at_risk")).over(lifetime_window)
    )
    survival_sum = F.sum("survival").over(
        lifetime_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return curve.withColumn("expected_months", 1 + F.coalesce(survival_sum, F.lit(0.0)))


def compute_markov_values(
    monthly: DataFrame, today: int, churn_after: int, discount_rate: float
) -> DataFrame:
    """Compute infinite-horizon customer value by number of idle months, using a Markov chain.

    From state ``s`` a customer buys with the observed ``buy_rate`` and returns to state 0, or transitions to
    ``s + 1``. States beyond ``churn_after`` have zero value.
    """
    n_states = churn_after + 1
    with_next_gross = monthly.withColumn(
        "next_gross", F.lead("gross").over(customer_window(["ymo"]))
    )
    # An absence visits every state up to its last. The current month has no observed transition and is excluded.
    absence_stats = (
        with_absence(with_next_gross, today)
        .groupBy(
            F.expr(f"least(absence - int(NOT returned), {n_states}) AS last_state")
        )
        .agg(
            F.expr("count(*)"),
            F.expr("count_if(returned)"),
            F.expr("double(coalesce(sum(next_gross), 0))"),
        )
        .filter("last_state >= 0")
    )
    last_state_totals = np.zeros((n_states + 1, 3))
    for last_state, *sums in absence_stats.collect():
        last_state_totals[last_state] = sums
    n_months = np.cumsum(last_state_totals[::-1, 0])[::-1][:n_states]
    n_purchases = last_state_totals[:n_states, 1]
    revenue = last_state_totals[:n_states, 2]
    buy_rate = n_purchases / np.maximum(n_months, 1)
    mean_gross = revenue / np.maximum(n_purchases, 1)
    transitions = np.diag(1 - buy_rate[:-1], k=1)
    transitions[:, 0] += buy_rate
    value = np.linalg.solve(
        (1 + discount_rate) * np.eye(n_states) - transitions, buy_rate * mean_gross
    )
    return literal_table(
        monthly.sparkSession,
        zip(
            range(n_states),
            map(int, n_months),
            buy_rate,
            mean_gross,
            value,
            strict=True,
        ),
        "idle_months int, n_months bigint, buy_rate double, mean_gross double, future_value double",
    )
