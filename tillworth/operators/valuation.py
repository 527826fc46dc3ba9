"""Customer lifetime value: the arithmetic baseline, and each customer's discounted future value."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworth.functions.money import TOTAL_TYPE, discounted_value
from tillworth.functions.numeric import rescale
from tillworth.operators.lifetimes import customer_lifetimes, final_period_order
from tillworth.operators.logistic import LogisticModel
from tillworth.settings import Grain, Rules, Settings
from tillworth.sources.scratch import materialize

VALUE_COLUMNS = (
    "cust_key",
    "mupurchase",
    "histvalue",
    "lifetime",
    "est_lifetime",
    "remain_life",
    "alive_pr_rescale",
    "clv_hat",
)


def baseline_values(periods: DataFrame, purchases_per_period: int) -> DataFrame:
    """Compute the baseline CLV: mean cart value * purchases per period * mean periods per customer.

    Takes weekly periods and returns one row per grain, both computed in a single pass.
    """
    # Repartition by customer so the monthly totals and the distinct customer count share one shuffle.
    by_customer = periods.repartition("cust_key")
    monthly = by_customer.groupBy("cust_key", "ymo").agg(
        F.expr("sum(gross) AS gross"),
        F.expr("count(*) AS weeks"),
        F.expr("count(gross) AS priced_weeks"),
    )
    totals = monthly.selectExpr(
        "count(DISTINCT cust_key) AS customers",
        "double(sum(gross)) AS revenue",
        "count(*) AS months",
        "count(gross) AS priced_months",
        "coalesce(sum(weeks), 0) AS weeks",
        "sum(priced_weeks) AS priced_weeks",
    )
    by_grain = totals.selectExpr(
        "customers",
        "revenue",
        f"""stack(2, '{Grain.MONTH.value}', months, priced_months, '{Grain.MONTH_WEEK.value}', weeks, priced_weeks)
            AS (grain, periods, priced)""",
    )
    return by_grain.selectExpr(
        "grain",
        "customers",
        "periods",
        "try_divide(revenue, priced) AS cart_mu",
        f"{purchases_per_period} AS avg_purch",
        "try_divide(periods, customers) AS avg_periods",
    ).selectExpr("*", "cart_mu * avg_purch * avg_periods AS arithmetic_clv")


def customer_states(
    history: DataFrame,
    model: LogisticModel,
    today: int,
    rules: Rules,
    churn_after: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each customer's lifetime summary with their final-period scores and ``est_lifetime``.

    ``alive_pr_rescale`` is min-max scaled over all periods, not only final ones. ``est_lifetime`` is the mean
    lifetime of all customers, rounded up. ``carry`` lists additional columns to take from the final period.

    The original rules require a labelled history. They add the period's label as ``final_label``, and set
    both alive probabilities to null where it differs from the customer's churn flag.

    The summary, the final period and the score range all come from one aggregation, which preserves the
    history's partitioning by customer. The result reads from a materialized table.
    """
    final_order = final_period_order(history, rules)
    extra_aggs = [
        *(f"max_by({name}, {final_order}) AS {name}" for name in (*carry, "yhat")),
        "min(1 - yhat) AS _lowest",
        "max(1 - yhat) AS _highest",
    ]
    alive_expr = "1 - yhat"
    if rules is Rules.ORIGINAL:
        extra_aggs.append(f"max_by(churned, {final_order}) AS final_label")
        alive_expr = f"IF(final_label = churned, {alive_expr}, NULL)"
    scored = history.withColumn("yhat", model.probability())
    customers = materialize(
        customer_lifetimes(
            scored, today, rules, churn_after, list(map(F.expr, extra_aggs))
        )
    )
    min_alive, max_alive, est_lifetime = customers.selectExpr(
        "min(_lowest)",
        "max(_highest)",
        "(sum(lifetime) + count(*) - 1) div nullif(count(*), 0)",
    ).first()
    rescaled = rescale(
        F.expr(alive_expr),
        F.lit(min_alive).cast("double"),
        F.lit(max_alive).cast("double"),
    )
    return customers.drop("_lowest", "_highest").withColumns(
        {
            "alive_pr": F.expr(alive_expr),
            "alive_pr_rescale": rescaled,
            "est_lifetime": F.lit(est_lifetime).cast("int"),
        }
    )


def remaining_life(life_extension: Column | int) -> Column:
    """Return the periods left until the mean lifetime or, past that mean, the lifetime plus ``life_extension``."""
    remaining = F.expr("est_lifetime - lifetime")
    return F.when(remaining >= 0, remaining).otherwise(
        F.col("lifetime") + life_extension
    )


def with_future_value(
    states: DataFrame,
    rules: Rules,
    discount_rate: Column | float,
    life_extension: Column | int,
) -> DataFrame:
    """Add ``remain_life`` and ``clv_hat``, the customer's mean purchase discounted over their remaining life.

    Churned customers are valued too. Historical spend is not included.
    """
    churn_prob = F.expr("1 - alive_pr_rescale")
    value = discounted_value(
        F.col("mupurchase"),
        F.col("remain_life"),
        churn_prob,
        F.lit(discount_rate),
        rules,
    )
    return states.withColumn("remain_life", remaining_life(life_extension)).withColumn(
        "clv_hat", value
    )


def value_customers(
    history: DataFrame,
    model: LogisticModel,
    today: int,
    rules: Rules,
    settings: Settings,
) -> DataFrame:
    """Return ``customer_states`` with the future value added. ``VALUE_COLUMNS`` lists the columns to publish."""
    states = customer_states(history, model, today, rules, settings.churn_after)
    return with_future_value(
        states, rules, settings.discount_rate, settings.life_extension
    )


def value_history(
    history: DataFrame, model: LogisticModel, today: int, settings: Settings
) -> Callable[[range], DataFrame]:
    """Return a function that builds ``value_customers`` snapshots as of the end of each month ``j``.

    Snapshots use the corrected rules. A customer's state changes only in their active months, so those states are
    materialized in one pass. The score range and the mean lifetime are running aggregates over the months. The
    returned function forward-fills the states over any range of months, so a long history can be published in
    batches without rescanning the periods.
    """
    monthly = (
        history.withColumn("alive", 1 - model.probability())
        .groupBy("cust_key", "j")
        .agg(
            F.expr("sum(gross) AS gross"),
            F.expr("count(gross) AS priced"),
            F.expr("max(lifetime_seq) AS lifetime"),
            F.expr("sum(timelag) AS aged"),
            F.expr("max_by(alive, week) AS alive"),
            F.expr("min(alive) AS lowest"),
            F.expr("max(alive) AS highest"),
        )
    )
    over_customer = "OVER (PARTITION BY cust_key ORDER BY j)"
    states = materialize(
        monthly.selectExpr(
            "* EXCEPT (gross, priced)",
            f"try_divide(double(sum(gross) {over_customer}), sum(priced) {over_customer}) AS mupurchase",
            f"CAST(coalesce(sum(gross) {over_customer}, 0) AS {TOTAL_TYPE}) AS histvalue",
            f"lead(j, 1, {today + 1}) {over_customer} AS next_j",
        )
    )
    # These unpartitioned windows span one row per month, which also bounds the broadcast size.
    customer_count = "sum(count_if(lifetime = 1)) OVER (ORDER BY j)"
    over_months = "OVER (ORDER BY j)"
    running_stats = materialize(
        states.groupBy("j").agg(
            F.expr(f"min(min(lowest)) {over_months} AS lowest"),
            F.expr(f"max(max(highest)) {over_months} AS highest"),
            F.expr(
                f"int(1 + (sum(sum(aged)) {over_months} + {customer_count} - 1) div {customer_count}) AS est_lifetime"
            ),
        )
    )

    def build_snapshots(span: range) -> DataFrame:
        filled = (
            states.filter(f"j < {span.stop} AND next_j > {span.start}")
            .selectExpr("* EXCEPT (j, lowest, highest)", "j AS last_j")
            .selectExpr(
                "*",
                f"explode(sequence(greatest(last_j, {span.start}), least(next_j, {span.stop}) - 1)) AS j",
            )
            .join(F.broadcast(running_stats), "j")
            .withColumn("churned", F.expr(f"int(j - last_j > {settings.churn_after})"))
            .withColumn(
                "alive_pr_rescale", rescale(*map(F.col, ("alive", "lowest", "highest")))
            )
        )
        return with_future_value(
            filled, Rules.CORRECTED, settings.discount_rate, settings.life_extension
        )

    return build_snapshots


def value_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the new row, ``old_clv``, the ``action`` and a ``differs`` flag for each customer in either table."""
    before = old.selectExpr("cust_key", "struct(* EXCEPT (cust_key)) AS old")
    after = new.selectExpr("cust_key", "struct(* EXCEPT (cust_key)) AS new")
    return before.join(after, "cust_key", "full").selectExpr(
        "cust_key",
        "new.*",
        "old.clv_hat AS old_clv",
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS action",
        "NOT (old <=> new) AS differs",
    )


def hypothetical_customer_value(rules: Rules) -> Column:
    """Return a hypothetical customer's value, or null if ``money`` is not finite or another input is out of range."""
    is_valid = F.expr("""abs(money) < double('inf') AND remaining_life >= 0
           AND pr_churn BETWEEN 0 AND 1 AND pr_discount BETWEEN 0 AND 1""")
    inputs = map(F.col, ("money", "remaining_life", "pr_churn", "pr_discount"))
    return F.when(is_valid, discounted_value(*inputs, rules))
