"""Customer lifetimes, the churn flag, and training labels for the churn model.

The two rule sets differ in how they index a customer's last month. The corrected rules use the log's absolute
month number. The original rules count from the customer's entry month but still compare against absolute
numbers, so new customers appear long inactive, and later cohorts are labelled too early or not at all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworth.functions.money import mean_amount, total_or_zero
from tillworth.operators.history import Purchases
from tillworth.settings import Rules

LIFETIME_COLUMNS = (
    "cust_key",
    "firstdate",
    "lastdate",
    "lifetime",
    "currentperiod",
    "npurchases",
    "mupurchase",
    "histvalue",
    "churned",
)


def spend_aggregates() -> list[Column]:
    """Return aggregate expressions for a customer's period count, mean amount and total amount."""
    return [
        F.expr("count(*) AS npurchases"),
        mean_amount().alias("mupurchase"),
        total_or_zero().alias("histvalue"),
    ]


def _month_numbers(first_col: str, last_col: str, rules: Rules) -> tuple[str, str]:
    return (
        ("1", f"({last_col} - {first_col} + 1)")
        if rules is Rules.ORIGINAL
        else (first_col, last_col)
    )


def customer_lifetimes(
    periods: DataFrame,
    current_month: int,
    rules: Rules,
    churn_after: int,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate numbered periods to one row per customer, with lifetime, inactive months, spend and ``churned``.

    ``extra_aggs`` are computed in the same aggregation, which avoids a join.
    """
    customers = periods.groupBy("cust_key").agg(
        F.expr("min(j) AS _first"),
        F.expr("max(j) AS _last"),
        *spend_aggregates(),
        *extra_aggs,
    )
    first, last = _month_numbers("_first", "_last", rules)
    return customers.selectExpr(
        "cust_key",
        f"{first} AS firstdate",
        f"{last} AS lastdate",
        "_last - _first + 1 AS lifetime",
        f"{current_month} - {last} AS currentperiod",
        "* EXCEPT (cust_key, _first, _last)",
        f"int({current_month} - {last} > {churn_after}) AS churned",
    )


def churned_customers(purchases: Purchases, churn_after: int) -> DataFrame:
    """Return the customers who have churned under the corrected rules, with their ``last_date`` and ``histvalue``."""
    customers = purchases.lines.groupBy("cust_key").agg(
        F.expr("max(sale_date) AS last_date"), total_or_zero().alias("histvalue")
    )
    return customers.filter(
        purchases.months.number("last_date") < purchases.today - churn_after
    )


def label_churn(
    history: DataFrame, current_month: int, rules: Rules, churn_after: int
) -> DataFrame:
    """Add ``churned``: 1 on every row in a churned customer's last month, and 0 on all others.

    Line-level history already includes the customer's ``last_j``; for period-level history a window computes it.
    """
    if "last_j" not in history.columns:
        history = history.withColumn(
            "last_j", F.max("j").over(Window.partitionBy("cust_key"))
        )
    _, last = _month_numbers("customer_entry", "last_j", rules)
    return history.selectExpr(
        "* EXCEPT (last_j)",
        f"int(j = {last} AND {current_month} - j > {churn_after}) AS churned",
    )


def final_period_order(history: DataFrame, rules: Rules) -> str:
    """Return a SQL sort key that is highest for the period representing the customer's current state.

    The corrected rules use the latest period. The original rules use the highest week number regardless of
    year, breaking ties by the latest period.
    """
    if rules is Rules.ORIGINAL and "week" in history.columns:
        return "shiftleft(bigint(week), 32) + purchase_seq"
    return "purchase_seq"


def audit_original_rules(
    history: DataFrame, current_month: int, churn_after: int
) -> DataFrame:
    """Count the customers affected by each defect in the original rules, per entry month.

    ``unlabelled`` counts churned customers with no labelled period. ``wrong_final`` counts customers whose final
    period is not their latest. ``unmatched`` counts those whose final period's label differs from their churn
    flag, which leaves them without a value estimate.
    """
    sort_key = final_period_order(history, Rules.ORIGINAL)
    audit_aggs = [
        F.expr("min(j) AS customer_entry"),
        F.expr("max(j) AS last_j"),
        F.expr("max(churned) AS has_label"),
        F.expr(f"max_by(churned, {sort_key}) AS final_label"),
        F.expr(f"max_by(purchase_seq, {sort_key}) AS final_seq"),
    ]
    labelled = label_churn(history, current_month, Rules.ORIGINAL, churn_after)
    customers = customer_lifetimes(
        labelled, current_month, Rules.ORIGINAL, churn_after, audit_aggs
    )
    return customers.groupBy("customer_entry").agg(
        F.expr("count(*) AS customers"),
        F.expr("count_if(churned = 1) AS churned_original"),
        F.expr(
            f"count_if({current_month} - last_j > {churn_after}) AS churned_corrected"
        ),
        F.expr("count_if(churned > has_label) AS unlabelled"),
        F.expr("count_if(final_seq <> npurchases) AS wrong_final"),
        F.expr("count_if(final_label <> churned) AS unmatched"),
    )
