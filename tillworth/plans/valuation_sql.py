"""DuckDB SQL for the ``valuation`` results that need no training. Present values are summed term by term."""

from tillworth.plans.churn_sql import build_scores_sql
from tillworth.plans.history_sql import (
    MONTHLY_HISTORY,
    PURCHASE_HISTORY,
    build_history_sql,
)
from tillworth.plans.lifetimes_sql import build_lifetimes_sql

BASELINE_VALUES = " UNION ALL ".join(
    f"""
SELECT '{grain}' AS grain, count(DISTINCT cust_key) AS customers, count(*) AS periods,
       sum(gross)::DOUBLE / count(gross) AS cart_mu, 1 AS avg_purch, periods / nullif(customers, 0) AS avg_periods,
       cart_mu * avg_periods AS arithmetic_clv
FROM ({history_sql})"""
    for grain, history_sql in (
        ("month", MONTHLY_HISTORY),
        ("month_week", PURCHASE_HISTORY),
    )
)


def build_present_value_sql(
    cash_flow: str, first_period: str, last_period: str, discount_base: str
) -> str:
    """Build SQL that sums ``cash_flow / discount_base ** t`` over the inclusive period range; null if any input is."""
    terms = f"list_transform(generate_series({first_period}, {last_period}), lambda t: pow({discount_base}, -t))"
    return f"CASE WHEN {discount_base} IS NOT NULL THEN {cash_flow} * coalesce(list_sum({terms}), 0) END"


def build_saved_model_values_sql(lines_relation: str) -> str:
    """Build the CLV query for a table or parenthesised query of lines, using the standard model and corrected rules."""
    return f"""
WITH history AS ({build_history_sql(lines_relation)}),
latest AS (
    SELECT cust_key, alive_pr_rescale FROM ({build_scores_sql("FROM history")})
    QUALIFY row_number() OVER (PARTITION BY cust_key ORDER BY ymo DESC, week DESC) = 1),
customers AS (
    SELECT cust_key, mupurchase, histvalue, lifetime, ceil(avg(lifetime) OVER ())::INT AS est_lifetime,
           CASE WHEN lifetime <= est_lifetime THEN est_lifetime - lifetime ELSE lifetime + 12 END AS remain_life,
           alive_pr_rescale
    FROM ({build_lifetimes_sql("FROM history", "j")}) JOIN latest USING (cust_key))
SELECT *, {build_present_value_sql("mupurchase", "1", "remain_life", "1.05 * (2 - alive_pr_rescale)")} AS clv_hat
FROM customers"""


SAVED_MODEL_VALUES = build_saved_model_values_sql("transaction_lines")
