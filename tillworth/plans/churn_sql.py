"""DuckDB SQL equivalents of the ``churn`` jobs that use the default model."""

from tillworth.plans.history_sql import LATEST_PURCHASE, PURCHASE_HISTORY
from tillworth.plans.lifetimes_sql import (
    CORRECTED_LIFETIMES,
    ORIGINAL_FINAL_PERIODS,
    ORIGINAL_LIFETIMES,
)

DEFAULT_LOG_ODDS = "(-3 + 0.2 * timelag - 0.1 * lifetime_seq - 0.01 * gross)"
DEFAULT_PROBABILITY = f"1 / (1 + exp(-{DEFAULT_LOG_ODDS}::DOUBLE))"


def build_scores_sql(history_query: str) -> str:
    """Build a query that scores every period of a purchase history with the default model."""
    return f"""
SELECT * EXCLUDE (low, high),
       CASE WHEN alive_pr IS NULL THEN NULL WHEN low = high THEN 0.5 ELSE (alive_pr - low) / (high - low) END
           AS alive_pr_rescale
FROM (SELECT cust_key, ymo, week, timelag, lifetime_seq, gross, {DEFAULT_PROBABILITY} AS yhat,
             (yhat > 0.023)::INT AS churn_pred, 1 - yhat AS alive_pr,
             min(alive_pr) OVER () AS low, max(alive_pr) OVER () AS high
      FROM ({history_query}))"""


SAVED_MODEL_SCORES = build_scores_sql(PURCHASE_HISTORY)

FINAL_CUSTOMER_STATE = f"""
SELECT cust_key, churned, ymo, week, final_label,
       CASE WHEN churned = final_label THEN alive_pr END AS alive_pr,
       CASE WHEN churned = final_label THEN alive_pr_rescale END AS alive_pr_rescale
FROM ({ORIGINAL_LIFETIMES})
JOIN ({ORIGINAL_FINAL_PERIODS}) USING (cust_key)
JOIN ({SAVED_MODEL_SCORES}) USING (cust_key, ymo, week)"""

CORRECTED_CUSTOMER_STATE = f"""
SELECT cust_key, churned, ymo, week, alive_pr, alive_pr_rescale
FROM ({CORRECTED_LIFETIMES})
JOIN ({LATEST_PURCHASE}) USING (cust_key)
JOIN ({SAVED_MODEL_SCORES}) USING (cust_key, ymo, week)"""
