"""DuckDB SQL for the expected contents of the ``sales`` tables after the entire log has been processed."""

from tillworth.plans.churn_sql import SAVED_MODEL_SCORES
from tillworth.plans.history_sql import DATED_LINES, PURCHASE_HISTORY
from tillworth.plans.lifetimes_sql import CORRECTED_LIFETIMES

PERIOD_TOTALS = f"SELECT cust_key, ymo, week, gross, num_sku FROM ({PURCHASE_HISTORY})"

CUSTOMER_SUMMARIES = f"""
SELECT cust_key, first_date, last_date, npurchases, mupurchase, histvalue
FROM (SELECT cust_key, min(sale_date) AS first_date, max(sale_date) AS last_date FROM ({DATED_LINES}) GROUP BY ALL)
JOIN ({CORRECTED_LIFETIMES}) USING (cust_key)"""

LATEST_SCORES = f"""
SELECT * EXCLUDE (alive_pr, alive_pr_rescale) FROM ({SAVED_MODEL_SCORES})
QUALIFY row_number() OVER (PARTITION BY cust_key ORDER BY ymo DESC, week DESC) = 1"""
