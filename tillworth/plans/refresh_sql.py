"""DuckDB reference queries for the ``refresh`` jobs, each expressed as a full rebuild."""

from tillworth.plans.history_sql import build_history_sql
from tillworth.plans.valuation_sql import (
    SAVED_MODEL_VALUES,
    build_saved_model_values_sql,
)

MERGED_LINES = """
SELECT * EXCLUDE (sent_at),
       CASE WHEN message_id IS NULL THEN 'log'
            WHEN line_id IN (SELECT line_id FROM transaction_lines) THEN 'updated' ELSE 'inserted' END AS origin
FROM (FROM transaction_lines UNION ALL BY NAME FROM line_feed)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY message_id DESC NULLS LAST) = 1"""

REFRESHED_PERIOD_TOTALS = f"SELECT cust_key, ymo, week, gross, num_sku FROM ({build_history_sql(f'({MERGED_LINES})')})"

VALUE_CHANGES = f"""
SELECT cust_key,
       CASE WHEN earlier.cust_key IS NULL THEN 'insert' WHEN later.cust_key IS NULL THEN 'delete' ELSE 'update' END
           AS action,
       earlier.clv_hat AS old_clv, later.clv_hat AS new_clv
FROM ({SAVED_MODEL_VALUES}) earlier FULL JOIN ({build_saved_model_values_sql(f"({MERGED_LINES})")}) later USING (cust_key)"""
