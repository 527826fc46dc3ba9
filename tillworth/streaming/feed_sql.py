"""DuckDB SQL for the expected contents of the ``feed`` tables after the entire feed has been processed."""

from tillworth.plans.history_sql import build_dated_lines_sql, build_calendar_lines_sql
from tillworth.plans.lifetimes_sql import CORRECTED_LIFETIMES
from tillworth.plans.refresh_sql import MERGED_LINES
from tillworth.streaming.sales_sql import CUSTOMER_SUMMARIES

MONTHLY_TOTALS = f"""
SELECT ymo, count(*) AS n_lines, sum(gross)::DECIMAL(28,2) AS gross
FROM ({build_dated_lines_sql(f"({MERGED_LINES})")}) GROUP BY ymo"""

LATENESS = f"""
SELECT sent_at::DATE AS sent_day, count(*) AS messages,
       count(*) FILTER (line_id IN (SELECT line_id FROM transaction_lines)) AS restated,
       count(*) FILTER (sale_date IS NULL) AS undated,
       count(*) FILTER (sale_date < date_trunc('month', sent_at)) AS backdated,
       max(sent_at::DATE - sale_date)::INT AS max_delay_days
FROM ({build_calendar_lines_sql("(SELECT DISTINCT * FROM line_feed)")}) GROUP BY sent_day"""

WINBACK_ALERTS = f"""
SELECT cust_key, last_date, min(sale_date) AS return_date, histvalue
FROM ({build_calendar_lines_sql("line_feed")}) JOIN ({CUSTOMER_SUMMARIES}) USING (cust_key)
WHERE gross > 0 AND sale_date > last_date
  AND cust_key IN (SELECT cust_key FROM ({CORRECTED_LIFETIMES}) WHERE churned = 1)
GROUP BY ALL"""
