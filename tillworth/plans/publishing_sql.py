"""DuckDB reference query for the ``publishing`` backfill, which needs no training. Each month is fully recomputed."""

from tillworth.plans.churn_sql import DEFAULT_PROBABILITY
from tillworth.plans.history_sql import PURCHASE_HISTORY
from tillworth.plans.valuation_sql import build_present_value_sql

VALUE_HISTORY = f"""
WITH history AS (SELECT *, 1 - {DEFAULT_PROBABILITY} AS alive FROM ({PURCHASE_HISTORY})),
states AS (
    SELECT cust_key, months.ymo, months.j, (months.j - max(history.j) > 8)::INT AS churned,
           sum(gross)::DOUBLE / count(gross) AS mupurchase, coalesce(sum(gross), 0)::DECIMAL(28,2) AS histvalue,
           max(lifetime_seq) AS lifetime, last(alive ORDER BY purchase_seq) AS final_alive,
           min(min(alive)) OVER (PARTITION BY months.j) AS low, max(max(alive)) OVER (PARTITION BY months.j) AS high
    FROM history JOIN (SELECT DISTINCT ymo, j FROM history) months ON history.j <= months.j
    GROUP BY cust_key, months.ymo, months.j),
customers AS (
    SELECT * EXCLUDE (final_alive, low, high), ceil(avg(lifetime) OVER (PARTITION BY j))::INT AS est_lifetime,
           CASE WHEN lifetime <= est_lifetime THEN est_lifetime - lifetime ELSE lifetime + 12 END AS remain_life,
           CASE WHEN final_alive IS NULL THEN NULL WHEN low = high THEN 0.5 ELSE (final_alive - low) / (high - low) END
               AS alive_pr_rescale
    FROM states)
SELECT *, {build_present_value_sql("mupurchase", "1", "remain_life", "1.05 * (2 - alive_pr_rescale)")} AS clv_hat
FROM customers"""
