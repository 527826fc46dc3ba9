"""DuckDB reference SQL for ``changes``: fully recomputes the totals for each day and diffs consecutive days."""

from tillworth.plans.history_sql import build_calendar_lines_sql

PERIOD_CHANGES = f"""
WITH days AS (
    SELECT sent_day, row_number() OVER (ORDER BY sent_day) AS step
    FROM (SELECT DISTINCT sent_at::DATE AS sent_day FROM line_feed)),
known AS (
    SELECT line_id, message_id, cust_key, dt_key, gross,
           unnest(range(coalesce(step, 0), (SELECT count(*) FROM days) + 1)) AS state
    FROM (FROM transaction_lines UNION ALL BY NAME FROM line_feed) LEFT JOIN days ON sent_day = sent_at::DATE),
lines AS (FROM known QUALIFY row_number() OVER (PARTITION BY state, line_id ORDER BY message_id DESC NULLS LAST) = 1),
totals AS MATERIALIZED (
    SELECT state, cust_key, ymo, week, sum(gross)::DECIMAL(28,2) AS gross, count(*) AS num_sku
    FROM ({build_calendar_lines_sql("lines")}) WHERE cust_key IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
SELECT sent_day, cust_key, ymo, week,
       CASE WHEN old_num_sku IS NULL THEN 'insert' WHEN new_num_sku IS NULL THEN 'delete' ELSE 'update' END AS action,
       old_gross, old_num_sku, new_gross, new_num_sku
FROM (SELECT state + 1 AS step, cust_key, ymo, week, gross AS old_gross, num_sku AS old_num_sku FROM totals)
FULL JOIN (SELECT state AS step, cust_key, ymo, week, gross AS new_gross, num_sku AS new_num_sku FROM totals)
    USING (step, cust_key, ymo, week)
JOIN days USING (step)
WHERE old_gross IS DISTINCT FROM new_gross OR old_num_sku IS DISTINCT FROM new_num_sku"""
