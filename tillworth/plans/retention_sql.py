"""DuckDB reference queries for the ``retention`` jobs, computed over the full customer-month panel."""

from tillworth.plans.history_sql import MONTH_PANEL, PURCHASE_HISTORY
from tillworth.plans.lifetimes_sql import CORRECTED_LIFETIMES

COHORT_RETENTION = f"""
WITH panel AS (
    SELECT *, min(j) OVER own AS customer_entry, min(ymo) OVER own AS entry_month
    FROM ({MONTH_PANEL}) WINDOW own AS (PARTITION BY cust_key))
SELECT customer_entry, j - customer_entry + 1 AS lifetime_seq, entry_month, count(*) AS cohort_size,
       count(*) FILTER (num_sku > 0) AS active, active / cohort_size AS retention,
       sum(gross)::DECIMAL(28,2) AS gross, sum(histvalue)::DOUBLE / cohort_size AS cum_value
FROM panel GROUP BY customer_entry, entry_month, j"""

CUSTOMER_FLOW = f"""
WITH panel AS (
    SELECT *, lag(idle_months) OVER (PARTITION BY cust_key ORDER BY j) + 1 AS distance FROM ({MONTH_PANEL}))
SELECT ymo, j, count(*) FILTER (distance IS NULL) AS joined,
       count(*) FILTER (idle_months = 0 AND distance = 1) AS retained,
       count(*) FILTER (idle_months = 0 AND distance BETWEEN 2 AND 9) AS resumed,
       count(*) FILTER (idle_months = 0 AND distance >= 10) AS won_back,
       count(*) FILTER (idle_months = 9) AS newly_churned, count(*) FILTER (idle_months <= 8) AS base
FROM panel GROUP BY ymo, j"""

SURVIVAL_CURVE = f"""
WITH customers AS ({CORRECTED_LIFETIMES}),
exposed AS (
    SELECT t AS lifetime, count(*) AS at_risk, count(*) FILTER (lifetime = t AND churned = 1) AS ended,
           count(*) FILTER (lifetime = t AND churned = 0) AS censored
    FROM (SELECT *, unnest(generate_series(1, lifetime))::INT AS t FROM customers) GROUP BY t),
curve AS (SELECT *, product(1 - ended / at_risk) OVER (ORDER BY lifetime) AS survival FROM exposed)
SELECT *, 1 + sum(survival) OVER (ORDER BY lifetime) - survival AS expected_months FROM curve"""

CHURN_LIMIT_SENSITIVITY = f"""
WITH customers AS ({CORRECTED_LIFETIMES}), history AS ({PURCHASE_HISTORY})
SELECT idle_limit::INT AS churn_after, churned_now, comebacks,
       comebacks / nullif(comebacks + churned_now, 0) AS comeback_rate
FROM (SELECT idle_limit, (SELECT count(*) FROM customers WHERE currentperiod > idle_limit) AS churned_now,
             (SELECT count(*) FROM history WHERE timelag > idle_limit + 1) AS comebacks
      FROM generate_series(1, 24) limits(idle_limit))"""

# Back-substitute from the churned state to express each value as constant + slope * V(0), then solve for V(0).
RECENCY_CHAIN = f"""
WITH RECURSIVE moves AS (
    SELECT idle_months, lead(num_sku) OVER own > 0 AS buys, lead(gross) OVER own AS next_gross
    FROM ({MONTH_PANEL}) WINDOW own AS (PARTITION BY cust_key ORDER BY j)),
states AS (
    SELECT state::INT AS idle_months, count(buys) AS n_months, coalesce(avg(buys::INT), 0) AS buy_rate,
           coalesce(avg(next_gross) FILTER (buys), 0)::DOUBLE AS mean_gross
    FROM generate_series(0, 8) numbers(state) LEFT JOIN moves ON idle_months = state GROUP BY state),
solved(state, constant, slope) AS (
    SELECT 9, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT idle_months, (buy_rate * mean_gross + (1 - buy_rate) * constant) / 1.05,
           (buy_rate + (1 - buy_rate) * slope) / 1.05
    FROM solved JOIN states ON idle_months = state - 1)
SELECT states.*, constant + slope * (SELECT constant / (1 - slope) FROM solved WHERE state = 0) AS future_value
FROM states JOIN solved ON idle_months = state"""
