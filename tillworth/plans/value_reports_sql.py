"""DuckDB SQL for the exact results of ``value_reports``."""

from tillworth.plans.churn_sql import FINAL_CUSTOMER_STATE, SAVED_MODEL_SCORES
from tillworth.plans.history_sql import DATED_LINES, LATEST_PURCHASE
from tillworth.plans.lifetimes_sql import CORRECTED_LIFETIMES
from tillworth.plans.valuation_sql import (
    SAVED_MODEL_VALUES,
    build_present_value_sql,
    build_saved_model_values_sql,
)

VALUED_CUSTOMERS = f"""
SELECT * FROM ({SAVED_MODEL_VALUES})
JOIN (SELECT cust_key, currentperiod, npurchases, churned FROM ({CORRECTED_LIFETIMES})) USING (cust_key)"""

VALUE_SUMMARY = f"WITH valued AS ({SAVED_MODEL_VALUES})" + " UNION ALL ".join(
    f"""
SELECT '{measure}' AS measure, count(x) AS n_present, count(*) - count(x) AS n_missing, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, avg(x) AS mean,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT {measure}::DOUBLE AS x FROM valued)"""
    for measure in (
        "mupurchase",
        "histvalue",
        "lifetime",
        "remain_life",
        "alive_pr_rescale",
        "clv_hat",
    )
)

VALUE_DECILES = f"""
WITH placed AS (
    SELECT clv_hat, 1 + 10 * (row_number() OVER (ORDER BY clv_hat DESC, cust_key) - 1) // count(*) OVER () AS decile
    FROM ({SAVED_MODEL_VALUES}) WHERE clv_hat IS NOT NULL)
SELECT decile::INT AS decile, count(*) AS customers, min(clv_hat) AS min_clv, max(clv_hat) AS max_clv,
       sum(clv_hat) AS total_clv,
       sum(sum(clv_hat)) OVER (ORDER BY decile) / nullif(sum(sum(clv_hat)) OVER (), 0) AS cum_share
FROM placed GROUP BY decile"""

SCENARIO_TOTALS = f"""
WITH settings AS (
    SELECT scenario_id, coalesce(discount_rate, 0.05) AS rate, coalesce(life_extension, 12) AS extension,
           coalesce(churn_after, 8) AS idle_limit,
           rate BETWEEN 0 AND 1 AND least(extension, idle_limit) >= 0 AS is_valid
    FROM valuation_scenarios),
valued AS (
    SELECT scenario_id, is_valid, currentperiod > idle_limit AS has_churned,
           CASE WHEN lifetime <= est_lifetime THEN est_lifetime - lifetime ELSE lifetime + extension END AS periods,
           {build_present_value_sql("mupurchase", "1", "periods", "(1 + rate) * (2 - alive_pr_rescale)")} AS value
    FROM settings LEFT JOIN ({VALUED_CUSTOMERS}) ON is_valid)
SELECT scenario_id, CASE WHEN is_valid THEN coalesce(sum(value), 0) END AS total_clv,
       CASE WHEN is_valid THEN count(*) FILTER (has_churned) END AS churned_customers,
       CASE WHEN is_valid THEN coalesce(sum(value) FILTER (NOT has_churned), 0) END AS active_clv
FROM valued GROUP BY scenario_id, is_valid"""

VALUE_BY_ACQUISITION = f"""
WITH choices AS (
    SELECT cust_key, unnest(['order_type', 'product_desc']) AS dimension,
           unnest([order_type, product_desc]) AS first_choice
    FROM (FROM ({DATED_LINES}) QUALIFY row_number() OVER (PARTITION BY cust_key ORDER BY sale_date, line_id) = 1))
SELECT dimension, first_choice, count(*) AS customers, count(*) FILTER (npurchases > 1) AS repeat_customers,
       sum(churned)::BIGINT AS churned_customers, sum(histvalue)::DECIMAL(28,2) AS histvalue,
       avg(clv_hat) AS mean_clv
FROM choices JOIN ({VALUED_CUSTOMERS}) USING (cust_key) GROUP BY dimension, first_choice"""

RULE_COMPARISON = f"""
WITH paired AS (
    SELECT state.churned AS churned_original, valued.churned AS churned_corrected, clv_hat AS corrected,
           1.05 * (2 - state.alive_pr_rescale) AS growth,
           {build_present_value_sql("mupurchase", "least(remain_life, 1)", "greatest(remain_life, 1)", "growth")} AS original
    FROM ({FINAL_CUSTOMER_STATE}) state JOIN ({VALUED_CUSTOMERS}) valued USING (cust_key))
SELECT churned_original, churned_corrected, count(*) AS customers, count(original) AS valued_original,
       count(corrected) AS valued_corrected, sum(original) AS clv_original, sum(corrected) AS clv_corrected
FROM paired GROUP BY ALL"""

RETENTION_TARGETS = f"""
SELECT cust_key, row_number() OVER (ORDER BY round(yhat * clv_hat, 6) DESC, cust_key)::INT AS target_rank,
       yhat, clv_hat, yhat * clv_hat AS value_at_risk
FROM ({VALUED_CUSTOMERS})
JOIN ({LATEST_PURCHASE}) USING (cust_key)
JOIN ({SAVED_MODEL_SCORES}) USING (cust_key, ymo, week)
WHERE churned = 0 AND clv_hat > 0 QUALIFY target_rank <= 1000"""

BACKTEST = f"""
WITH aged AS (SELECT cust_key, dt_key, gross, j - (max(j) OVER () - 12) AS months_after FROM ({DATED_LINES})),
realized AS (
    SELECT cust_key, sum(gross::DOUBLE / pow(1.05, months_after)) AS value
    FROM aged WHERE months_after > 0 GROUP BY cust_key)
SELECT cust_key, remain_life, clv_hat, coalesce(value, 0) AS realized_value
FROM ({build_saved_model_values_sql("(FROM aged WHERE months_after <= 0)")}) LEFT JOIN realized USING (cust_key)"""
