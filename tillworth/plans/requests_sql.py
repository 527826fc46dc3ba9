"""DuckDB reference queries for the ``requests`` jobs."""

from tillworth.plans.valuation_sql import build_present_value_sql

VALUED_REQUESTS = f"""
SELECT *, {build_present_value_sql("money", "least(periods, 1)", "greatest(periods, 1)", "growth")} AS clv_hat,
       {build_present_value_sql("money", "1", "periods", "growth")} AS clv_corrected
FROM (SELECT *, isfinite(money) AND remaining_life >= 0 AND pr_churn BETWEEN 0 AND 1
                    AND pr_discount BETWEEN 0 AND 1 AS is_valid,
             CASE WHEN is_valid THEN remaining_life ELSE 0 END AS periods,
             CASE WHEN is_valid THEN (1 + pr_discount) * (1 + pr_churn) END AS growth
      FROM valuation_requests)"""

REQUEST_VALUES = (
    f"SELECT DISTINCT request_id, clv_hat, clv_corrected FROM ({VALUED_REQUESTS})"
)

BATCH_TOTALS = f"""
SELECT batch_no, count(*) AS n_rows, count(clv_hat) AS n_valued, sum(clv_hat) AS total_clv,
       sum(count(*)) OVER (ORDER BY batch_no)::BIGINT AS rows_so_far
FROM ({VALUED_REQUESTS}) GROUP BY batch_no"""
