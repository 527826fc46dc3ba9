"""DuckDB reference queries for the ``profile`` jobs that return exact results."""

from tillworth.plans.history_sql import CALENDAR_LINES

SALES_PROFILE = f"""
SELECT count(*) AS n_lines, count(DISTINCT [cust_key]) AS customers,
       format('{{:,}}', count(DISTINCT [cust_key])) AS customers_text,
       min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) - count(sale_date) AS undated_lines
FROM ({CALENDAR_LINES})"""

TOP_SKUS = """
SELECT *, dense_rank() OVER (ORDER BY tns_count DESC NULLS LAST, sku NULLS LAST) AS sku_rank
FROM (SELECT DISTINCT sku, product_desc, sum(tns_count) OVER (PARTITION BY sku)::BIGINT AS tns_count
      FROM transaction_lines)"""

TOP_PRODUCTS = """
SELECT *, row_number() OVER (ORDER BY tns_count DESC NULLS LAST, product_desc NULLS LAST) AS count_rank,
       row_number() OVER (ORDER BY gross DESC NULLS LAST, product_desc NULLS LAST) AS revenue_rank
FROM (SELECT product_desc, sum(tns_count)::BIGINT AS tns_count, sum(gross)::DECIMAL(28,2) AS gross
      FROM transaction_lines GROUP BY product_desc)"""

ORDER_TYPE_MIX = """
SELECT *, row_number() OVER (ORDER BY ncust DESC, order_type NULLS LAST) AS type_rank
FROM (SELECT order_type, count(DISTINCT [cust_key]) AS ncust, count(*) AS n_lines
      FROM transaction_lines GROUP BY order_type)"""

MISSING_VALUES = """
WITH counts AS (
    SELECT 'transaction_lines' AS table_name, *, (SELECT count(*) FROM transaction_lines) AS n_rows
    FROM (SELECT count(COLUMNS(*)) FROM transaction_lines) UNPIVOT (n_present FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'valuation_requests', *, (SELECT count(*) FROM valuation_requests)
    FROM (SELECT count(nullif(COLUMNS(*)::VARCHAR, 'nan')) FROM valuation_requests)
    UNPIVOT (n_present FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, n_rows - n_present AS n_missing, n_present FROM counts"""

LOG_VALIDATION = f"""
WITH results AS (
    SELECT line_id,
           [cust_key IS NULL, dt_key IS NULL, dt_key IS NOT NULL AND sale_date IS NULL, gross IS NULL, gross < 0,
            row_number() OVER (PARTITION BY cust_key, dt_key, sku, product_desc, order_type, tns_count, gross
                               ORDER BY line_id) > 1,
            sku IS NOT NULL AND count(DISTINCT product_desc) OVER (PARTITION BY sku) > 1] AS fails
    FROM ({CALENDAR_LINES})),
checks(place, check_name) AS (
    VALUES (1, 'missing_customer'), (2, 'missing_date'), (3, 'impossible_date'), (4, 'missing_gross'),
           (5, 'negative_gross'), (6, 'repeated_line'), (7, 'ambiguous_sku'))
SELECT check_name, count(line_id) AS n_lines,
       count(line_id) / (SELECT nullif(count(*), 0) FROM results) AS share, min(line_id) AS first_line_id
FROM checks LEFT JOIN results ON fails[place] GROUP BY check_name"""
