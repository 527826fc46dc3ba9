"""DuckDB SQL equivalents of the ``history`` jobs."""

SALE_DATE = """
CASE WHEN dt_key BETWEEN 10000000 AND 99999999 THEN try_strptime(dt_key::VARCHAR, '%Y%m%d')::DATE END"""


def build_calendar_lines_sql(relation: str) -> str:
    """Build a query that adds calendar columns to the lines in a table or parenthesised subquery."""
    return f"""
SELECT *, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       ((dayofyear(sale_date) - 1) // 7 + 1)::INT AS week, date_trunc('month', sale_date)::DATE AS ymo
FROM (SELECT *, {SALE_DATE} AS sale_date FROM {relation})"""


def build_dated_lines_sql(relation: str) -> str:
    """Build a query that selects lines with a non-null customer and sale date, and adds the month index."""
    return f"""
SELECT *, dense_rank() OVER (ORDER BY ymo)::INT AS j
FROM ({build_calendar_lines_sql(relation)}) WHERE cust_key IS NOT NULL AND sale_date IS NOT NULL"""


def build_history_sql(relation: str, period_cols: str = "ymo, week") -> str:
    """Build a query that aggregates transaction lines into a purchase history by customer and period."""
    return f"""
SELECT *, row_number() OVER timeline AS purchase_seq, min(j) OVER (PARTITION BY cust_key) AS customer_entry,
       j - min(j) OVER (PARTITION BY cust_key) + 1 AS lifetime_seq,
       coalesce(j - lag(j) OVER timeline, 0) AS timelag
FROM (SELECT cust_key, {period_cols}, sum(gross)::DECIMAL(28,2) AS gross, count(*) AS num_sku, j
      FROM ({build_dated_lines_sql(relation)}) GROUP BY ALL)
WINDOW timeline AS (PARTITION BY cust_key ORDER BY {period_cols})"""


def build_histogram_sql(
    values_query: str, target_bins: str = "ceil(log2(count(*)) + 1)"
) -> str:
    """Build a histogram query over the non-null values in column ``x`` of ``values_query``."""
    return f"""
WITH sample AS (SELECT x::DOUBLE AS x FROM ({values_query}) WHERE x IS NOT NULL),
extent AS (SELECT min(x) AS low, max(x) AS high, nullif(max(x) - min(x), 0) / {target_bins} AS cell
           FROM sample HAVING count(*) > 0),
scaled AS (SELECT *, pow(10, floor(log10(cell) + 1e-12)) AS base, round(cell / base, 12) AS ratio FROM extent),
sized AS (SELECT *, base * CASE WHEN ratio <= 1.4 THEN 1 WHEN ratio <= 2.8 THEN 2 WHEN ratio <= 7 THEN 5
                                ELSE 10 END AS width FROM scaled),
edges AS (SELECT width, floor(low / width + 1e-7)::BIGINT AS lowest,
                 unnest(range(lowest, ceil(high / width - 1e-7)::BIGINT)) AS edge
          FROM sized WHERE cell IS NOT NULL)
SELECT (edge - lowest + 1)::INT AS bin, edge * width AS lo, (edge + 1) * width AS hi,
       (SELECT count(*) FROM sample
        WHERE (x / width > edge + 1e-7 OR edge = lowest) AND x / width <= edge + 1 + 1e-7) AS n_values
FROM edges
UNION ALL SELECT 1, low, high, (SELECT count(*) FROM sample) FROM extent WHERE cell IS NULL"""


CALENDAR_LINES = build_calendar_lines_sql("transaction_lines")
DATED_LINES = build_dated_lines_sql("transaction_lines")
PURCHASE_HISTORY = build_history_sql("transaction_lines")
MONTHLY_HISTORY = (
    f"SELECT * EXCLUDE (timelag) FROM ({build_history_sql('transaction_lines', 'ymo')})"
)
HISTORY_SINCE_CUTOFF = f"SELECT * EXCLUDE (timelag) FROM ({PURCHASE_HISTORY}) WHERE ymo >= DATE '2017-02-02'"
RECENCY_HISTOGRAM = build_histogram_sql(
    f"SELECT timelag AS x FROM ({PURCHASE_HISTORY})"
)

MONTH_INDEX = f"""
SELECT ymo, j, coalesce(date_diff('month', lag(ymo) OVER (ORDER BY j), ymo) - 1, 0)::INT AS skipped_months,
       count(DISTINCT cust_key) AS customers, count(*) AS n_lines, sum(gross)::DECIMAL(28,2) AS gross
FROM ({DATED_LINES}) GROUP BY ymo, j"""

STRICT_HISTORY = f"""
WITH periods AS (
    SELECT cust_key, ymo, week, CASE WHEN count(gross) = count(*) THEN sum(gross) END::DECIMAL(28,2) AS gross,
           count(*) AS num_sku, dense_rank() OVER (ORDER BY ymo NULLS LAST)::INT AS j
    FROM ({CALENDAR_LINES}) GROUP BY cust_key, ymo, week)
SELECT *, row_number() OVER (PARTITION BY cust_key ORDER BY j, week) AS purchase_seq,
       min(j) OVER (PARTITION BY cust_key) AS customer_entry, j - customer_entry + 1 AS lifetime_seq
FROM periods"""

LATEST_PURCHASE = f"""
SELECT cust_key, ymo, week, gross, num_sku, purchase_seq FROM ({PURCHASE_HISTORY})
QUALIFY purchase_seq = max(purchase_seq) OVER (PARTITION BY cust_key)"""

MONTH_PANEL = f"""
WITH history AS ({MONTHLY_HISTORY}),
grid AS (
    SELECT cust_key, ymo, j
    FROM (SELECT DISTINCT cust_key, customer_entry FROM history)
    JOIN (SELECT DISTINCT ymo, j FROM history) ON j >= customer_entry)
SELECT cust_key, ymo, j, coalesce(gross, 0)::DECIMAL(28,2) AS gross, coalesce(num_sku, 0) AS num_sku,
       coalesce(sum(gross) OVER so_far, 0)::DECIMAL(28,2) AS histvalue,
       j - max(j) FILTER (num_sku IS NOT NULL) OVER so_far AS idle_months, (idle_months > 8)::INT AS churned
FROM grid LEFT JOIN history USING (cust_key, ymo, j)
WINDOW so_far AS (PARTITION BY cust_key ORDER BY j)"""
