"""DuckDB reference queries for the ``lifetimes`` jobs."""

from tillworth.plans.history_sql import DATED_LINES, MONTHLY_HISTORY, PURCHASE_HISTORY

SPEND_AGGREGATES = """
count(*) AS npurchases, sum(gross)::DOUBLE / count(gross) AS mupurchase,
coalesce(sum(gross), 0)::DECIMAL(28,2) AS histvalue"""


def build_lifetimes_sql(history_sql: str, month_col: str) -> str:
    """Build the customer lifetimes query over ``history_sql``, using ``month_col`` as the month index."""
    return f"""
SELECT cust_key, min({month_col}) AS firstdate, max({month_col}) AS lastdate, lastdate - firstdate + 1 AS lifetime,
       max(max(j)) OVER () - lastdate AS currentperiod, {SPEND_AGGREGATES}, (currentperiod > 8)::INT AS churned
FROM ({history_sql}) GROUP BY cust_key"""


def build_labels_sql(history_sql: str, columns: str, lifetimes_sql: str) -> str:
    """Build a query that joins each customer's churn flag onto their ``lastdate`` month, labelling other rows 0."""
    return f"""
SELECT {columns}, gross, j, purchase_seq, lifetime_seq, timelag, coalesce(churned, 0) AS churned
FROM ({history_sql}) LEFT JOIN (SELECT cust_key, lastdate AS j, churned FROM ({lifetimes_sql})) USING (cust_key, j)"""


ORIGINAL_LIFETIMES = build_lifetimes_sql(PURCHASE_HISTORY, "lifetime_seq")
CORRECTED_LIFETIMES = build_lifetimes_sql(PURCHASE_HISTORY, "j")
LIFETIME_MONTHS = f"SELECT * EXCLUDE (mupurchase, histvalue) FROM ({build_lifetimes_sql(MONTHLY_HISTORY, 'lifetime_seq')})"

LINE_HISTORY = f"""
SELECT *, row_number() OVER timeline AS purchase_seq, j - min(j) OVER timeline + 1 AS lifetime_seq,
       coalesce(j - lag(j) OVER timeline, 0) AS timelag
FROM ({DATED_LINES}) WINDOW timeline AS (PARTITION BY cust_key ORDER BY ymo, line_id)"""

ORIGINAL_LABELS = build_labels_sql(
    PURCHASE_HISTORY, "cust_key, ymo, week", ORIGINAL_LIFETIMES
)
CORRECTED_LABELS = build_labels_sql(
    PURCHASE_HISTORY, "cust_key, ymo, week", CORRECTED_LIFETIMES
)
LINE_LABELS = build_labels_sql(
    LINE_HISTORY, "line_id, cust_key, ymo", ORIGINAL_LIFETIMES
)

ORIGINAL_FINAL_PERIODS = f"""
SELECT cust_key, ymo, week, purchase_seq, churned AS final_label FROM ({ORIGINAL_LABELS})
QUALIFY row_number() OVER (PARTITION BY cust_key ORDER BY week DESC, ymo DESC) = 1"""

RULE_AUDIT = f"""
SELECT corrected.firstdate AS customer_entry, count(*) AS customers,
       sum(original.churned)::BIGINT AS churned_original, sum(corrected.churned)::BIGINT AS churned_corrected,
       count(*) FILTER (original.churned = 1 AND labels = 0) AS unlabelled,
       count(*) FILTER (purchase_seq < original.npurchases) AS wrong_final,
       count(*) FILTER (final_label <> original.churned) AS unmatched
FROM ({ORIGINAL_LIFETIMES}) original
JOIN ({CORRECTED_LIFETIMES}) corrected USING (cust_key)
JOIN ({ORIGINAL_FINAL_PERIODS}) USING (cust_key)
JOIN (SELECT cust_key, sum(churned) AS labels FROM ({ORIGINAL_LABELS}) GROUP BY cust_key) USING (cust_key)
GROUP BY corrected.firstdate"""
