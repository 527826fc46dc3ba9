"""DuckDB SQL equivalents of the ``gaps`` jobs."""

from tillworth.plans.history_sql import PURCHASE_HISTORY
from tillworth.plans.lifetimes_sql import SPEND_AGGREGATES

GAPS = f"""
SELECT cust_key, ymo, week, gross, lag(week) OVER timeline AS lweek, week - lweek AS diff, running_week,
       running_week - lag(running_week) OVER timeline AS running_diff
FROM (SELECT *, (floor((make_date(year(ymo), 1, 1) - DATE '1970-01-01') / 7) + week - 1)::INT AS running_week
      FROM ({PURCHASE_HISTORY}))
WINDOW timeline AS (PARTITION BY cust_key ORDER BY ymo, week)"""


def build_gap_statistics_sql(week_col: str, gap_col: str) -> str:
    """Build a query for each customer's gap statistics, using the given week and gap columns of ``GAPS``."""
    return f"""
SELECT cust_key, min({week_col}) AS firstdate, max({week_col}) AS lastdate, lastdate - firstdate + 1 AS lifetime,
       max(max({week_col})) OVER () - lastdate AS currentperiod, coalesce(trunc(avg({gap_col})), 0)::INT AS muperiod,
       coalesce(stddev_samp({gap_col}), 116) AS sdperiod, {SPEND_AGGREGATES}
FROM ({GAPS}) GROUP BY cust_key"""


def build_gap_bands_sql(stats_query: str) -> str:
    """Build a query for the mean gap and its lower and upper bounds per purchase count."""
    return f"""
SELECT npurchases, count(*) AS customers, avg(muperiod) AS mu, stddev_samp(muperiod) AS sd,
       CASE WHEN mu - 1.96 * sd < 0 THEN 0 ELSE mu - 1.96 * sd END AS lwr, mu + 1.96 * sd AS upr
FROM ({stats_query}) WHERE npurchases > 1 GROUP BY npurchases"""


STATISTICS_COLUMNS = """
cust_key, firstdate, lastdate, lifetime, currentperiod, npurchases, muperiod, sdperiod, mupurchase, histvalue"""
ORIGINAL_STATISTICS = (
    f"SELECT {STATISTICS_COLUMNS} FROM ({build_gap_statistics_sql('week', 'diff')})"
)
CORRECTED_STATISTICS = f"SELECT {STATISTICS_COLUMNS} FROM ({build_gap_statistics_sql('running_week', 'running_diff')})"
ORIGINAL_BANDS = build_gap_bands_sql(ORIGINAL_STATISTICS)
CORRECTED_BANDS = build_gap_bands_sql(CORRECTED_STATISTICS)

OVERDUE_CUSTOMERS = f"""
SELECT cust_key, npurchases, currentperiod, upr, histvalue
FROM ({CORRECTED_STATISTICS}) JOIN ({CORRECTED_BANDS}) USING (npurchases) WHERE currentperiod > upr"""

WEEK_VALUE_COUNTS = f"""
WITH statistics AS ({ORIGINAL_STATISTICS})
SELECT 'lifetime' AS measure, lifetime AS weeks, count(*) AS customers FROM statistics GROUP BY lifetime
UNION ALL SELECT 'currentperiod', currentperiod, count(*) FROM statistics GROUP BY currentperiod"""
