"""DuckDB SQL for the expected ``ingest`` totals after all files have been processed."""

from tillworth.plans.exports_sql import LOADED_RECORDS
from tillworth.plans.history_sql import build_calendar_lines_sql

MONTHLY_TOTALS = f"""
SELECT ymo, count(*) AS n_lines, sum(gross)::DECIMAL(28,2) AS gross
FROM ({build_calendar_lines_sql(f"({LOADED_RECORDS})")}) GROUP BY ymo"""
