"""DuckDB reference query for the ``samples`` job that uses no random sampling."""

from tillworth.plans.lifetimes_sql import CORRECTED_LIFETIMES

FIRST_CUSTOMERS = f"""
SELECT cust_key, row_number() OVER (ORDER BY cust_key)::INT AS row_no, npurchases, mupurchase, histvalue
FROM ({CORRECTED_LIFETIMES}) QUALIFY row_no <= 1000"""
