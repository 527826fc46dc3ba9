"""DuckDB reference query for the exact RFM scores in ``segments``."""

from tillworth.plans.lifetimes_sql import CORRECTED_LIFETIMES

RFM_SEGMENTS = f"""
SELECT cust_key, currentperiod, npurchases, histvalue,
       (1 + 5 * (rank() OVER (ORDER BY currentperiod DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY npurchases) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY histvalue) - 1) // count(*) OVER ())::INT AS m_score,
       concat(r_score, f_score, m_score) AS segment
FROM ({CORRECTED_LIFETIMES})"""
