"""DuckDB reference query for the ``restartable`` pipeline."""

from tillworth.plans.exports_sql import LOADED_RECORDS
from tillworth.plans.valuation_sql import build_saved_model_values_sql

VALUES_FROM_EXPORTS = build_saved_model_values_sql(f"({LOADED_RECORDS})")
