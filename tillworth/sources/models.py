"""Model persistence: a term-to-coefficient mapping stored in a small JSON file or a table's commit metadata."""

import json
import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillworth.sources import files
from tillworth.sources.stored import open_stored_table


def save_coefficients(
    spark: SparkSession, path: str, coefficients: Mapping[str, float | None], **metadata
) -> None:
    """Write the coefficients to a new JSON file at full precision, along with any fit metadata."""
    files.create_text(
        spark,
        str(path),
        json.dumps({"coefficients": dict(coefficients), **metadata}, indent=2),
    )


def load_coefficients(spark: SparkSession, path: str) -> dict[str, float | None]:
    """Load coefficients from a file written by ``save_coefficients`` or from a stored table's latest commit."""
    if table := open_stored_table(spark, path):
        coefficients = table.latest.notes.get("coefficients")
    elif files.is_file(spark, str(path)):
        coefficients = json.loads(files.read_text(spark, str(path))).get("coefficients")
    else:
        raise FileNotFoundError(f"There is no saved model at {path}.")
    if not isinstance(coefficients, dict) or not coefficients:
        raise ValueError(f"{path} holds no coefficients.")
    for term, value in coefficients.items():
        is_finite_number = isinstance(value, int | float) and math.isfinite(value)
        if not term.isidentifier() or not (is_finite_number or value is None):
            raise ValueError(
                f"{path}: {term!r}: {value!r} is not a column name with a finite coefficient."
            )
    return coefficients
