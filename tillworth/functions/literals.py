"""Helpers for embedding small Python values in a query plan as literals."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array for lookups by index.

    The array is sent to the JVM as one JSON string, which the optimizer constant-folds into one object. Generated
    code references that object instead of inlining it, so rerunning a plan with other values needs no recompilation.
    """
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def range_start(starts: Sequence[int], value: Column) -> Column:
    """Binary-search the ascending ``starts`` for the largest element <= ``value``, defaulting to the first."""
    starts_array = array_literal(starts, "bigint")
    steps = array_literal(
        [1 << power for power in reversed(range((len(starts) - 1).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(starts_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.get(starts_array, F.aggregate(steps, F.lit(0), advance))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
