"""Exact summary statistics, missing value counts and histograms for numeric columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworth.functions.literals import literal_table
from tillworth.operators.ranking import with_preceding_weight

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Bin widths are rounded to 1, 2, 5 or 10 times a power of ten. These are the upper limits for rounding to 1, 2 and 5.
WIDTH_STEPS = ((Fraction("1.4"), 1), (Fraction("2.8"), 2), (Fraction(7), 5))
# Values within this fraction of a bin width from an edge are treated as on the edge.
EDGE_TOLERANCE = 1e-7


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the missing (null or NaN) and non-missing values of each column in a single pass."""
    count_exprs = [
        f"count_if(`{name}` IS NULL{f' OR isnan(`{name}`)' if dtype in ('float', 'double') else ''}) AS `{name}`"
        for name, dtype in df.dtypes
    ]
    missing_counts = df.selectExpr("count(*) AS _rows", *count_exprs).unpivot(
        "_rows", None, "column_name", "n_missing"
    )
    return missing_counts.selectExpr(
        "column_name", "n_missing", "_rows - n_missing AS n_present"
    )


def rank_distinct_values(df: DataFrame) -> DataFrame:
    """Return one row per column (``measure``) and distinct ``value``. All input columns must share a type.

    ``n_rows`` is the value's frequency, ``weight_before`` the count of smaller non-null values, and ``group_weight``
    the measure's total non-null count. Values are aggregated before the sort, so frequent values cannot cause skew.
    """
    value_counts = (
        df.unpivot([], df.columns, "measure", "value")
        .groupBy("measure", "value")
        .agg(F.expr("count(*) AS n_rows"), F.expr("count(value) AS n_present"))
    )
    return with_preceding_weight(value_counts, "measure", "value", "n_present")


def numeric_summary(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the non-missing and missing counts, min, max, mean and exact quartiles of each measure.

    Quantile ``p`` of ``n`` sorted values lies at position ``1 + (n - 1) * p``, interpolated linearly.
    This avoids Spark's exact ``percentile``, which would collect every distinct value in a single task.
    """
    ranked_df = rank_distinct_values(
        df.selectExpr(*(f"nanvl(double({name}), NULL) AS {name}" for name in measures))
    )
    quartiles = {
        name: _quantile(probability).alias(name)
        for name, probability in QUARTILES.items()
    }
    summary_df = ranked_df.groupBy("measure").agg(
        F.expr("sum(n_present) AS n_present"),
        F.expr("sum(n_rows - n_present) AS n_missing"),
        F.expr("min(value) AS min_value"),
        quartiles["q1"],
        quartiles["median"],
        F.expr("try_divide(sum(value * n_present), sum(n_present)) AS mean"),
        quartiles["q3"],
        F.expr("max(value) AS max_value"),
    )
    all_measures = literal_table(df.sparkSession, zip(measures), "measure string")
    return all_measures.join(summary_df, "measure", "left").fillna(
        0, ["n_present", "n_missing"]
    )


def _quantile(probability: float) -> Column:
    position = f"(group_weight - 1) * {probability}D"
    lower = f"max(IF(weight_before <= floor({position}), value, NULL))"
    upper = f"max(IF(weight_before <= ceil({position}), value, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


@dataclass(frozen=True)
class Bins:
    """Equal-width bins with edges from ``first * width`` to ``last * width``."""

    width: Fraction
    first: int
    last: int

    @classmethod
    def covering(cls, min_value: float, max_value: float, target_bins: int) -> "Bins":
        """Build about ``target_bins`` bins with round-number edges that tightly cover a range of positive length."""
        low = Fraction(repr(min_value))
        high = Fraction(repr(max_value))
        raw_width = (high - low) / target_bins
        magnitude = Fraction(10) ** (
            len(str(raw_width.numerator)) - len(str(raw_width.denominator))
        )
        if magnitude > raw_width:
            magnitude /= 10
        width = magnitude * next(
            (step for limit, step in WIDTH_STEPS if raw_width <= limit * magnitude), 10
        )
        first = math.floor(low / width + Fraction(EDGE_TOLERANCE))
        return cls(
            width,
            first,
            max(math.ceil(high / width - Fraction(EDGE_TOLERANCE)), first + 1),
        )

    def edges(self) -> list[tuple[float, float]]:
        """Return the lower and upper edge of each bin."""
        return [
            (float(i * self.width), float((i + 1) * self.width))
            for i in range(self.first, self.last)
        ]

    def number(self, value_sql: str) -> str:
        """Build SQL for a non-null value's bin number. Bins are right-closed; the first also includes its lower edge."""
        position = f"({value_sql} - {float(self.first * self.width)!r}D) / {float(self.width)!r}D"
        return f"int(least(greatest(ceil({position} - {EDGE_TOLERANCE}D), 1), {self.last - self.first}))"


def compute_histograms(df: DataFrame, measures: dict[str, int | None]) -> DataFrame:
    """Compute a histogram of each measure's finite values, in two passes in total. Empty bins are included.

    ``measures`` maps each column to a target bin count, or to None for Sturges' rule. The count is only a
    hint: round-number edges take priority. A constant measure gets a single zero-width bin.
    """
    finite_df = df.selectExpr(
        *(
            f"IF(abs(double({name})) < double('inf'), double({name}), NULL) AS {name}"
            for name in measures
        )
    )
    stats = finite_df.selectExpr(
        *(f"struct(count({m}), min({m}), max({m})) AS {m}" for m in measures)
    ).first()
    edges, bin_exprs = {}, {}
    for name, target_bins in measures.items():
        count, min_value, max_value = stats[name]
        if min_value == max_value:
            edges[name], bin_exprs[name] = (
                [(min_value, max_value)] if count else []
            ), "1"
        else:
            bins = Bins.covering(
                min_value, max_value, target_bins or (count - 1).bit_length() + 1
            )
            edges[name], bin_exprs[name] = bins.edges(), bins.number(name)
    bin_counts = (
        finite_df.selectExpr(
            *(
                f"IF({name} IS NULL, NULL, {expr}) AS {name}"
                for name, expr in bin_exprs.items()
            )
        )
        .unpivot([], list(measures), "measure", "bin")
        .groupBy("measure", "bin")
        .agg(F.expr("count(*) AS n_values"))
    )
    all_bins = literal_table(
        df.sparkSession,
        [
            (name, bin_number, *bounds)
            for name in measures
            for bin_number, bounds in enumerate(edges[name], 1)
        ],
        "measure string, bin int, lo double, hi double",
    )
    return all_bins.join(bin_counts, ["measure", "bin"], "left").fillna(0, "n_values")
