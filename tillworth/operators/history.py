"""Build each customer's purchase history from sales lines.

Lines are aggregated to periods before any per-customer processing. That aggregation combines map-side and
leaves at most 64 rows per customer per year, even for an account with a third of all lines, so downstream
customer windows cannot skew. As the log grows, they get more tasks rather than larger ones.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillworth.functions.calendar import (
    date_from_key,
    is_valid_date_key,
    month_start,
    week_of_year,
)
from tillworth.functions.literals import array_literal
from tillworth.functions.money import total
from tillworth.functions.shuffles import repartition_by_key
from tillworth.operators.joins import join_large
from tillworth.operators.ranking import with_quantile_bucket
from tillworth.settings import Grain
from tillworth.sources.scratch import materialize

PERIOD_KEY = ("cust_key", "ymo", "week")


class ShortLogError(ValueError):
    """Raised when the log has too few months to train or evaluate a model."""


def with_calendar(log: DataFrame) -> DataFrame:
    """Add ``sale_date``, ``year``, ``month``, ``week`` and ``ymo``; all null if ``dt_key`` is not a valid date."""
    return log.withColumn("sale_date", date_from_key()).withColumns(
        {
            "year": F.year("sale_date"),
            "month": F.month("sale_date"),
            "week": week_of_year("sale_date"),
            "ymo": month_start("sale_date"),
        }
    )


def filter_dated_lines(log: DataFrame) -> DataFrame:
    """Keep lines with a customer and a valid date, and add the calendar columns."""
    return with_calendar(log.filter(F.isnotnull("cust_key") & is_valid_date_key()))


def line_totals(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate lines by key: ``gross`` sums the non-null amounts and ``num_sku`` counts the lines."""
    return lines.groupBy(*keys).agg(
        total().alias("gross"), F.expr("count(*) AS num_sku")
    )


def customer_window(order: Sequence[str] = Grain.MONTH_WEEK.columns) -> WindowSpec:
    """Return a window over each customer's aggregated rows in chronological order."""
    return Window.partitionBy("cust_key").orderBy(*order)


def _count_rows_per_month(df: DataFrame) -> dict[date | None, int]:
    return dict(df.groupBy("ymo").count().collect())


@dataclass(frozen=True)
class MonthIndex:
    """Maps each month with sales to a 1-based month number, ``j``. Months without sales are not numbered.

    Eight-digit date keys allow at most 108,000 months, regardless of log size. The index can therefore be
    embedded in the query plan as a literal, so numbering a table needs neither a join nor a global window.
    """

    months: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "MonthIndex":
        """Build the index from the DataFrame's non-null ``ymo`` values."""
        return cls.of_months(row.ymo for row in df.select("ymo").distinct().collect())

    @classmethod
    def of_months(cls, months: Iterable[date | None]) -> "MonthIndex":
        """Build the index from distinct months, ignoring nulls."""
        return cls(tuple(sorted(filter(None, months))))

    @property
    def today(self) -> int:
        """The number of the latest month."""
        return len(self.months)

    @property
    def last_key(self) -> int:
        """The inclusive upper bound on date keys in the indexed months, usable as a pushdown filter."""
        return (
            self.months[-1].year * 10000 + self.months[-1].month * 100 + 31
            if self.months
            else 0
        )

    def until(self, cutoff: int) -> "MonthIndex":
        """Return the index truncated to month numbers up to and including ``cutoff``."""
        return MonthIndex(self.months[: max(cutoff, 0)])

    def number(self, month_col: str = "ymo") -> Column:
        """Map a month column to its month number ``j``, or null for months outside the index."""
        numbers = {
            month.year * 12 + month.month: j for j, month in enumerate(self.months, 1)
        }
        first = min(numbers, default=0)
        last = max(numbers, default=0)
        lookup = array_literal(map(numbers.get, range(first, last + 1)), "int")
        return F.get(
            lookup, F.expr(f"year({month_col}) * 12 + month({month_col}) - {first}")
        )

    def month(self, number_col: str = "j") -> Column:
        """Map a month number column to the first day of that month."""
        return F.get(
            array_literal(map(date.isoformat, self.months), "date"),
            F.expr(f"{number_col} - 1"),
        )


def sequence_periods(periods: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add per-customer sequence columns to periods that have a month number.

    ``purchase_seq`` numbers the periods from 1, ``customer_entry`` is the first period's ``j``, ``lifetime_seq``
    numbers the months from entry, and ``timelag`` is the months since the previous period (0 for the first).
    """
    window = customer_window(order)
    sequenced = periods.withColumns(
        {
            "purchase_seq": F.row_number().over(window).cast("bigint"),
            "customer_entry": F.nth_value("j", 1).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_previous": F.lag("j").over(window),
        }
    )
    return sequenced.selectExpr(
        "* EXCEPT (_previous)",
        "j - customer_entry + 1 AS lifetime_seq",
        "coalesce(j - _previous, 0) AS timelag",
    )


class Purchases:
    """A log's dated customer lines and their month index. The entry point for every customer analysis."""

    def __init__(self, log: DataFrame):
        self.log = log
        self.lines = filter_dated_lines(log)

    @cached_property
    def month_sizes(self) -> dict[date, int]:
        """An upper bound on the period count of each month, computed lazily by a two-column scan."""
        return _count_rows_per_month(self.lines)

    @cached_property
    def months(self) -> MonthIndex:
        """The month index."""
        return MonthIndex.of_months(self.month_sizes)

    @property
    def today(self) -> int:
        """The number of the log's latest month."""
        return self.months.today

    def until(self, cutoff: int) -> "Purchases":
        """Return the purchases as of the end of month number ``cutoff``."""
        months = self.months.until(cutoff)
        snapshot = Purchases(self.log.filter(f"dt_key <= {months.last_key}"))
        snapshot.month_sizes = {
            month: self.month_sizes[month] for month in months.months
        }
        return snapshot

    def lines_after(self, cutoff: int) -> DataFrame:
        """Return the lines after month number ``cutoff``, the complement of ``until``."""
        return self.lines.filter(f"dt_key > {self.months.until(cutoff).last_key}")

    def periods(self, grain: Grain = Grain.MONTH_WEEK) -> DataFrame:
        """Aggregate lines to one row per customer and period. A week spanning two months is two periods."""
        return line_totals(self.lines, ["cust_key", *grain.columns])

    def numbered_periods(self, grain: Grain = Grain.MONTH_WEEK) -> DataFrame:
        """Return the periods with their month number ``j``."""
        return self.periods(grain).withColumn("j", self.months.number())

    def history(self, grain: Grain = Grain.MONTH_WEEK) -> DataFrame:
        """Return the numbered periods with the columns added by ``sequence_periods``."""
        by_customer = repartition_by_key(
            self.numbered_periods(grain), sum(self.month_sizes.values()), "cust_key"
        )
        return sequence_periods(by_customer, grain.columns)


class AggregatedPurchases(Purchases):
    """Purchases for jobs that reuse the periods. Period ``totals`` are materialised in a single scan of the log.

    Lines without a customer or a valid date are kept in ``totals`` under null keys.
    """

    def __init__(self, log: DataFrame):
        super().__init__(log)
        self.totals = materialize(line_totals(with_calendar(log), PERIOD_KEY))
        self.month_sizes = _count_rows_per_month(self.periods())

    def periods(self, grain: Grain = Grain.MONTH_WEEK) -> DataFrame:
        weekly = self.totals.filter("cust_key IS NOT NULL AND ymo IS NOT NULL")
        if grain is Grain.MONTH_WEEK:
            return weekly
        return weekly.groupBy("cust_key", "ymo").agg(
            total().alias("gross"), F.expr("sum(num_sku) AS num_sku")
        )


def build_raw_history(log: DataFrame) -> DataFrame:
    """Build the weekly history without cleaning, for reconciliation with reports based on uncleaned data.

    Lines without a customer are grouped under one null customer, and undated lines under one null month that
    sorts last. Any null amount makes its period's total null.
    """
    lines = with_calendar(log)
    month_sizes = _count_rows_per_month(lines)
    months = MonthIndex.of_months(month_sizes)
    periods = lines.groupBy(*PERIOD_KEY).agg(
        F.when(F.expr("count(gross) = count(*)"), total()).alias("gross"),
        F.expr("count(*) AS num_sku"),
    )
    numbered = periods.withColumn(
        "j", F.coalesce(months.number(), F.lit(months.today + 1))
    )
    return sequence_periods(
        repartition_by_key(numbered, sum(month_sizes.values()), "cust_key"),
        ["j", "week"],
    )


def build_line_history(purchases: Purchases) -> DataFrame:
    """Build a line-level history with the ``sequence_periods`` columns and the customer's last ``j`` as ``last_j``.

    A customer's lines are ordered by month, then ``line_id``. Even one month of one account can be too large for
    a task, so lines are numbered within buckets keyed by customer, month and ``line_id`` range. Only bucket-level
    aggregates go through the customer window, which computes each bucket's row offset.
    """
    bucket_order = ["ymo", "_slice"]
    bucket_key = ["cust_key", *bucket_order]
    lines = filter_dated_lines(
        with_quantile_bucket(purchases.log, "line_id", "_slice")
    ).select("line_id", *bucket_key, "gross")
    preceding_window = customer_window(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = customer_window(bucket_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = (
        lines.groupBy(*bucket_key)
        .agg(F.expr("count(*) AS _size"), F.expr("min(line_id) AS _first_line"))
        .withColumn("j", purchases.months.number())
        .withColumns(
            {
                "_before": F.sum("_size").over(preceding_window),
                "last_j": F.max("j").over(full_window),
            }
        )
        .transform(sequence_periods, bucket_order)
    )
    ranked = lines.withColumn(
        "_place",
        F.row_number().over(Window.partitionBy(*bucket_key).orderBy("line_id")),
    )
    return join_large(ranked, buckets, bucket_key).selectExpr(
        "line_id",
        "cust_key",
        "ymo",
        "gross",
        "j",
        "coalesce(_before, 0) + _place AS purchase_seq",
        "customer_entry",
        "lifetime_seq",
        "IF(line_id = _first_line, timelag, 0) AS timelag",
        "last_j",
    )


def get_latest_periods(periods: DataFrame) -> DataFrame:
    """Return each customer's latest weekly period, with their period count as ``purchase_seq``."""
    sort_key = "unix_date(ymo) * 64 + week"
    return periods.groupBy("cust_key").agg(
        *(
            F.expr(f"max_by({name}, {sort_key}) AS {name}")
            for name in periods.columns
            if name != "cust_key"
        ),
        F.expr("count(*) AS purchase_seq"),
    )


def get_first_lines(purchases: Purchases, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of each customer's earliest line, breaking date ties by lowest ``line_id``."""
    first_line = F.min(F.struct("dt_key", "line_id", *columns)).alias("first")
    return (
        purchases.lines.groupBy("cust_key")
        .agg(first_line)
        .select("cust_key", *(f"first.{c}" for c in columns))
    )


def summarise_months(monthly: DataFrame) -> DataFrame:
    """Summarise each month with sales: its ``j``, the number of empty months directly before it, and its totals."""
    months = monthly.groupBy("ymo").agg(
        F.expr("count(*) AS customers"),
        F.expr("sum(num_sku) AS n_lines"),
        total().alias("gross"),
    )
    # Unpartitioned windows are safe here because there is only one row per month.
    return months.selectExpr(
        "ymo",
        "row_number() OVER (ORDER BY ymo) AS j",
        "coalesce(int(months_between(ymo, lag(ymo) OVER (ORDER BY ymo))) - 1, 0) AS skipped_months",
        "* EXCEPT (ymo)",
    )
