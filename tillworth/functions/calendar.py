"""Dates, weeks and months derived from integer ``yyyyMMdd`` date keys. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _date_key_parts(key: str) -> tuple[str, str, str]:
    return f"(`{key}` div 10000)", f"(`{key}` div 100 % 100)", f"(`{key}` % 100)"


def is_valid_date_key(key: str = "dt_key") -> Column:
    """Return whether the key is a valid eight-digit Gregorian date, or null for a null key.

    Uses integer arithmetic instead of string parsing: it is several times cheaper per row, never raises
    on an invalid key, and its range predicate is pushed down to the Parquet scan.
    """
    year, month, day = _date_key_parts(key)
    is_leap_year = f"{year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0)"
    return F.expr(
        f"""`{key}` >= 10000101 AND `{key}` <= 99991231 AND {month} >= 1 AND {month} <= 12 AND {day} >= 1
            AND {day} <= CASE WHEN {month} = 2 THEN IF({is_leap_year}, 29, 28)
                              WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"""
    )


def date_from_key(key: str = "dt_key") -> Column:
    """Convert a date key to a date, or to null if the key is invalid."""
    return F.when(
        is_valid_date_key(key), F.make_date(*map(F.expr, _date_key_parts(key)))
    )


def month_start(date_col: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def week_of_year(date_col: str) -> Column:
    """Return the week number (1 to 53), counting seven-day blocks from 1 January. This is not the ISO week."""
    return F.expr(f"int((dayofyear(`{date_col}`) + 6) div 7)")


def running_week(month_col: str = "ymo", week_col: str = "week") -> Column:
    """Return a week index counted from 1970. Unlike the week of the year, it does not reset at year boundaries."""
    return F.expr(
        f"int(floor(unix_date(trunc(`{month_col}`, 'year')) / 7) + `{week_col}` - 1)"
    )
