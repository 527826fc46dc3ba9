"""Numerical helpers for computing scores and likelihoods."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability. Extreme values saturate at 0 or 1 instead of raising an error."""
    return 1 / (1 + F.exp(-log_odds))


def flag_above(column: str, threshold: float) -> Column:
    """Return 1 if the column is strictly above the threshold and 0 otherwise, preserving nulls."""
    return (F.col(column) > threshold).cast("int")


def rescale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Min-max scale a value to ``[0, 1]``. If the bounds are equal, non-null values map to 0.5."""
    return F.when(
        max_value > min_value, (value - min_value) / (max_value - min_value)
    ).when(value.isNotNull(), 0.5)


def log_gamma(value: str) -> Column:
    """Compute the log-gamma function of a positive SQL expression, accurate to about 1e-11.

    Evaluates Stirling's series at ``z = value + 8``, where it converges quickly, then undoes the shift with
    the recurrence ``gamma(x + 1) = x * gamma(x)``.
    """
    *factors, z = (f"(double({value}) + {offset})" for offset in range(9))
    z_squared = f"({z} * {z})"
    series = f"(1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / {z_squared}) / {z_squared}) / {z_squared}) / {z}"
    return F.expr(
        f"({z} - 0.5) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} - ln({' * '.join(factors)})"
    )
