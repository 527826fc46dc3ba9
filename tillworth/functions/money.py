"""Totals, means and present values of monetary amounts.

Amounts are summed as exact decimals and cast to double only afterwards, so totals do not depend on the
order in which partitions are aggregated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworth.settings import Rules

TOTAL_TYPE = "decimal(28,2)"


def total(amount: str = "gross") -> Column:
    """Sum the SQL expression ``amount``, returning null if there are no non-null values."""
    return F.expr(f"CAST(sum({amount}) AS {TOTAL_TYPE})")


def total_or_zero(amount: str = "gross") -> Column:
    """Sum the SQL expression ``amount``, returning 0 if there are no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})")


def mean_amount(amount: str = "gross") -> Column:
    """Return the mean of the non-null amounts. Spark's ``avg`` of a decimal would keep only six decimal places."""
    return F.expr(f"try_divide(double(sum({amount})), count({amount}))")


def discounted_value(
    amount: Column,
    periods: Column,
    churn_rate: Column,
    discount_rate: Column,
    rules: Rules,
) -> Column:
    """Return the sum of ``amount / ((1 + discount_rate) * (1 + churn_rate)) ** t`` over ``t = 1..periods``.

    Churn acts as a second discount rate. The geometric series is evaluated in closed form, so the cost is
    independent of the horizon, and uses ``log1p`` and ``expm1`` for numerical stability at rates near zero.

    With no remaining periods, the corrected rules return 0, while the original rules sum ``t = 0`` and ``t = 1``.
    Null inputs produce null.
    """
    decay = F.log1p(discount_rate) + F.log1p(churn_rate)
    annuity_factor = F.when(decay == 0, periods).otherwise(
        -F.expm1(-decay * periods) / F.expm1(decay)
    )
    if rules is Rules.ORIGINAL:
        annuity_factor = F.when(periods == 0, 1 + F.exp(-decay)).otherwise(
            annuity_factor
        )
    # Adding zero normalizes -0.0 to 0.0.
    return amount * annuity_factor + 0.0
