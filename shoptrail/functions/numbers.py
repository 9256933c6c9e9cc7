"""Money and ratio expressions.

Amounts are summed as decimals, so totals do not depend on partitioning. Ratios use decimal
arithmetic, so half-up rounding is exact. Division by zero returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, try_divide, when

MONEY_TOTAL_TYPE = "decimal(22,2)"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return when(F.abs(value) < float("inf"), value)


def sum_money(amount: Column | str) -> Column:
    """Sum an amount column, returning null if it has no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_money_or_zero(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 if it has no non-null values."""
    return coalesce(sum_money(amount), lit(0).cast(MONEY_TOTAL_TYPE))


def mean(value: Column | str) -> Column:
    """Compute the mean as a double. Spark's ``avg`` on decimals adds only four digits of scale."""
    return try_divide(F.sum(value).cast("double"), F.count(value))


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide a count or amount by a count, returning a decimal rounded half up."""
    return F.round(
        try_divide(numerator.cast("decimal(24,2)"), denominator.cast("decimal(19,0)")),
        places,
    )


def money_per(amount: Column, count: Column) -> Column:
    """Divide an amount by a count, rounding half up to cents."""
    return rounded_ratio(amount, count).cast(MONEY_TOTAL_TYPE)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimal places."""
    return rounded_ratio(part * 100, total).cast("double")


def mean_of_ratios(amount: Column, count: Column) -> Column:
    """Average the per-row ratio ``amount / count``, rounding half up to cents.

    Repeating decimals are limited to 14 places. Rounding their mean to 12 places first removes
    that error, which could otherwise cause a mean of exactly half a cent to round down.
    """
    ratio = try_divide(amount.cast(MONEY_TOTAL_TYPE), count.cast("decimal(19,0)")).cast(
        "decimal(34,14)"
    )
    return F.round(F.round(avg(ratio), 12), 2).cast(MONEY_TOTAL_TYPE)
