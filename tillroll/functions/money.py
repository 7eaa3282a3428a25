"""Expressions for line totals and revenue aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import MONEY_TYPE


def line_total(
    quantity: Column | None = None, unit_price: Column | None = None
) -> Column:
    """Multiply quantity by unit price, rounding half away from zero to two decimal places.

    The result is null if either input is null, and its type depends on the price type. Declared
    decimal prices are exact (3 * 0.075 rounds to 0.23), while inferred floating-point prices are
    not (0.22). Both arguments default to the columns of the same name.
    """
    quantity = F.col("quantity") if quantity is None else quantity
    unit_price = F.col("unit_price") if unit_price is None else unit_price
    return F.round(quantity * unit_price, 2)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def revenue(amount: Column | str | None = None) -> Column:
    """Sum ``amount`` (the line total by default) as a non-null ``MONEY_TYPE`` value."""
    return sum_or_zero(line_total() if amount is None else amount).cast(MONEY_TYPE)
