"""Convert catalogue prices in dollars to order amounts in rupees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

from tillhouse.functions.rounding import round_scaled

# The shop's exchange rate, and its minimum and maximum order amounts.
RUPEES_PER_DOLLAR = 83.5
AMOUNT_BOUNDS = (99, 49_999)


def to_rupees(dollars: Column, rate: float = RUPEES_PER_DOLLAR) -> Column:
    """Convert a dollar price to rupees, rounded to two decimal places."""
    return round_scaled(dollars * rate, 2)


def order_amount(
    unit_price: Column,
    quantity: Column,
    discount: Column,
    bounds: tuple[int, int] = AMOUNT_BOUNDS,
) -> Column:
    """Return the amount in whole rupees after a fractional `discount`, clamped to `bounds`.

    A null price gives null. Clamping precedes the cast, so an extreme quantity or discount cannot
    cause an overflow.
    """
    min_amount, max_amount = bounds
    amount = rint(unit_price * quantity * (1 - discount))
    return (
        when(amount < min_amount, min_amount)
        .when(amount > max_amount, max_amount)
        .otherwise(amount)
    ).cast("long")
