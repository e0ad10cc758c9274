"""Display formatting for currency amounts and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_number, lit, nanvl, when

from tillhouse.functions.rounding import format_fixed

# Units of the Indian numbering system.
CRORE = 10_000_000
LAKH = 100_000
THOUSAND = 1_000


def short_rupees(amount: Column) -> Column:
    """Format rupees compactly: '₹50.06 Cr', '₹2.5L', '₹12.3K' or '₹999'. Null becomes '₹0'."""
    value = coalesce(nanvl(amount.cast("double"), lit(0.0)), lit(0.0))

    def format_in_unit(unit: int, decimals: int, suffix: str) -> Column:
        return concat(format_fixed(value / unit, decimals), lit(suffix))

    formatted = (
        when(value >= CRORE, format_in_unit(CRORE, 2, " Cr"))
        .when(value >= LAKH, format_in_unit(LAKH, 1, "L"))
        .when(value >= THOUSAND, format_in_unit(THOUSAND, 1, "K"))
        .otherwise(value.try_cast("long").cast("string"))
    )
    return concat(lit("₹"), formatted)


def whole_rupees(amount: Column) -> Column:
    """Format an amount as whole rupees with thousands separators, e.g. '₹12,346'."""
    return concat(lit("₹"), format_number(amount, 0))


def percent_label(value: Column) -> Column:
    """Format a percentage with one decimal place, e.g. '7.0%'."""
    return concat(format_fixed(value, 1), lit("%"))
