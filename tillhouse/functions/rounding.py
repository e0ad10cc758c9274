"""Two half-to-even rounding methods. Reports that round half away from zero use `F.round`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_number, rint, translate


def round_scaled(value: Column, decimals: int = 0) -> Column:
    """Round like NumPy: scale, round half to even and scale back, all in double precision.

    `F.bround` uses the double's decimal representation instead, shifting some prices by a paisa.
    """
    scale = 10**decimals
    # Adding zero normalizes -0.0 to 0.0.
    return rint(value * scale) / scale + 0.0


def format_fixed(value: Column, decimals: int) -> Column:
    """Format a double's exact binary value to `decimals` places, e.g. 1.15 gives '1.1'."""
    return translate(format_number(value, decimals), ",", "")


def round_exact(value: Column, decimals: int) -> Column:
    """Round the same way as `format_fixed`, for values that must match their formatted labels."""
    return format_fixed(value, decimals).cast("double")
