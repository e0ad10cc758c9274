"""Let-binding for intermediate values in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` reuses it."""
    return transform(array(value), lambda x: func(x))[0]
