"""Two-sided p-values, computed with the Commons Math library bundled with Spark.

Use these on aggregated results rather than raw data: each value costs one JVM reflection call.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, lit, reflect, when

# Above this, the t and normal tails agree to eight decimals and the beta formula loses precision.
NORMAL_APPROX_DOF_THRESHOLD = 1e8


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    qualified_name = lit(f"org.apache.commons.math3.special.{class_name}")
    return reflect(qualified_name, lit(method), *args).cast("double")


def _is_number(value: Column) -> Column:
    return value.isNotNull() & ~isnan(value)


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a z-score, or null if `z` is null or NaN."""
    return when(
        _is_number(z), _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))
    )


def student_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t-statistic. Degrees of freedom may be fractional."""
    p_value = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, lit(0.5)
    )
    return when(dof > NORMAL_APPROX_DOF_THRESHOLD, normal_p_value(t)).when(
        _is_number(t) & (dof > 0), p_value
    )
