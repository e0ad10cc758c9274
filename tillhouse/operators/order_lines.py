"""Strict parsing of staged order files ingested as one CSV record per row."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_csv, greatest, when
from pyspark.sql.types import DataType

from tillhouse.schemas import DATE, DOUBLE, INT, LONG, ORDER, STRING
from tillhouse.sizing import repartition_for_parallelism
from tillhouse.sources.formats import CSV_DIALECT

# Matches a quoted or unquoted field. Possessive quantifiers prevent backtracking on long fields.
_ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,\r\n]*+)'

# Casting alone would also accept padded numbers, 'NaN', '1d' and dates such as '2024-4'.
_TYPE_PATTERNS = {
    INT: r"[+-]?\d++",
    LONG: r"[+-]?\d++",
    DOUBLE: r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    DATE: r"\d{4}-\d{2}-\d{2}",
}


def _field_pattern(kind: DataType) -> str:
    if kind == STRING:
        return _ANY_FIELD_PATTERN
    return f'(?:{_TYPE_PATTERNS[kind]}|"(?:{_TYPE_PATTERNS[kind]})?"|)'


def _matches_record_pattern(data_types: Iterable[DataType]) -> Column:
    return col("line").rlike(r"\A" + ",".join(map(_field_pattern, data_types)) + r"\z")


def _cast(raw_value: Column, kind: DataType) -> Column:
    value = raw_value.try_cast(kind)
    return when(F.abs(value) < math.inf, value) if kind == DOUBLE else value


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed order columns, with a `reason` for invalid lines.

    The reason is 'malformed' if the line is not a single record of twenty fields, and 'bad_value'
    if a number or date is invalid. Empty fields become null; whitespace is not trimmed.
    """
    string_schema = ", ".join(f"`{name}` string" for name in ORDER.names)
    is_valid_format = _matches_record_pattern(field.dataType for field in ORDER)
    fields = when(is_valid_format, from_csv("line", string_schema, CSV_DIALECT))
    records = repartition_for_parallelism(lines.filter(col("line_no") != 1), "line_id")
    # Exploding a one-element array stops the optimizer from inlining the parser into later filters.
    parsed = records.withColumn("_text", explode(array(fields)))

    raw_fields = col("_text")
    typed = parsed.withColumns(
        {f.name: _cast(raw_fields[f.name], f.dataType) for f in ORDER}
    )
    cast_failures = [
        raw_fields[name].isNotNull() & col(name).isNull() for name in ORDER.names
    ]
    reason = (
        when(raw_fields.isNotNull(), when(greatest(*cast_failures), "bad_value"))
        .when(_matches_record_pattern([STRING] * len(ORDER)), "bad_value")
        .otherwise("malformed")
    )
    return typed.withColumn("reason", reason).drop("_text")
