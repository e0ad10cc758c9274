"""Strict accessors for JSON values stored as variants. Type mismatches yield null, not a cast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_arrays,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    substr,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from tillhouse.functions.binding import bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CONTENT = r'((?:[^"\\]++|\\.)*+"?)'
# Parsing as text strips a string's quotes, so this prefix distinguishes strings from other types.
_TAG = "~"


def _parse_container(tagged_json: Column, opener: str, schema: str) -> Column:
    return when(
        tagged_json.startswith(opener),
        from_json(tagged_json, schema, _STRICT_JSON_OPTIONS),
    )


def _to_variant(tagged_json: Column) -> Column:
    untagged_json = regexp_replace(tagged_json, f'"{_TAG}{_STRING_CONTENT}', '"$1')
    string_value = substr(tagged_json, lit(2)).cast("variant")
    return when(tagged_json.startswith(_TAG), string_value).otherwise(
        try_parse_json(untagged_json)
    )


def _to_variant_with_deduplicated_keys(tagged_json: Column) -> Column:
    def build_object(entries: Column) -> Column:
        deduped = F.filter(
            entries, lambda entry, i: array_position(entries.key, entry.key) == i + 1
        )
        values = transform(deduped, lambda entry: _to_variant(entry.value))
        keys = transform(deduped, lambda entry: substr(entry.key, lit(2)))
        return to_variant_object(map_from_arrays(keys, values))

    return bind(
        reverse(map_entries(_parse_container(tagged_json, "{", "map<string, string>"))),
        build_object,
    )


def _parse_recursively(tagged_json: Column, data_type: DataType) -> Column:
    """Split an array or object into raw JSON members and parse each one independently."""
    if isinstance(data_type, ArrayType):
        elements = _parse_container(tagged_json, "[", "array<string>")
        return transform(
            elements, lambda x: _parse_recursively(x, data_type.elementType)
        )
    if isinstance(data_type, StructType):

        def build_struct(members: Column) -> Column:
            fields = (
                _parse_recursively(members[_TAG + f.name], f.dataType).alias(f.name)
                for f in data_type
            )
            return when(members.isNotNull(), struct(*fields))

        raw_schema = ", ".join(f"`{_TAG}{name}` string" for name in data_type.names)
        return bind(_parse_container(tagged_json, "{", raw_schema), build_struct)
    if isinstance(data_type, VariantType):
        return coalesce(
            _to_variant(tagged_json), _to_variant_with_deduplicated_keys(tagged_json)
        )
    return _to_variant(tagged_json).try_cast(data_type)


def parse_json_document(text: Column, schema: str) -> Column:
    """Parse a JSON document with a DDL `schema`, returning null unless the entire text is valid.

    Fields that do not match their type are null. For duplicate keys, the last value is kept.

    Spark's parsers ignore content after the first value. To detect it, the text is wrapped in an
    array and followed by its own hash, a sentinel the input cannot forge. The variant parser is
    fast but rejects duplicate keys, so rejected documents fall back to `from_json`, which is
    applied one nesting level at a time.
    """
    sentinel = xxhash64(text).cast("string")
    envelope = concat(lit("["), text, lit(","), sentinel, lit("]"))
    fast_path = bind(
        try_parse_json(envelope),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == sentinel,
            struct(try_variant_get(pair, "$[0]", schema).alias("value")),
        ),
    )
    tagged_json = regexp_replace(envelope, f'"{_STRING_CONTENT}', f'"{_TAG}$1')
    fallback = bind(
        from_json(tagged_json, "array<string>", _STRICT_JSON_OPTIONS),
        lambda pair: when(
            get(pair, 1) == sentinel,
            struct(
                _parse_recursively(pair[0], DataType.fromDDL(schema)).alias("value")
            ),
        ),
    )
    return coalesce(fast_path, fallback)["value"]


def json_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in a bigint, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("long"))


def json_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.cast("double"))
