"""Order cleaning: standardize spellings, fill missing geography and flag duplicate orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    reflect,
    struct,
    trim,
    when,
    xxhash64,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.schemas import ORDER, STRING, build_schema
from tillhouse.session import run_concurrently, create_literal_df, materialize

# Canonical values expected from the order system.
STATUSES = ("Delivered", "Shipped", "Processing", "Returned", "Cancelled")
PAYMENT_METHODS = ("UPI", "Credit Card", "Debit Card", "Net Banking", "COD", "Wallet")

STANDARDIZED_COLUMNS = ("city", "status", "payment_method")
GEOGRAPHY_COLUMNS = ("state", "zone", "tier")


def _normalize_text(text: Column) -> Column:
    """Trim, lowercase and normalize text to Unicode NFC."""
    # Spark has no built-in Unicode normalization function, but it ships the ICU library.
    nfc_method = (lit("com.ibm.icu.text.Normalizer"), lit("compose"))
    return lower(reflect(*nfc_method, trim(text), lit(False)))


def find_spelling_corrections(orders: DataFrame, geography: DataFrame) -> DataFrame:
    """Return each non-canonical `field` and `spelling` pair with its correction in `meant`.

    Blank strings map to null. Other values map to the smallest canonical value that matches after
    normalizing outer spaces, case and Unicode form. Canonical and unmatched values are omitted.
    """
    valid_values = [("status", value) for value in STATUSES]
    valid_values += [("payment_method", value) for value in PAYMENT_METHODS]
    canonical = create_literal_df(
        orders.sparkSession, valid_values, build_schema(field=STRING, spelling=STRING)
    ).union(geography.select(lit("city"), "city"))
    spelling = col("spelling")
    normalized = _normalize_text(col("spelling"))
    grouped = canonical.withColumn("folded", normalized).groupBy("field", "folded")
    return (
        orders.unpivot([], STANDARDIZED_COLUMNS, "field", "spelling")
        .dropna()
        .distinct()
        .join(canonical, ["field", "spelling"], "left_anti")
        .withColumn("folded", normalized)
        .join(grouped.agg(F.min(spelling).alias("meant")), ["field", "folded"], "left")
        .filter(col("meant").isNotNull() | (trim(spelling) == ""))
        .select(
            "field", spelling, when(trim(spelling) != "", col("meant")).alias("meant")
        )
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return the `order_id` of each duplicate order, with the original's id in `duplicate_of`.

    Duplicates are non-guest orders that match on every column except `order_id`. Only hashes are
    shuffled for the full dataset; the few rows with a repeated hash are then compared in full.
    """
    columns = [name for name in ORDER.names if name != "order_id"]
    hashed = orders.filter(col("customer_id").isNotNull()).select(
        "order_id", struct(*columns).alias("checkout"), xxhash64(*columns).alias("hash")
    )
    repeated_hashes = materialize(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = materialize(join_lookup(hashed, repeated_hashes, ["hash"], "inner"))
    originals = candidates.groupBy("checkout").agg(
        F.min("order_id").alias("duplicate_of")
    )
    return (
        join_lookup(candidates, originals, ["checkout"], "inner")
        .filter(col("order_id") != col("duplicate_of"))
        .select("order_id", "duplicate_of")
    )


def clean_orders(orders: DataFrame, geography: DataFrame) -> DataFrame:
    """Standardize spellings and fill null geography columns from the geography lookup.

    `repaired` marks the rows that changed. `duplicate_of` holds the original order id of a
    duplicate. Duplicates are detected on the raw values and are flagged, not dropped.
    """
    corrections, duplicates = run_concurrently(
        orders.sparkSession,
        lambda: materialize(find_spelling_corrections(orders, geography)),
        lambda: materialize(find_duplicate_orders(orders)),
    )
    repairable = struct(*STANDARDIZED_COLUMNS, *GEOGRAPHY_COLUMNS)
    df = orders.select(*ORDER.names, repairable.alias("as_booked"))
    for name in STANDARDIZED_COLUMNS:
        mapping = corrections.filter(col("field") == name).toDF("field", name, "meant")
        corrected = when(col("field").isNull(), col(name)).otherwise(col("meant"))
        df = (
            join_lookup(df, mapping, [name])
            .withColumn(name, corrected)
            .drop("field", "meant")
        )
    city_lookup = geography.select("city", struct(*GEOGRAPHY_COLUMNS).alias("listed"))
    df = join_lookup(df, city_lookup, ["city"]).withColumns(
        {name: coalesce(name, f"listed.{name}") for name in GEOGRAPHY_COLUMNS}
    )
    return df.join(duplicates, "order_id", "left").select(
        *ORDER.names, (repairable != col("as_booked")).alias("repaired"), "duplicate_of"
    )
