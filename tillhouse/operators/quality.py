"""Data quality checks for the star schema's primary key, not-null and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    lit,
    when,
)

from tillhouse.functions import measures
from tillhouse.functions.labels import CRORE
from tillhouse.operators.joins import join_lookup
from tillhouse.schemas import WarehouseTable
from tillhouse.session import materialize, unsorted_writes


def is_missing_required(table: WarehouseTable) -> Column:
    """Return a predicate that is true when the table's key or any required column is null."""
    return reduce(or_, (col(name).isNull() for name in (table.key, *table.required)))


def _split_by_reject_reason(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid (null `reason`) and rejected. Reading one never scans the other."""
    with unsorted_writes(df.sparkSession):
        materialized = materialize(
            df.withColumn("_sound", col("reason").isNull()), "_sound"
        )
    is_valid = col("_sound")
    return materialized.filter(is_valid).drop("_sound"), materialized.filter(
        ~is_valid
    ).drop("_sound")


def validate_rows(
    df: DataFrame, table: WarehouseTable, sequence_col: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate rows against `table`, returning the valid rows and the rejects with a `reason`.

    A reason already set by a reader takes precedence, followed by 'missing_required'. The rest are
    deduplicated by key: the row with the highest `sequence_col`, which must be unique, is kept and
    the others are rejected as 'superseded'. Without a sequence column there is no way to choose,
    so all rows that share a key are rejected as 'duplicate_key'.
    """
    reason = col("reason")
    existing = reason if "reason" in df.columns else lit(None).cast("string")
    missing = when(is_missing_required(table), "missing_required")
    valid, invalid = _split_by_reject_reason(
        df.withColumn("reason", coalesce(existing, missing))
    )

    # Shuffle only the keys. Duplicates are rare, so the wide rows usually avoid a shuffle.
    duplicate_keys = materialize(
        valid.groupBy(table.key)
        .agg(
            F.count("*").alias("_copies"), F.max(sequence_col or lit(0)).alias("_last")
        )
        .filter(col("_copies") > 1)
    )
    if duplicate_keys.isEmpty():
        return valid.drop("reason"), invalid
    if sequence_col:
        duplicate_reason = when(col(sequence_col) < col("_last"), "superseded")
    else:
        duplicate_reason = when(col("_copies").isNotNull(), "duplicate_key")
    flagged = (
        join_lookup(valid, duplicate_keys, [table.key])
        .withColumn("reason", duplicate_reason)
        .select(valid.columns)
    )
    rejected = invalid.unionByName(flagged.filter(reason.isNotNull()))
    return flagged.filter(reason.isNull()).drop("reason"), rejected


def duplicate_count(key: str) -> Column:
    """Count duplicate rows, excluding nulls and the first occurrence of each `key` value."""
    return F.count(key) - count_distinct(key)


def null_count(column: str) -> Column:
    """Count the rows where `column` is null."""
    return count_if(col(column).isNull())


def count_violations(
    df: DataFrame,
    table_name: str,
    blocking: Mapping[str, Column] | None = None,
    advisory: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Evaluate all rules in a single pass over `df` and return one row per rule.

    Each rule is an aggregate expression that counts violations. The `blocking` column is true for
    blocking rules with at least one violation.
    """
    blocking = blocking or {}
    rules = {**blocking, **(advisory or {})}
    counts = df.agg(*(count.alias(rule) for rule, count in rules.items()))
    return counts.unpivot([], list(rules), "rule_name", "violations").select(
        lit(table_name).alias("table_name"),
        "rule_name",
        "violations",
        (col("rule_name").isin(list(blocking)) & (col("violations") > 0)).alias(
            "blocking"
        ),
    )


def count_foreign_key_references(
    df: DataFrame, column: str, parent: DataFrame
) -> DataFrame:
    """Return the row `count` per foreign key value, with `known` set if it exists in `parent`.

    Aggregating first leaves one row per value, so a hot key cannot skew the join.
    """
    return (
        df.groupBy(column)
        .count()
        .join(parent.withColumn("known", lit(True)), column, "left")
    )


def orphan_count(column: str) -> Column:
    """Count rows with no matching parent, from the output of `count_foreign_key_references`."""
    return measures.sum_where(
        col(column).isNotNull() & col("known").isNull(), col("count")
    )


def check_constraints(
    feed: DataFrame, history: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Count the warehouse constraint violations that loading the inputs as is would cause.

    Primary key and not-null violations are blocking. Orphans are advisory, because products
    leave the catalogue and new customers arrive in the normal course of business.
    """
    prices = raw_products.select(col("id").alias("product_id"), "price")
    known_customers = history.select("customer_id").distinct()
    orphan_product_rule = {"orphan_product": orphan_count("product_id")}
    feed_rules = {
        "duplicate_key": duplicate_count("order_id"),
        "null_order_id": null_count("order_id"),
        "null_order_date": null_count("order_date"),
    }
    history_rules = {
        "duplicate_key": duplicate_count("order_id"),
        "null_order_date": null_count("order_date"),
        "null_amount": null_count("amount"),
    }
    product_rules = {
        "duplicate_key": duplicate_count("id"),
        "null_title": null_count("title"),
    }
    reports = [
        count_violations(feed, "order_feed", feed_rules),
        count_violations(
            count_foreign_key_references(feed, "product_id", prices),
            "order_feed",
            {"null_amount": measures.sum_where(col("price").isNull(), col("count"))},
            advisory=orphan_product_rule,
        ),
        count_violations(
            count_foreign_key_references(feed, "customer_id", known_customers),
            "order_feed",
            advisory={"orphan_customer": orphan_count("customer_id")},
        ),
        count_violations(history, "order_history", history_rules),
        count_violations(
            count_foreign_key_references(history, "product_id", prices),
            "order_history",
            advisory=orphan_product_rule,
        ),
        count_violations(raw_products, "product_snapshot", product_rules),
    ]
    return reduce(DataFrame.unionByName, reports)


def summarize_order_fact(orders: DataFrame) -> DataFrame:
    """Profile an order fact table in one row: row count, revenue, distinct counts, date range."""
    return orders.agg(
        measures.total_orders(),
        measures.total_revenue(),
        measures.unique_customers(),
        count_distinct("category").alias("categories"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    ).withColumns(
        {
            "revenue_crore": F.round(col("total_revenue") / CRORE, 2),
            "date_range": concat("first_date", lit(" → "), "last_date"),
            "is_empty": col("total_orders") == 0,
        }
    )
