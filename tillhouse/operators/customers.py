"""Customer profiles, revenue ranking and active customer metrics."""

from __future__ import annotations

from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.functions import measures
from tillhouse.operators.joins import HotKeys
from tillhouse.operators.ranking import with_running_totals
from tillhouse.schemas import CUSTOMER_ATTRIBUTES
from tillhouse.sizing import fits_broadcast

# Each task sorts its orders to aggregate profiles. This many orders use about 200 MB of memory.
ORDERS_PER_TASK = 1_000_000


def exclude_guest_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null `customer_id`."""
    return orders.filter(col("customer_id").isNotNull())


def purchase_history(orders: DataFrame) -> DataFrame:
    """Return purchase metrics per customer. Guest orders form one row with a null `customer_id`."""
    return orders.groupBy("customer_id").agg(
        count("*").alias("frequency"),
        F.sum("amount").alias("monetary"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
        measures.rounded_mean("amount").alias("avg_order_value"),
        count_distinct("category").alias("categories_bought"),
        measures.total_returns(),
    )


def _first_attribute(name: str, order_id_col: str) -> list[Column]:
    """Return aggregates for an attribute's first non-null value by order id, and for that id."""
    id_and_value = struct(col(order_id_col).alias("order_id"), name)
    first = F.min(when(col(name).isNotNull(), id_and_value))
    return [first[name].alias(name), first["order_id"].alias(f"{name}_order_id")]


def _aggregate_profiles(orders: DataFrame) -> DataFrame:
    attributes = (_first_attribute(name, "order_id") for name in CUSTOMER_ATTRIBUTES)
    return orders.groupBy("customer_id").agg(
        *chain.from_iterable(attributes),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        measures.total_orders(),
        F.sum("amount").cast("double").alias("total_spend"),
    )


def build_customer_profiles(
    orders: DataFrame, orders_per_task: int = ORDERS_PER_TASK
) -> DataFrame:
    """Build the rows of the customer dimension.

    Each attribute is the customer's first non-null value, ordered by `order_id`.

    Inputs above `orders_per_task` rows are first repartitioned by customer so that tasks can sort
    without spilling. In a long history a customer rarely appears twice in one file, so partial
    aggregates would be larger than the raw orders. Only hot keys are aggregated map-side.
    """
    customer_orders = exclude_guest_orders(orders)
    if fits_broadcast(orders) or (order_count := orders.count()) <= orders_per_task:
        return _aggregate_profiles(customer_orders)
    num_partitions = max(
        ceil(order_count / orders_per_task),
        orders.sparkSession.sparkContext.defaultParallelism,
    )
    regular, skewed = HotKeys(customer_orders, ["customer_id"], num_partitions).apart(
        customer_orders
    )
    profiles = _aggregate_profiles(regular.repartition(num_partitions, "customer_id"))
    return (
        profiles
        if skewed is None
        else profiles.unionByName(_aggregate_profiles(skewed))
    )


def combine_profiles(profiles: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Merge partial profiles built from disjoint sets of orders into one profile per customer."""
    attributes = (
        _first_attribute(name, f"{name}_order_id") for name in CUSTOMER_ATTRIBUTES
    )
    return profiles.groupBy("customer_id").agg(
        *chain.from_iterable(attributes),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        *measures.sum_columns("total_orders", "total_spend"),
        *extra_aggregates,
    )


def revenue_rank(orders: DataFrame) -> DataFrame:
    """Rank all customers by spend and add their cumulative share of revenue."""
    spend = (
        exclude_guest_orders(orders)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("monetary"))
    )
    ranked = with_running_totals(
        spend.withColumn("customers", lit(1)),
        [desc("monetary"), asc("customer_id")],
        ["customers", "monetary"],
    )
    cumulative = col("monetary_running")
    return ranked.select(
        "customer_id",
        "monetary",
        col("customers_running").alias("spend_rank"),
        cumulative.alias("cumulative_revenue"),
        measures.percent(cumulative, col("monetary_total")).alias("cumulative_pct"),
    )


def rolling_active_customers(orders: DataFrame, days: int = 30) -> DataFrame:
    """Return exact daily and trailing `days`-day active customers and revenue for every date.

    To avoid exploding orders into every window, each customer order date starts an activity
    interval that lasts `days` days or until the customer's next order date. A customer's intervals
    never overlap, so they can be pre-aggregated and only the totals are exploded across dates.
    """
    order_date = col("order_date")
    day_offset = col("age")
    # A customer has at most one row per calendar day here, however many orders they place.
    next_order_date = lead(order_date).over(
        Window.partitionBy("customer_id").orderBy(order_date)
    )
    intervals = (
        orders.groupBy("customer_id", order_date)
        .agg(F.sum("amount").alias("revenue"))
        .withColumn("length", least(datediff(next_order_date, order_date), lit(days)))
        .groupBy(order_date, "length")
        .agg(count("customer_id").alias("buyers"), *measures.sum_columns("revenue"))
    )
    buyers = col("buyers")
    revenue = col("revenue")
    daily_metrics = (
        intervals.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add(order_date, day_offset).alias("report_date"))
        .agg(
            measures.sum_where(day_offset == 0, buyers).alias("daily_customers"),
            measures.sum_where(day_offset == 0, revenue).alias("daily_revenue"),
            measures.sum_where(day_offset < col("length"), buyers).alias(
                f"customers_{days}d"
            ),
            F.sum(revenue).alias(f"revenue_{days}d"),
        )
    )
    date_spine = orders.agg(
        explode(sequence(F.min(order_date), F.max(order_date))).alias("report_date")
    )
    return date_spine.join(daily_metrics, "report_date", "left").fillna(0)
