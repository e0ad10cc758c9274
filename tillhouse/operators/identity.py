"""Identity resolution: group transitively linked entities, such as a person's devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from tillhouse import kernels
from tillhouse.operators.joins import join_lookup
from tillhouse.session import checkpoint, materialize


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract the graph once, returning each node's `component` and the edges between components.

    Each task finds the components of its own partition, and nodes shared between partitions link
    the results. Even a high-degree node appears only once per task, so that join is never skewed.
    """
    a, b = col("a"), col("b")
    # Partition each edge by one endpoint, chosen pseudorandomly per iteration, so that adjacent
    # edges keep being co-located. Unlike hash partitioning, range partitioning can split a
    # high-degree node's edges across tasks.
    partition_key = when(xxhash64(a, lit(seed)) < xxhash64(b, lit(seed)), a).otherwise(
        b
    )
    local_roots = checkpoint(
        edges.repartitionByRange(partition_key, a, b)
        .sortWithinPartitions(partition_key)
        .mapInArrow(kernels.local_components, "node long, root long")
    )
    labels = local_roots.groupBy("node").agg(F.min("root").alias("component"))
    remaining_edges = (
        local_roots.join(labels, "node")
        .filter(col("root") != col("component"))
        .select(col("root").alias("a"), col("component").alias("b"))
        .distinct()
    )
    return labels, materialize(remaining_edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node ID in its component, given bigint edges (`a`, `b`).

    Each iteration removes a constant fraction of the edges on average, so the number of iterations
    is logarithmic in the graph's size, regardless of its diameter.
    """
    levels = []
    while not levels or not edges.isEmpty():
        labels, edges = _contract_graph(edges, seed=len(levels))
        levels.append(labels)
    result = levels.pop()
    for labels in reversed(levels):
        component_mapping = result.toDF("component", "merged")
        result = materialize(
            join_lookup(labels, component_mapping, ["component"]).select(
                "node", coalesce("merged", "component").alias("component")
            )
        )
    return result


def visitor_groups(events: DataFrame) -> DataFrame:
    """Assign each visitor to a group of devices transitively linked by shared customer accounts.

    `group_id` is the group's minimum visitor ID. Rows include its visitor and customer counts.
    """
    visitor_customers = checkpoint(
        events.filter(col("visitor_id").isNotNull())
        .select("visitor_id", "customer_id")
        .distinct()
    )
    links = visitor_customers.dropna()
    # Link an account's devices to one anchor (the minimum visitor ID) rather than pairwise.
    anchors = materialize(
        links.groupBy("customer_id").agg(F.min("visitor_id").alias("anchor"))
    )
    edges = (
        join_lookup(links, anchors, ["customer_id"], "inner")
        .select(col("visitor_id").alias("a"), col("anchor").alias("b"))
        .filter(col("a") != col("b"))
    )
    components = connected_components(edges).withColumnRenamed("node", "visitor_id")
    # Count each account once, on its anchor visitor.
    visitors = (
        visitor_customers.select("visitor_id", lit(0).alias("accounts"))
        .union(anchors.select("anchor", lit(1)))
        .groupBy("visitor_id")
        .agg(F.sum("accounts").alias("accounts"))
    )
    members = materialize(
        visitors.join(components, "visitor_id", "left").select(
            "visitor_id",
            coalesce("component", "visitor_id").alias("group_id"),
            "accounts",
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_visitors"), F.sum("accounts").alias("group_customers")
    )
    return join_lookup(members, group_sizes, ["group_id"], "inner").select(
        "visitor_id", "group_id", "group_visitors", "group_customers"
    )
