"""Example-based and brute-force tests for funnels, sessions, identity resolution and carts."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tests.builders import (
    BASE_TIMESTAMP,
    collect_column,
    make_event,
    make_df,
    collect_sorted_rows,
)
from tillhouse.functions.calendar import minutes_interval
from tillhouse.operators import carts, funnel, identity, visits


def make_visit_events(spark, steps, visitor_id=1):
    rows = [
        make_event(event_id, visitor_id, *step) for event_id, step in enumerate(steps)
    ]
    return make_df(spark, "visit_events", rows)


@pytest.mark.parametrize(
    ("steps", "depth"),
    [
        (list(enumerate(funnel.STAGES)), 5),
        ([(0, stage) for stage in funnel.STAGES], 1),
        ([(0, "viewed"), (1, "visited"), (2, "added_to_cart"), (3, "viewed")], 2),
        ([(0, "visited"), (1, "Viewed"), (2, "added_to_cart")], 1),
        ([(0, "visited"), (30 * 24 * 60, "viewed")], 0),
    ],
)
def test_funnel_counts_only_strictly_ordered_stages_within_window(spark, steps, depth):
    result = funnel.conversion_funnel(make_visit_events(spark, steps))
    assert collect_column(result, "visitors") == [1] * depth + [0] * (5 - depth)


def test_funnel_counts_hot_visitor_once_across_partitions(spark, as_if_large):
    row_id = col("id")
    start = lit(BASE_TIMESTAMP.isoformat()).cast("timestamp_ntz")
    events = spark.range(30_000, numPartitions=8).select(
        when(row_id % 3 == 0, 0).otherwise(row_id % 4_999).alias("visitor_id"),
        (start + minutes_interval(1) * (row_id % 7_919)).alias("event_time"),
        lit(list(funnel.STAGES))[pmod(F.hash(row_id), lit(5))].alias("stage"),
    )
    stage_times = {}
    for visitor_id, event_time, stage in sorted(events.collect()):
        times = stage_times.setdefault(visitor_id, [])
        if funnel.STAGES.index(stage) == len(times) and (
            not times or event_time > times[-1]
        ):
            times.append(event_time)
    expected = [
        (visitor, *times, *[None] * (5 - len(times)))
        for visitor, times in stage_times.items()
        if times
    ]
    assert (
        collect_sorted_rows(funnel.funnel_progress(events, ["visitor_id"])) == expected
    )


@pytest.mark.parametrize(
    ("bought_after", "abandoned"), [(0, 1), (1, 0), (1_440, 0), (1_441, 1)]
)
def test_cart_is_abandoned_unless_purchased_within_one_day(
    spark, bought_after, abandoned
):
    steps = [(-5, "added_to_cart"), (0, "added_to_cart"), (bought_after, "purchased")]
    events = make_visit_events(spark, steps).withColumn(
        "product_id", lit(7).cast("long")
    )
    prices = make_df(spark, "product_snapshot", [{"id": 7, "price": 2.0}])
    result = funnel.cart_abandonment(events, prices)
    actual = collect_sorted_rows(result, "carts", "abandoned_carts", "lost_value")
    assert actual == [(1, abandoned, abandoned * 167)]


def test_gap_of_exactly_30_minutes_does_not_end_session(spark):
    events = make_visit_events(
        spark, [(0, "viewed"), (30, None), (60.001, "purchased")]
    )
    sessions = visits.visitor_sessions(events.union(events))
    actual = collect_sorted_rows(sessions, "event_count", "product_views", "purchased")
    assert actual == [(1, 0, True), (2, 1, False)]


def brute_force_components(edges):
    """Compute connected components by propagating the minimum label until convergence."""
    labels = {node: node for edge in edges for node in edge}
    previous_labels = None
    while labels != previous_labels:
        previous_labels = dict(labels)
        for a, b in edges + edges[::-1]:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted(labels.items())


def test_connected_components_on_chain_star_and_random_edges(spark, as_if_large):
    rng = random.Random(5)
    nodes = rng.sample(range(-(2**61), 2**61), 1_200)
    chain_nodes = nodes[:400]
    star_nodes = nodes[400:900]
    other_nodes = nodes[900:]
    edges = [*pairwise(chain_nodes), *((node, star_nodes[0]) for node in star_nodes)]
    edges += [tuple(rng.choices(other_nodes, k=2)) for _ in range(120)] * 2
    result = identity.connected_components(make_df(spark, "a long, b long", edges))
    assert collect_sorted_rows(result) == brute_force_components(edges)


def test_visitor_and_customer_with_same_id_are_not_linked(spark):
    links = [(1, 2), (2, 9), (3, 9), (3, 8), (4, 8), (4, 8), (5, None), (None, 2)]
    groups = identity.visitor_groups(
        make_df(spark, "visitor_id long, customer_id long", links)
    )
    assert collect_sorted_rows(groups) == [
        (1, 1, 1, 1),
        (2, 2, 3, 2),
        (3, 2, 3, 2),
        (4, 2, 3, 2),
        (5, 5, 1, 0),
    ]


def cart_pages(spark, baskets):
    cart_records = [
        {"id": cart_id, "products": [{"id": product} for product in basket]}
        for cart_id, basket in enumerate(baskets)
    ]
    return make_df(
        spark,
        "cart_pages",
        [{"page_id": 1, "fetched_at": BASE_TIMESTAMP, "carts": cart_records}],
    )


@pytest.mark.parametrize("depth_limit", [100, 0], ids=["prefix tree", "projection"])
def test_both_frequent_itemset_algorithms_match_brute_force(
    spark, monkeypatch, depth_limit
):
    monkeypatch.setattr(carts, "TREE_DEPTH_LIMIT", depth_limit)
    rng = random.Random(6)
    baskets = [
        rng.choices([2, 2, 2, 9, 10, 11, 30, 100], k=rng.randrange(8))
        for _ in range(70)
    ]
    counts = Counter(
        ",".join(map(str, subset))
        for basket in baskets
        for size in range(2, 8)
        for subset in combinations(sorted(set(basket)), size)
    )
    itemsets = carts.find_frequent_itemsets(
        cart_pages(spark, baskets), min_carts=2, one_in=15
    )
    itemsets = dict(collect_sorted_rows(itemsets, "product_ids", "carts"))
    assert itemsets == {s: n for s, n in counts.items() if n >= 5}


def test_frequent_itemsets_with_cart_containing_every_product(spark):
    pairs = [[product, product + 1] for product in range(0, 1_500, 2)]
    itemsets = carts.find_frequent_itemsets(
        cart_pages(spark, [*pairs, range(1_500)]), min_carts=2
    )
    assert collect_sorted_rows(itemsets, "set_size", "carts") == [(2, 2)] * 750
    assert collect_column(itemsets, "lift") == pytest.approx([751 / 2] * 750)
