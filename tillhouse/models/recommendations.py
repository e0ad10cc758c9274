"""Product recommendations for each customer.

Products that the same customers tend to buy are clustered into *families*. A product's score for a
customer is a mixture of two probabilities: that the next purchase is this product, drawn from one
of the customer's families, and that it is this product, drawn by overall popularity alone.

Products are ranked by popularity within each family and across the whole catalogue. A customer's
best products are among the top unpurchased ones in their families' rankings and the catalogue's.
The results are therefore exact without a customer-product cross join or a product self-join.

Each step repartitions by customer once, and does all its grouping and ranking within partitions.
*Heavy* buyers (hot keys) have too many purchases for one task, so their rows stay distributed and
are aggregated in stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    first,
    floor,
    getbit,
    inline,
    lit,
    max_by,
    min_by,
    nth_value,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import HotKeys, join_lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.session import materialize

# Weight of the customer's family affinity in a score. The remaining weight goes to popularity.
OWN_TASTE = 0.2
# Label propagation converges within a few passes, as all members of a family vote for one label.
VOTING_PASSES = 4
# Ranking positions are stored as bitmasks, with this many bits per block. Does not affect scores.
BLOCK = 64
# Number of narrow rows that a task can sort in memory. Does not affect scores.
ROWS_PER_TASK = 1_000_000

_SHELF_KEY = ("is_family", "family")
_BLOCK_KEY = (*_SHELF_KEY, "block")
_LISTED = ("product_id", "buyers")


def _repartition_by_customer(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition by customer, into enough partitions to sort `row_count` rows in memory."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, row_count // ROWS_PER_TASK + 1), "customer_id")


def _family_rank_window(seed: int) -> WindowSpec:
    """Return a window ordering a customer's families by `count`, with a seeded hash tiebreaker."""
    return Window.partitionBy("customer_id").orderBy(
        desc("count"), xxhash64("customer_id", "family", lit(seed))
    )


def _with_top_families(labelled_purchases: DataFrame, seed: int) -> DataFrame:
    """Add the customer's top family (`first`) and its purchase count (`lead`) to each purchase.

    `second` is the second-ranked family wherever `lead` is 1.
    """
    rank_window = _family_rank_window(seed).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.count("*").over(Window.partitionBy("customer_id", "family"))
    return labelled_purchases.withColumn("count", count).select(
        *labelled_purchases.columns,
        first("family").over(rank_window).alias("first"),
        nth_value("family", 2).over(rank_window).alias("second"),
        first("count").over(rank_window).alias("lead"),
    )


def _with_top_families_for_heavy_buyers(
    labelled_purchases: DataFrame, seed: int
) -> DataFrame:
    """Like `_with_top_families`, but broadcast the few heavy buyers' top families to avoid skew."""
    family = col("family")
    family_rank = col("place")
    top_families = (
        labelled_purchases.groupBy("customer_id", family)
        .count()
        .withColumn("place", row_number().over(_family_rank_window(seed)))
        .filter(family_rank <= 2)
        .groupBy("customer_id")
        .agg(
            min_by(family, family_rank).alias("first"),
            F.max(when(family_rank == 2, family)).alias("second"),
            F.max("count").alias("lead"),
        )
    )
    return labelled_purchases.join(broadcast(top_families), "customer_id")


def _votes(purchases: DataFrame) -> DataFrame:
    """Count `votes` per product and candidate family (`choice`), from purchases with top families.

    Every purchase votes for the most frequent family among its customer's other purchases. That is
    one of the customer's top two, so no self-join of the purchases is needed.
    """
    is_only_top_family_purchase = (col("family") == col("first")) & (col("lead") == 1)
    choice = when(is_only_top_family_purchase, col("second")).otherwise(col("first"))
    return (
        purchases.select("product_id", choice.alias("choice"))
        .dropna()
        .groupBy("product_id", "choice")
        .agg(F.count("*").alias("votes"))
    )


def _reassign_families(families: DataFrame, votes: DataFrame) -> DataFrame:
    """Reassign each product to the family whose votes most exceed the chance level, if any."""
    product_id = col("product_id")
    vote_sum = F.sum("votes")
    product_totals = (
        votes.groupBy(product_id)
        .agg(vote_sum.alias("cast"))
        .join(families, "product_id")
    )
    family_sizes = families.groupBy(col("family").alias("choice")).agg(
        F.sum("buyers").alias("size")
    )
    vote_shares = votes.groupBy("choice").agg(
        (vote_sum / votes.agg(vote_sum).scalar()).alias("share")
    )
    expected_votes = col("cast") * col("share")
    excess_votes = col("votes") - expected_votes - 2 * sqrt(expected_votes)
    # A product never joins a family smaller than itself, so two products cannot just swap labels.
    is_larger = array("size", "choice") >= array("buyers", product_id)
    # Filter early: most candidates get a single vote, which cannot exceed chance by more than one.
    reassignments = (
        votes.filter(col("votes") > 1)
        .join(product_totals, "product_id")
        .join(vote_shares.join(family_sizes, "choice"), "choice")
        .filter(is_larger & (excess_votes > 1))
        .groupBy(product_id)
        .agg(max_by("choice", struct(excess_votes, "choice")).alias("choice"))
    )
    joined = families.join(reassignments, "product_id", "left")
    return joined.withColumn("family", coalesce("choice", "family")).drop("choice")


def product_families(purchases: DataFrame, passes: int = VOTING_PASSES) -> DataFrame:
    """Return each product with its `buyers`, its share of purchases (`popularity`) and `family`.

    Runs label propagation on the customer-product graph: every product starts in its own family,
    and all purchases vote in each pass. `purchases` must contain distinct customer and product
    pairs.
    """
    buyers = F.count("*")
    purchase_count = purchases.count()
    families = materialize(
        purchases.groupBy("product_id")
        .agg(buyers.alias("buyers"), (buyers / purchase_count).alias("popularity"))
        .withColumn("family", col("product_id"))
    )
    hot_products = HotKeys(purchases, ["product_id"])
    pairs = purchases.select("customer_id", "product_id").dropna()
    regular_pairs, hot_pairs = HotKeys(purchases, ["customer_id"]).apart(pairs)

    def with_family(rows: DataFrame, iteration: int) -> DataFrame:
        if iteration == 0:
            return rows.withColumn("family", col("product_id"))
        labels = families.select("product_id", "family")
        return join_lookup(rows, labels, ["product_id"], "inner", hot_products)

    for iteration in range(passes):
        voters = _with_top_families(
            _repartition_by_customer(
                with_family(regular_pairs, iteration), purchase_count
            ),
            seed=iteration,
        )
        if hot_pairs is not None:
            voters = voters.unionByName(
                _with_top_families_for_heavy_buyers(
                    with_family(hot_pairs, iteration), iteration
                )
            )
        families = materialize(
            _reassign_families(families, materialize(_votes(voters)))
        )
    return families


def _build_product_rankings(families: DataFrame) -> DataFrame:
    """Rank every product within its family and within the catalogue, with a zero-based `place`."""
    entries = families.select(
        "product_id",
        "buyers",
        lit(1).alias("products"),
        explode(array(lit(True), lit(False))).alias("is_family"),
        "family",
    ).withColumn("family", when(col("is_family"), col("family")).otherwise(0))
    ranked = with_running_totals(
        entries, [desc("buyers"), asc("product_id")], ["products", "buyers"], _SHELF_KEY
    )
    position = (col("products_running") - 1).alias("place")
    return materialize(
        ranked.select("product_id", *_SHELF_KEY, position, "buyers", "buyers_total")
    )


def _block_index() -> Column:
    return floor(col("place") / BLOCK).alias("block")


def _get_product_positions(rankings: DataFrame) -> DataFrame:
    """Return one row per product, with its `family` and its position in both rankings."""
    is_family = col("is_family")
    return rankings.groupBy("product_id").agg(
        max_by("family", is_family).alias("family"),
        max_by("place", is_family).alias("family_place"),
        min_by("place", is_family).alias("catalogue_place"),
    )


def _collect_block_products(rankings: DataFrame) -> DataFrame:
    """Return one row per block, with arrays of `product_id` and `buyers` in rank order."""
    sorted_products = sort_array(collect_list(struct("place", "product_id", "buyers")))
    return rankings.groupBy(*_SHELF_KEY, _block_index(), "buyers_total").agg(
        *(sorted_products[name].alias(name) for name in _LISTED)
    )


def _build_purchase_masks(ranked_purchases: DataFrame) -> DataFrame:
    """Return each block that a customer has bought from, with a bitmask of purchases (`bought`)."""
    is_family = col("is_family")
    ranking_columns = {
        "family": when(is_family, col("family")).otherwise(0),
        "place": when(is_family, col("family_place")).otherwise(col("catalogue_place")),
    }
    bit = (col("place") % BLOCK).cast("int")
    return (
        ranked_purchases.withColumn("is_family", explode(array(lit(True), lit(False))))
        .withColumns(ranking_columns)
        .groupBy("customer_id", *_SHELF_KEY, _block_index())
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias("bought")
        )
    )


def _select_candidate_blocks(purchase_masks: DataFrame, count: int) -> DataFrame:
    """Select the blocks that can hold a customer's top `count` unpurchased products per ranking.

    These are the first block, and any that follows one with fewer than `count` unpurchased
    positions. A reseller who has bought most of the catalogue thus yields many small rows instead
    of one large one. `taken` is the customer's purchase count across the whole ranking.
    """
    block = col("block")
    zero = lit(0).cast("long")
    overflow_block = when(bit_count("bought") > BLOCK - count, block + 1).otherwise(
        zero
    )
    ranking_window = Window.partitionBy("customer_id", *_SHELF_KEY)
    block_entries = array(
        struct(block, "bought", lit(False).alias("needed")),
        struct(zero.alias("block"), zero.alias("bought"), lit(True).alias("needed")),
        struct(
            overflow_block.alias("block"),
            zero.alias("bought"),
            lit(True).alias("needed"),
        ),
    )
    return (
        purchase_masks.select("customer_id", *_SHELF_KEY, inline(block_entries))
        .groupBy("customer_id", *_BLOCK_KEY)
        .agg(bit_or("bought").alias("bought"), bool_or("needed").alias("needed"))
        .withColumn("taken", F.sum(bit_count("bought")).over(ranking_window))
        .filter("needed")
        .drop("needed")
    )


def _with_block_products(
    blocks: DataFrame, block_products: DataFrame, count: int
) -> DataFrame:
    """Join each block to its products, sliced to a length that can hold `count` unpurchased ones.

    The products stay in unscored arrays, as that shuffles far less data than one row per product.
    """
    slice_length = bit_count("bought") + count
    return join_lookup(blocks, block_products, _BLOCK_KEY, "inner").select(
        "customer_id",
        "bought",
        when(col("is_family"), col("taken")).otherwise(0).alias("from_family"),
        "buyers_total",
        *(F.slice(name, 1, slice_length).alias(name) for name in _LISTED),
    )


def _score_candidates(candidate_blocks: DataFrame, total_purchases: int) -> DataFrame:
    """Return the unpurchased products in each customer's blocks, each with its `score`."""
    family_purchases = col("from_family")
    buyers = col("offer.buyers")
    # Affinity for a family grows with each purchase from it: 1/5 after one, 1/2 after two.
    affinity = family_purchases**2 / (family_purchases**2 + 4)
    ranking_share = buyers / col("buyers_total")
    popularity = buyers / total_purchases
    score = OWN_TASTE * affinity * ranking_share + (1 - OWN_TASTE) * popularity
    return (
        candidate_blocks.select(
            "*", posexplode(arrays_zip(*_LISTED)).alias("bit", "offer")
        )
        .filter(getbit("bought", "bit") == 0)
        .select("customer_id", "offer.product_id", score.alias("score"))
    )


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Return each customer's `count` highest-scoring products, ranked by `rec_rank`."""
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    )
    # A product is a candidate at most twice, so the top `2 * count` rows suffice to deduplicate.
    # Spark applies this first rank filter before any shuffle.
    return (
        candidates.withColumn("rec_rank", rank)
        .filter(col("rec_rank") <= 2 * count)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .select("customer_id", rank.alias("rec_rank"), "product_id", "score")
        .filter(col("rec_rank") <= count)
    )


def recommend_products(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products that each customer has not ordered, ranked by `rec_rank`."""
    if not 1 <= count <= BLOCK:
        raise ValueError(f"Between 1 and {BLOCK} products can be recommended.")
    pairs = orders.select("customer_id", "product_id").dropna().distinct()
    # Every pass shuffles the purchases by product, and rows sorted by product compress well.
    purchases = materialize(pairs.sortWithinPartitions("product_id", "customer_id"))
    rankings = _build_product_rankings(product_families(purchases))
    purchase_count = purchases.count()
    positions = materialize(_get_product_positions(rankings))
    block_products = materialize(_collect_block_products(rankings))

    def build_recommendations(
        subset: DataFrame, repartition: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        ranked_purchases = repartition(
            join_lookup(subset, positions, ["product_id"], "inner"), 2 * purchase_count
        )
        blocks = materialize(
            _select_candidate_blocks(_build_purchase_masks(ranked_purchases), count)
        )
        candidate_blocks = repartition(
            _with_block_products(blocks, block_products, count), count * blocks.count()
        )
        return _select_top_candidates(
            _score_candidates(candidate_blocks, purchase_count), count
        )

    regular_purchases, hot_purchases = HotKeys(purchases, ["customer_id"]).apart(
        purchases
    )
    recommendations = build_recommendations(regular_purchases, _repartition_by_customer)
    return (
        recommendations
        if hot_purchases is None
        else recommendations.unionByName(
            build_recommendations(hot_purchases, lambda rows, _: rows)
        )
    )
