"""Detect benchmark contamination in training documents using only built-in Spark functions.

A document *contains* an item if it has a given fraction of the item's word shingles. Their Jaccard
similarity is tiny when the document is long, so MinHash values are not compared position by
position. Instead, an item's bottom-k sketch is looked up among the document's smallest hashes.

Items are partitioned by size, in powers of two. A partition's upper bound limits how many shingles
a match may lack, and its sketches are longer than that, so there are no false negatives. Documents
are partitioned by which of those item partitions they are long enough to contain, which determines
how many of their smallest hashes they need. Candidates are then verified on the actual shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.binding import bind
from tillhouse.llm import corpus
from tillhouse.operators.joins import join_lookup
from tillhouse.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A match shares at least this many sketch values, so one common phrase does not create a candidate.
MIN_SKETCH_HITS = 3


def _words(text: Column) -> Column:
    return array_remove(split(lower(text), r"[^a-z\p{L}\p{M}\p{N}]+"), "")


def _shingles(width: int, hashed: bool = False) -> Column:
    """Return all shingles of a text, including duplicates, as word arrays or as hashes."""

    def build_shingles(words: Column) -> Column:
        def shingle_at(start: Column) -> Column:
            parts = [words[start + offset] for offset in range(width)]
            return xxhash64(*parts) if hashed else array(*parts)

        starts = sequence(lit(0), F.size(words) - width)
        return when(F.size(words) >= width, transform(starts, shingle_at))

    return bind(_words(corpus.text_or_empty()), build_shingles)


def _shingle_hash(width: int) -> Column:
    return xxhash64(*(col("shingle")[offset] for offset in range(width)))


def _min_shared_shingles(num_shingles: Column, threshold: float) -> Column:
    """Return the shared shingle count a match requires. Decimals keep 80% of 35 at exactly 28."""
    return ceil(num_shingles * lit(threshold).cast("decimal(10, 9)")).cast("long")


def _item_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """Return one row per distinct `shingle` and `item`, a surrogate key for each distinct item."""
    items = benchmark.select("item_id", "text").distinct()
    shingled = items.select(
        monotonically_increasing_id().alias("item"),
        "item_id",
        array_distinct(_shingles(width)).alias("shingles"),
    )
    return materialize(
        shingled.select(
            "item",
            "item_id",
            F.size("shingles").cast("long").alias("item_shingles"),
            explode("shingles").alias("shingle"),
        ).withColumn("hash", _shingle_hash(width))
    )


def _build_item_sketches(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return each item's size partition, sketch hashes and the number of hits a match requires."""
    size = col("item_shingles")
    upper = F.pow(2, length(F.bin(size - 1))).cast("long")
    sketch_size = least(
        upper - _min_shared_shingles(upper, threshold) + MIN_SKETCH_HITS, size
    )
    # Rank rare shingles first, so shared text such as a question template is only a last resort.
    hash_counts = shingles.groupBy("hash").agg(count("*").alias("sharers"))
    rank = row_number().over(Window.partitionBy("item").orderBy("sharers", "hash"))
    return materialize(
        shingles.join(hash_counts, "hash")
        .withColumn("rank", rank)
        .filter(col("rank") <= sketch_size)
        .select(
            "item",
            "hash",
            upper.alias("upper_size"),
            _min_shared_shingles(size, threshold).alias("needed"),
            (sketch_size - size + _min_shared_shingles(size, threshold)).alias(
                "needed_hits"
            ),
        )
    )


def _document_sketch(sketches: DataFrame, width: int) -> Column:
    """Return a document's hashes up to the largest sketch value of any partition it can contain."""
    partitions = (
        sketches.groupBy("upper_size").agg(F.min("needed"), F.max("hash")).collect()
    )

    def filter_to_cutoff(hashes: Column) -> Column:
        cutoffs = [
            when(F.size(hashes) >= min_size, bound) for _, min_size, bound in partitions
        ]
        max_cutoff = array_max(array(*cutoffs).cast("array<long>"))
        return bind(
            max_cutoff, lambda cutoff: F.filter(hashes, lambda value: value <= cutoff)
        )

    return array_distinct(bind(_shingles(width, hashed=True), filter_to_cutoff))


def _join_on_hash(df: DataFrame, lookup: DataFrame) -> DataFrame:
    if corpus.is_broadcastable(lookup):
        return df.join(broadcast(lookup), "hash")
    candidates, _ = corpus.split_by_candidate_keys(df, lookup, "hash")
    # Materialize so that hot key detection does not shingle the corpus a second time.
    return join_lookup(materialize(candidates), lookup, ["hash"], "inner")


def find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each contaminated (`doc_id`, `item_id`) pair with its shingle counts and containment.

    Words are lowercased runs of letters and digits. A text that is null or has fewer than `width`
    words has no shingles and never matches. Texts are never truncated. Document rows that share an
    id, including null, are treated as one document, and duplicate items are treated as one item.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold is a share above 0 and at most 1, not {threshold}."
        )
    shingles = _item_shingles(benchmark, width)
    sketches = _build_item_sketches(shingles, threshold)
    probes = docs.select(
        "doc_id", explode(_document_sketch(sketches, width)).alias("hash")
    )
    candidates = materialize(
        _join_on_hash(probes, sketches)
        .groupBy("doc_id", "item", "needed_hits")
        .count()
        .filter(col("count") >= col("needed_hits"))
        .select("doc_id", "item")
    )

    candidate_shingles = (
        corpus.with_ids(docs.select("doc_id", "text"), candidates)
        .select("doc_id", explode(_shingles(width)).alias("shingle"))
        .withColumn("hash", _shingle_hash(width))
    )
    item_hashes = materialize(shingles.select("hash").distinct())
    # Wrap the id in a struct for a null-safe join key, so rows with a null id also match.
    doc_key = struct("doc_id").alias("document")
    matched = (
        _join_on_hash(candidate_shingles, item_hashes)
        .select(doc_key, "shingle")
        .distinct()
    )
    size = col("item_shingles")
    return (
        join_lookup(candidates.select(doc_key, "item"), shingles, ["item"], "inner")
        .join(matched, ["document", "shingle"])
        .groupBy(
            col("document.doc_id").alias("doc_id"), "item", "item_id", "item_shingles"
        )
        .agg(count("*").alias("shared_shingles"))
        .filter(col("shared_shingles") >= _min_shared_shingles(size, threshold))
        .select(
            "doc_id",
            "item_id",
            "shared_shingles",
            "item_shingles",
            (col("shared_shingles") / size).alias("containment"),
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns.

    Rows that share an id, including null, are evaluated separately, so a clean row is never dropped
    along with a contaminated one.
    """
    row_key = struct("doc_id", xxhash64("text").alias("content"))
    keyed_docs = docs.select(row_key.alias("doc_id"), "text", struct("*").alias("row"))
    contaminated = find_contaminated_pairs(keyed_docs, benchmark, width, threshold)
    return corpus.without_ids(keyed_docs, contaminated).select("row.*")
