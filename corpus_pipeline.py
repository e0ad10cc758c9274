"""Pipeline from raw documents to training token IDs: filter, deduplicate, decontaminate, tokenize.

Each stage takes the Spark session, the previous stage's output, and the landing directory. All but
the last preserve the input schema, including any extra columns.

Every stage processes full texts of any length and returns an empty table for empty input. Null text
is treated as empty. Rows that share a `doc_id` (including null) are evaluated independently on
their own text, and both deduplication stages reduce duplicate rows to a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillhouse.llm import (
    decontamination,
    exact_dedup,
    language,
    sentence_pieces,
    simhash,
)
from tillhouse.llm.plans import PIECE_MODEL, read_table
from tillhouse.session import materialize
from tillhouse.sizing import repartition_for_parallelism


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or where no language covers at least half the words.

    The language model is trained on the documents that have a `lang` label. If none are labelled,
    only documents with no letters are dropped.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint and keep the smallest ID in each cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs, token count, and lossless round-trip flag."""
    encoded_df = sentence_pieces.round_trip(docs, PIECE_MODEL, with_text=False)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = repartition_for_parallelism(read_table(spark, sf_dir, "documents"), "doc_id")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
