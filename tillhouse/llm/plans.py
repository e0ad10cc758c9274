"""Predefined pipelines that run the text operators on a landing directory with default settings.

The directory contains `documents`, `pages` and `benchmark`, each as `<table>.parquet`. Tokenizer
files are loaded from `$TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    size,
)
from pyspark.sql.types import StructType

from tillhouse.llm import (
    decontamination,
    exact_dedup,
    language,
    licenses,
    main_text,
    sentence_pieces,
    sharding,
    simhash,
    token_files,
    url_filter,
)
from tillhouse.llm.corpus import text_or_empty
from tillhouse.session import create_literal_df, make_scratch_path
from tillhouse.sizing import repartition_for_parallelism

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 8
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the landing directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents"), "doc_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item it contains."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contaminated_pairs(
        _read_repartitioned_documents(spark, data_dir), benchmark_df
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and the text they decode to."""
    round_trip_df = sentence_pieces.round_trip(
        _read_repartitioned_documents(spark, data_dir), PIECE_MODEL
    )
    return round_trip_df.withColumn("n_tokens", size("ids").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked according to the URL rules."""
    rules_schema = StructType.fromDDL("host string, path string, verdict string")
    pages_df = read_table(spark, data_dir, "pages")
    rules_df = create_literal_df(spark, URL_RULES, rules_schema)
    return url_filter.classify_urls(pages_df, rules_df).drop("url")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicates(_read_repartitioned_documents(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back the index entry for each document."""
    output_dir = make_scratch_path(spark, "tokens")
    docs_df = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs_df, output_dir, BYTE_TOKENIZER, END_OF_DOCUMENT_ID
    )
    return token_files.read_token_files(spark, output_dir, with_ids=False)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    is_held_out = coalesce(_is_held_out(), lit(False))
    model = language.fit_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    return language.identify_languages(
        _read_repartitioned_documents(spark, data_dir), model
    ).select("doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "n_words")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = repartition_for_parallelism(
        read_table(spark, data_dir, "pages"), "page_id"
    )
    return main_text.extract_main_text(pages_df)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the word offsets of the three base phrases."""
    base_detections = F.filter("detections", lambda detection: detection.pinned)
    return licenses.scan_licenses(
        _read_repartitioned_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        array_join(licenses.distinct_labels(base_detections), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into equal-sized shards."""
    text_bytes = text_or_empty().cast("binary")
    digests_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(digests_df, NUM_SHARDS).select(
        *digests_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


PLANS = (
    url_verdicts,
    page_articles,
    document_languages,
    license_findings,
    exact_copies,
    near_copies,
    benchmark_contamination,
    sentence_piece_ids,
    token_file_index,
    shuffled_shards,
)
