"""Table file formats, with read and write options that preserve text on a round trip."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tillhouse.schemas import STRING, extend_schema
from tillhouse.session import unsorted_writes

# RFC 4180: embedded quotes are doubled, and a backslash is a literal character.
CSV_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_CSV_COMMON_OPTIONS = {**CSV_DIALECT, "header": "true", "encoding": "UTF-8"}
_CSV_READ_OPTIONS = {
    **_CSV_COMMON_OPTIONS,
    "multiLine": "true",
    "enforceSchema": "false",
}
_CSV_WRITE_OPTIONS = {
    **_CSV_COMMON_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable, so keep them small.
    "maxRecordsPerFile": "500000",
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its write and read options."""

    source: str
    writing: Mapping[str, str] = field(default_factory=dict)
    reading: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        """Write `df` to `path`, which must not already exist."""
        with unsorted_writes(df.sparkSession) if partition_by else nullcontext():
            df.write.save(path, self.source, partitionBy=partition_by, **self.writing)

    def read(
        self, spark: SparkSession, paths: str | list[str], schema: StructType
    ) -> DataFrame:
        """Read files or directories with an explicit schema."""
        return spark.read.load(paths, self.source, schema, **self.reading)


FORMATS = {
    "parquet": FileFormat("parquet"),
    # In large tables, IDs and names overflow Parquet dictionaries and compress poorly with Snappy.
    "compact_parquet": FileFormat("parquet", {"compression": "zstd"}),
    # In a sorted file, range filters can skip pages using their min/max statistics.
    "sorted_parquet": FileFormat("parquet", {"parquet.page.row.count.limit": "1024"}),
    "json": FileFormat("json"),
    # Staging writes empty strings as `""` and nulls as empty fields. Spark distinguishes them on
    # read only if `nullValue` is non-empty, so it is set to a sentinel of Unicode non-characters.
    "staging_csv": FileFormat(
        "csv", _CSV_WRITE_OPTIONS, {**_CSV_READ_OPTIONS, "nullValue": chr(0xFFFF) * 2}
    ),
    # Exports are for spreadsheets, where empty strings and nulls are both blank cells.
    "export_csv": FileFormat(
        "csv", {**_CSV_WRITE_OPTIONS, "emptyValue": ""}, _CSV_READ_OPTIONS
    ),
}


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read staged CSV files whose header matches `schema`.

    Corrupt records are kept, with the raw text in `line` and 'malformed' in `reason`, so that the
    load can quarantine them. A missing path or a mismatched header raises an error.
    """
    raw_df = FORMATS["staging_csv"].read(
        spark, paths, extend_schema(schema, _corrupt_record=STRING)
    )
    return raw_df.withColumnRenamed("_corrupt_record", "line").withColumn(
        "reason", when(col("line").isNotNull(), "malformed")
    )
