"""A directory-based table store with atomic multi-table commits.

In-place overwrites cannot be rolled back, so a job that fails midway would corrupt the warehouse.
Instead, every write goes to a new directory, and a *release*, a small JSON commit file written
last, lists the directories of each table. Readers see the previous release until that commit.

Files are never deleted. `superseded_folders` lists the directories that the current release no
longer references, so they can be cleaned up. A store supports only one writer job at a time.
"""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from tillhouse.operators.records import latest_per_key
from tillhouse.session import make_scratch_path
from tillhouse.sources.files import HadoopDirectory, VersionedJsonLog
from tillhouse.sources.formats import FORMATS

# Number of same-generation segments compacted into one segment of the next generation. Tiered
# compaction keeps a long-running stream's segment count low and rewrites each row O(log n) times.
PARTS_PER_MERGE = 8

_PART_PATH = re.compile(r"(?P<folder>[^/]+/(?P<release>\d{6,})-[0-9a-f]{8})$")


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the store."""


@dataclass
class _TableSegment:
    """One data directory of a table. `hidden` lists partitions overwritten by later segments.

    For partitioned tables, `rows` records the number of rows written to the segment.
    """

    folder: str
    generation: int = 0
    partitions: list[str] | None = None
    hidden: list[str] = field(default_factory=list)
    rows: int | None = None


@dataclass
class _TableMetadata:
    """Table metadata recorded in a release. Only upserted tables have a `key`."""

    schema: dict[str, Any]
    file_format: str = "parquet"
    partition_by: str | None = None
    key: list[str] = field(default_factory=list)
    newest_by: list[str] = field(default_factory=list)
    sorted_by: str | None = None
    parts: list[_TableSegment] = field(default_factory=list)

    def shape(self) -> str:
        """Describe the schema and key that appends and upserts must match."""
        return f"{StructType.fromJson(self.schema).simpleString()} keyed by {self.key}"


def _parse_release_tables(release: dict[str, Any]) -> dict[str, _TableMetadata]:
    return {
        name: _TableMetadata(
            **{**entry, "parts": [_TableSegment(**part) for part in entry["parts"]]}
        )
        for name, entry in release.get("tables", {}).items()
    }


class TableStore:
    """Provides access to the run manifest and the latest release of the tables under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = VersionedJsonLog(spark, f"{self.root}/manifest")
        self._releases = VersionedJsonLog(spark, f"{self.root}/releases")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> TableStore:
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, label))

    def in_session(self, spark: SparkSession) -> TableStore:
        """Return a copy of this store bound to another session, such as a micro-batch's."""
        store_copy = copy.copy(self)
        store_copy.spark = spark
        return store_copy

    def table_names(self) -> list[str]:
        """Return the names of the stored tables."""
        return list(_parse_release_tables(self._releases.read()))

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.table_names()

    def properties(self) -> dict[str, Any]:
        """Return the current release's properties, such as the last committed batch ID."""
        return self._releases.read().get("properties", {})

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data directories."""
        return [self._location(part) for part in self._table(name).parts]

    def superseded_folders(self) -> list[str]:
        """List directories that the current release does not reference and that can be expired.

        Directories belonging to an in-progress release are excluded.
        """
        version, current_release = self._releases.latest()
        in_use = {
            part.folder
            for table in _parse_release_tables(current_release).values()
            for part in table.parts
        }
        paths = HadoopDirectory(self.spark, self.root).matching("*/[0-9]*-*")
        return [
            f"{self.root}/{match['folder']}"
            for match in filter(None, map(_PART_PATH.search, paths))
            if match["folder"] not in in_use and int(match["release"]) <= version
        ]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table. Later releases do not affect the returned DataFrame."""
        table = self._table(name)
        df = self._read_parts(table, table.parts)
        return (
            df.filter(~col("_removed")).drop("_release", "_removed")
            if table.key
            else df
        )

    def is_complete(self, name: str) -> bool:
        """Check a partitioned table against its recorded row counts. This opens every data file."""
        table = self._table(name)
        counted_parts = (part for part in table.parts if part.rows is not None)
        return all(
            self._read_parts(table, [_TableSegment(p.folder)]).count() == p.rows
            for p in counted_parts
        )

    def read_like(self, name: str, template: DataFrame) -> DataFrame:
        """Read the columns of `template` from a table, or an empty DataFrame if it is missing."""
        return (
            self.read(name).select(template.columns)
            if self.has(name)
            else template.limit(0)
        )

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage writes and commit them atomically if the block exits without an error."""
        version, current_release = self._releases.latest()
        release = Release(
            self,
            version + 1,
            _parse_release_tables(current_release),
            current_release.get("properties", {}),
        )
        yield release
        tables = {name: asdict(table) for name, table in release.tables.items()}
        self._releases.write(
            release.number, {"properties": release.properties, "tables": tables}
        )

    def _table(self, name: str) -> _TableMetadata:
        tables = _parse_release_tables(self._releases.read())
        if name not in tables:
            raise MissingTableError(f"There is no table '{name}' in {self.root}.")
        return tables[name]

    def _location(self, part: _TableSegment) -> str:
        return f"{self.root}/{part.folder}"

    def _read_parts(
        self, table: _TableMetadata, parts: Sequence[_TableSegment]
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)

        def read_segments(*segments: _TableSegment) -> DataFrame:
            folders = [self._location(part) for part in segments]
            return FORMATS[table.file_format].read(self.spark, folders, schema)

        if table.partition_by:
            partition_col = col(table.partition_by)
            visible_dfs = (
                read_segments(part).filter(~partition_col.isin(part.hidden))
                for part in parts
            )
            df = reduce(DataFrame.unionByName, visible_dfs)
        else:
            df = read_segments(*parts)
        if table.key and len(parts) > 1:
            df = latest_per_key(df, table.key, [*table.newest_by, "_release"])
        return df.select(schema.names)


@dataclass
class Release:
    """Uncommitted changes to a store. Different tables may be written concurrently."""

    store: TableStore
    number: int
    tables: dict[str, _TableMetadata]
    properties: dict[str, Any]

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from the new files."""
        table = _TableMetadata(df.schema.jsonValue(), file_format, partition_by)
        table.parts = [self._write(name, table, df)]
        self.tables[name] = table
        return self.store._read_parts(table, table.parts)

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Sequence[str]
    ) -> None:
        """Overwrite the given partitions with `df` without rewriting the other partitions."""
        table = self.tables[name]
        if not table.partition_by:
            raise ValueError(f"The table '{name}' is not partitioned.")
        new_part = self._write(name, table, df)
        new_part.partitions = list(partitions)
        for part in table.parts:
            part.hidden = sorted({*part.hidden, *partitions})
        table.parts = [
            part
            for part in [*table.parts, new_part]
            if part.partitions is None or set(part.partitions) - set(part.hidden)
        ]

    def append(
        self, name: str, df: DataFrame, sorted_by: str | None = None
    ) -> DataFrame:
        """Append `df` to a table and return the appended rows read back from the new files.

        Setting `sorted_by` enables data skipping for range filters on that column.
        """
        metadata = _TableMetadata(
            df.schema.jsonValue(), "sorted_parquet", sorted_by=sorted_by
        )
        return self._add(name, metadata, df)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        remove_if: str | None = None,
    ) -> None:
        """Insert or replace the rows of `df`, which must be unique on `key`.

        `remove_if` names a boolean column that marks keys for deletion; the column itself is not
        stored. Only the changes are written (merge-on-read). Reads select the row with the highest
        `newest_by` values for each key, breaking ties by the latest release.
        The table is sorted by its first key column.
        """
        if remove_if:
            changes = df.withColumn("_removed", col(remove_if)).drop(remove_if)
        else:
            changes = df.withColumn("_removed", lit(False))
        changes = changes.withColumn("_release", lit(self.number).cast("long"))
        metadata = _TableMetadata(
            changes.schema.jsonValue(), "sorted_parquet", sorted_by=key[0]
        )
        metadata.key, metadata.newest_by = list(key), list(newest_by)
        self._add(name, metadata, changes)

    def withdraw(self, name: str) -> None:
        """Drop a table from the release if it exists."""
        self.tables.pop(name, None)

    def _add(self, name: str, metadata: _TableMetadata, df: DataFrame) -> DataFrame:
        table = self.tables.setdefault(name, metadata)
        if table.shape() != metadata.shape():
            raise ValueError(
                f"The table '{name}' is {table.shape()}, not {metadata.shape()}."
            )
        new_part = self._write(name, table, df)
        table.parts.append(new_part)
        while True:
            generation = table.parts[-1].generation
            parts_to_compact = [
                part for part in table.parts if part.generation == generation
            ]
            if len(parts_to_compact) < PARTS_PER_MERGE:
                return self.store._read_parts(table, [new_part])
            compacted_part = self._write(
                name, table, self._merged_rows(table, parts_to_compact)
            )
            compacted_part.generation = generation + 1
            table.parts[-len(parts_to_compact) :] = [compacted_part]

    def _merged_rows(
        self, table: _TableMetadata, parts: Sequence[_TableSegment]
    ) -> DataFrame:
        df = self.store._read_parts(table, parts)
        if table.key and not table.newest_by and len(parts) == len(table.parts):
            # Tombstones can be dropped: no older version remains, and none can arrive late.
            df = df.filter(~col("_removed"))
        if table.sorted_by:
            df = df.repartitionByRange(table.sorted_by, xxhash64(*df.columns))
        return df

    def _write(self, name: str, table: _TableMetadata, df: DataFrame) -> _TableSegment:
        # The random suffix prevents a retry from colliding with files left by a failed attempt.
        part = _TableSegment(f"{name}/{self.number:06d}-{uuid.uuid4().hex[:8]}")
        if table.sorted_by:
            df = df.sortWithinPartitions(table.sorted_by)
        FORMATS[table.file_format].write(
            df, self.store._location(part), table.partition_by
        )
        if table.partition_by:
            # The count reads only file footers. An `Observation` would leave a Spark 4.1 session
            # unable to serialize fitted MLlib models.
            part.rows = self.store._read_parts(table, [part]).count()
        return part
