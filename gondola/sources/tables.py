"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place exposes partial data to readers and leaves it behind if a job fails.
Here every write goes to a new directory and is visible only once a numbered JSON manifest lists it:

    <table>/data-<id>/...           immutable data files written by Spark
    <table>/versions/00000007.json  each partition's directories, the schema and commit metadata

Metadata (`notes`) is committed with the data, so a job can tell exactly which batch or run a table
already contains. A table supports one writer at a time. Nothing is deleted; see `unused_folders`.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from gondola.functions.dates import to_month_key
from gondola.sources.files import HadoopFileSystem

DEFAULT_PARTITION = 0
APPENDS_PER_FOLD = 24
# Parquet v2 uses delta encoding, which stores increasing IDs very compactly.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
TableMetadata = Mapping[str, Any]
MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema, directory-to-partition mapping and commit metadata."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned table with optional partitions that can be read and overwritten independently.

    `part` is the partition expression, such as a row's month. It must produce non-null integers of
    moderate cardinality. Each partition's files are sorted by `sort_column`, then by
    `tie_breakers`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part: Column | None = None,
        sort_column: str | None = None,
        tie_breakers: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._part = part
        self._order = [sort_column, *tie_breakers] if sort_column else []
        self._files = HadoopFileSystem(spark, path)
        self._seen = TableVersion()

    @classmethod
    def monthly(
        cls,
        spark: SparkSession,
        path: str,
        date_col: str | None,
        tie_breakers: Sequence[str] = (),
    ) -> Table:
        """Return a table partitioned by the month of `date_col`, or unpartitioned if it is None.

        Each file then covers only a few days, so date filters can skip files by their statistics.
        """
        return cls(
            spark,
            path,
            to_month_key(date_col) if date_col else None,
            date_col,
            tie_breakers,
        )

    def version(self) -> TableVersion:
        """Return the latest committed version, or version 0 if the table was never written.

        Versions are listed only once, since a long-running stream accumulates thousands of them.
        """
        number = self._seen.number
        if number == 0:
            manifests = self._files.names(f"{self.path}/versions")
            number = int(manifests[-1].removesuffix(".json")) if manifests else 0
        while self._files.exists(self._version_path(number + 1)):
            number += 1
        if number != self._seen.number:
            self._seen = TableVersion(
                **json.loads(self._files.read_text(self._version_path(number)))
            )
        return self._seen

    def exists(self) -> bool:
        return self.version().number > 0

    def notes(self) -> dict[str, Any]:
        return self.version().notes

    def parts(self) -> list[int]:
        return sorted(set(self.version().folders.values()))

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of `rows`."""
        if self._part is None:
            return [DEFAULT_PARTITION]
        return sorted(part for (part,) in rows.select(self._part).distinct().collect())

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, isolated from later writes."""
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        dirs = (
            name
            for name, p in version.folders.items()
            if partitions is None or p in partitions
        )
        return self._read_folders(dirs, StructType.fromJson(version.schema))

    def replace(
        self,
        rows: DataFrame,
        metadata: TableMetadata | None = None,
        expected_rows: int | None = None,
    ) -> Table:
        """Overwrite all data and metadata, failing if the row count differs from `expected_rows`.

        A full overwrite does not shuffle: each task writes its own rows to every partition.
        """
        return self._commit(
            TableVersion(self.version().number),
            rows,
            (),
            metadata,
            expected_rows,
            False,
        )

    def append(self, rows: DataFrame, metadata: TableMetadata | None = None) -> Table:
        return self._commit(self.version(), rows, (), metadata)

    def append_new(
        self,
        rows: DataFrame,
        keys: list[str],
        rising: str,
        metadata: TableMetadata | None = None,
    ) -> Table:
        """Deduplicate `rows` and append those with new keys. Rows sharing a key must be identical.

        `rising` names a non-null column that increases over time. Duplicates share their partition
        and their value in that column, so only files within the incoming range are scanned.
        """
        new_df = rows.distinct()
        if self.exists():
            part = lit(DEFAULT_PARTITION) if self._part is None else self._part
            partitions, low, high = rows.agg(
                collect_set(part), F.min(rising), F.max(rising)
            ).first()
            existing_df = self.read(partitions).filter(col(rising).between(low, high))
            new_df = new_df.join(existing_df, keys, "left_anti")
        return self.append(new_df.select(*rows.columns), metadata)

    def replace_parts(
        self,
        partitions: Collection[int],
        rows: DataFrame,
        metadata: TableMetadata | None = None,
    ) -> Table:
        """Overwrite the given partitions with `rows`. Other partitions keep their files."""
        return self._commit(self.version(), rows, partitions, metadata)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        metadata: TableMetadata | None = None,
        partitions: Collection[int] | None = None,
    ) -> Table:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing rows, changes)`.

        If the table doesn't exist, it is created from `changes`. Pass `partitions` when they can be
        determined more cheaply than by evaluating `changes`.
        """
        if not self.exists():
            return self.replace(changes, metadata)
        partitions = self.parts_of(changes) if partitions is None else partitions
        return self.replace_parts(
            partitions, merge_fn(self.read(partitions), changes), metadata
        )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites and failed writes, for a retention job to delete.

        An in-progress write is indistinguishable from a failed one, so call this between runs.
        """
        referenced = self.version().folders
        referenced_roots = {directory.partition("/")[0] for directory in referenced}
        orphaned = []
        for name in self._files.names(self.path):
            if name in referenced_roots and name not in referenced:
                subdirs = (
                    f"{name}/{part}"
                    for part in self._files.names(f"{self.path}/{name}")
                )
                orphaned += [
                    directory for directory in subdirs if directory not in referenced
                ]
            elif name.startswith("data-") and name not in referenced_roots:
                orphaned.append(name)
        return [f"{self.path}/{directory}" for directory in orphaned]

    def _commit(
        self,
        base: TableVersion,
        rows: DataFrame,
        replaced_partitions: Collection[int],
        metadata: TableMetadata | None,
        expected_rows: int | None = None,
        rebalance: bool = True,
    ) -> Table:
        if any(
            ("/" in directory) != (self._part is not None) for directory in base.folders
        ):
            raise ValueError(
                f"open {self.path} with the parts that it was written with"
            )
        retained = {
            name: p for name, p in base.folders.items() if p not in replaced_partitions
        }
        written = self._write(rows, rebalance)
        if expected_rows is not None:
            actual_rows = self._read_folders(written, rows.schema).count()
            if actual_rows != expected_rows:
                raise ValueError(
                    f"{self.path} would get {actual_rows} rows, not {expected_rows}"
                )
        metadata = base.notes | dict(metadata or {})
        version = TableVersion(
            base.number + 1, rows.schema.jsonValue(), retained | written, metadata
        )
        self._files.create_text(
            self._version_path(version.number), json.dumps(asdict(version))
        )
        return self

    def _read_folders(self, dirs: Iterable[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in dirs)
        )

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:08d}.json"

    def _write(self, rows: DataFrame, rebalance: bool) -> dict[str, int]:
        data_dir = f"data-{uuid.uuid4().hex}"
        target = f"{self.path}/{data_dir}"
        if self._part is None:
            rows.write.options(**PARQUET_OPTIONS).parquet(target)
            return {data_dir: DEFAULT_PARTITION}
        partitioned_df = rows.withColumn("part", self._part)
        if rebalance:
            # Rebalancing coalesces small partitions into few files and splits large ones over tasks.
            partitioned_df = partitioned_df.hint("rebalance", "part")
        sorted_df = partitioned_df.sortWithinPartitions("part", *self._order)
        sorted_df.write.options(**PARQUET_OPTIONS).parquet(target, partitionBy="part")
        partition_dirs = self._files.names(target)
        return {
            f"{data_dir}/{name}": int(name.removeprefix("part="))
            for name in partition_dirs
        }


class ChangeLog(Table):
    """A merge-on-read table: changes are appended, and `merge_fn` applies them at read time.

    An update writes only its own rows. A partition is compacted once it exceeds `APPENDS_PER_FOLD`
    appends. Rows that merge with each other must be in the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: MergeFunction,
        part: Column | None = None,
    ):
        super().__init__(spark, path, part)
        self.fold = merge_fn

    def current(self, partitions: Collection[int] | None = None) -> DataFrame:
        return self.fold(self.read(partitions))

    def add(self, changes: DataFrame, metadata: TableMetadata | None = None) -> None:
        append_counts = Counter(
            self.append(changes, metadata).version().folders.values()
        )
        if to_compact := [
            p for p, count in append_counts.items() if count > APPENDS_PER_FOLD
        ]:
            self.replace_parts(to_compact, self.current(to_compact))


def store(rows: DataFrame, path: str, date_col: str | None = None) -> DataFrame:
    """Overwrite the table at `path` and read it back. Partition by month if `date_col` is given."""
    return Table.monthly(rows.sparkSession, path, date_col).replace(rows).read()
