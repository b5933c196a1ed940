"""Shared source, checkpoint and exactly-once update logic for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gondola.sources.schemas import SOURCE_SCHEMAS, to_ddl
from gondola.sources.tables import ChangeLog, MergeFunction, Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its ID. On restart, Spark replays an unfinished batch with the same ID."""

    rows: DataFrame
    number: int

    @property
    def notes(self) -> dict[str, int]:
        """Metadata that a table must commit with its update to mark this batch as processed."""
        return {"batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        return table.notes().get("batch", -1) < self.number


class StreamJob(ABC):
    """Base class for jobs that stream one source table's Parquet files from a landing directory.

    Output tables and the checkpoint are stored under `out_dir`. Each table records its last
    committed batch ID, so a replayed batch updates only the tables that have not committed it.
    """

    source: str

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    def table(self, name: str, partition_expr: Column | None = None) -> Table:
        return Table(self.spark, f"{self.out_dir}/{name}", partition_expr)

    def change_log(
        self, name: str, merge_fn: MergeFunction, partition_expr: Column | None = None
    ) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.out_dir}/{name}", merge_fn, partition_expr)

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the latest batch."""

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without `trigger_interval`, process available data and stop."""
        reader = self.spark.readStream.schema(to_ddl(SOURCE_SCHEMAS[self.source]))
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            reader.parquet(landing_dir, recursiveFileLookup=True)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(MicroBatch(batch_df, batch_id))
            )
            .option("checkpointLocation", f"{self.out_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_dir: str, max_files: int | None = None) -> None:
        """Process the files that have landed since the last run, then return."""
        self.start(landing_dir, max_files=max_files).awaitTermination()
