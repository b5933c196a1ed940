"""Incremental anomaly detection: rescore only changed series, from their earliest changed date."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit, unix_date

from gondola.functions.dates import UNDATED_MONTH, to_month_key
from gondola.operators.joins import (
    BROADCAST_KEY_ROWS,
    broadcast_if_small,
    join_null_safe,
    union_all,
)
from gondola.operators.ordering import top_n_per_group
from gondola.sources.schemas import SERIES_KEYS
from gondola.sources.tables import Table
from gondola.streaming.base import MicroBatch, StreamJob


class RescoringStream(StreamJob):
    """Maintains an observation history partitioned by month and a change log of its anomalies.

    An observation may arrive in any batch and triggers rescoring of its series from that date on.
    Before the last `open_months`, only each series' last `look_back` observations are needed. These
    are stored separately, so the cost per batch doesn't grow with the history. An observation older
    than the open months requires one scan of the older partitions.
    """

    history: Table
    # Sort columns for the observations in a series; the first is the date column.
    order: tuple[str, ...]
    look_back: int
    open_months: int

    def __init__(self, spark: SparkSession, out_dir: str, name: str):
        super().__init__(spark, out_dir)
        self.anomalies = self.change_log(
            name, self._standing, to_month_key(self.order[0])
        )
        self.lead_in = self.table(f"{name}_lead_in")

    @abstractmethod
    def record(self, batch: MicroBatch) -> DataFrame:
        """Idempotently append the batch to the history and return its rows eligible for scoring."""

    def steps(self, history: DataFrame) -> DataFrame:
        """Convert history rows to one row per observation."""
        return history

    @abstractmethod
    def detect(self, observations: DataFrame) -> DataFrame:
        """Return the anomalous observations in the output schema."""

    def apply(self, batch: MicroBatch) -> None:
        incoming_rows = self.record(batch)
        if not batch.is_new_to(self.anomalies):
            return
        changed_series = incoming_rows.groupBy(*SERIES_KEYS).agg(
            F.min(self._day()).alias("first_changed"),
            F.min(self.order[0]).alias("first_dated"),
        )
        try:
            self._rescore(batch, changed_series.persist())
        finally:
            changed_series.unpersist()

    def _day(self) -> Column:
        """Return the observation date as days since the epoch. Null dates sort last."""
        return coalesce(unix_date(self.order[0]), lit(2**31 - 1))

    def _rescore(self, batch: MicroBatch, changed_series: DataFrame) -> None:
        changed_count, first_changed_month = changed_series.agg(
            count("*"), to_month_key(F.min("first_dated"))
        ).first()
        changed_series = broadcast_if_small(
            changed_series.drop("first_dated"), changed_count
        )

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            joined = join_null_safe(df, changed_series, SERIES_KEYS)
            affected_rows = joined.filter(self._day() >= col("first_changed"))
            return affected_rows.drop("first_changed")

        months = self.history.parts()
        start_month = min([first_changed_month, *months[-self.open_months :]])
        recent_history = self.history.read(
            [month for month in months if month >= start_month]
        )
        scoring_input = self._lead_in(start_month).unionByName(recent_history)
        # Above the broadcast limit this would add a shuffle; `filter_affected_rows` drops other series anyway.
        if changed_count <= BROADCAST_KEY_ROWS:
            scoring_input = join_null_safe(
                scoring_input, changed_series, SERIES_KEYS, "left_semi"
            )
        detected_anomalies = self.detect(self.steps(scoring_input))
        changes = [
            filter_affected_rows(detected_anomalies).withColumn("withdrawn", lit(False))
        ]
        if self.anomalies.exists():
            existing_anomalies = self.anomalies.current(
                [month for month in months if month >= first_changed_month]
            )
            changes.append(
                filter_affected_rows(existing_anomalies).withColumn(
                    "withdrawn", lit(True)
                )
            )
        self.anomalies.add(
            union_all(changes).withColumn("batch", lit(batch.number)), batch.notes
        )

    def _standing(self, change_log: DataFrame) -> DataFrame:
        """Return each active anomaly's latest record. Within a batch, detection overrides retraction."""
        latest = top_n_per_group(
            change_log, [*SERIES_KEYS, *self.order], [desc("batch"), asc("withdrawn")]
        )
        return latest.filter("not withdrawn")

    def _lead_in(self, cutoff_month: int) -> DataFrame:
        """Return each series' lookback rows before the cutoff. Only moving it back rescans all older months."""
        older_months = [month for month in self.history.parts() if month < cutoff_month]
        stored_cutoff = self.lead_in.notes().get("before")
        if stored_cutoff is None and not older_months:
            return self.history.read(older_months)
        if stored_cutoff is None or stored_cutoff > cutoff_month:
            df = self.history.read(older_months)
        elif stored_cutoff < cutoff_month:
            new_months = [month for month in older_months if month >= stored_cutoff]
            df = self.lead_in.read().unionByName(self.history.read(new_months))
        else:
            return self.lead_in.read()
        lookback_rows = top_n_per_group(
            self.steps(df), SERIES_KEYS, list(map(desc, self.order)), self.look_back
        )
        return self.lead_in.replace(lookback_rows, {"before": cutoff_month}).read()

    def result(self) -> DataFrame:
        return self.anomalies.current().drop("batch", "withdrawn")
