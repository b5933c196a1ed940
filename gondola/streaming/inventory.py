"""Streaming jobs over inventory snapshots: stock-out alerts, risk scores and anomalies."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, isnull, when

from gondola.alerts.rules import RECENT_DAYS, latest_counts, risk_severity
from gondola.functions.dates import to_month_key
from gondola.ml.models import ModelStore
from gondola.ml.stockout import RISK_MODEL
from gondola.plans.models import Tables
from gondola.session import run_concurrently
from gondola.sources.schemas import SERIES_KEYS
from gondola.sources.tables import Table
from gondola.streaming.base import MicroBatch, StreamJob
from gondola.streaming.rescoring import RescoringStream
from gondola.warehouse import facts, features
from gondola.warehouse.anomalies import LOOKBACK_SNAPSHOTS, inventory_anomalies

SNAPSHOT_COLUMNS = ("snapshot_id", "snapshot_date", "units_on_hand")


class LatestSnapshotStream(StreamJob):
    """Maintains one current row per series, derived from its latest snapshot.

    The table is the only state. Each batch appends one row per series it contains, and the latest
    snapshot takes precedence, so late-arriving older snapshots and duplicates have no effect.
    """

    source = "raw_inventory_snapshots"

    def __init__(self, spark: SparkSession, out_dir: str, tables: Tables, name: str):
        super().__init__(spark, out_dir)
        self.tables = tables
        self.assessed = self.change_log(name, latest_counts)
        self.notes = {}

    @abstractmethod
    def assess(self, risk_features: DataFrame) -> DataFrame:
        """Build the output rows from the latest snapshots and their risk features."""

    def apply(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.assessed):
            products = self.tables["dim_products"]
            suppliers = self.tables["dim_suppliers"]
            latest_snapshots = facts.inventory(latest_counts(batch.rows), products)
            risk_features = features.inventory_risk(
                latest_snapshots, products, suppliers
            )
            self.assessed.add(self.assess(risk_features), batch.notes | self.notes)

    def result(self) -> DataFrame:
        return self.assessed.current()


class StockoutRiskStream(LatestSnapshotStream):
    """Raises, updates and clears each series' stock-out alert. A null severity means no alert."""

    def __init__(self, spark: SparkSession, out_dir: str, tables: Tables):
        super().__init__(spark, out_dir, tables, "stockout_risk")

    def assess(self, risk_features: DataFrame) -> DataFrame:
        return risk_features.select(
            *SERIES_KEYS,
            *SNAPSHOT_COLUMNS,
            "days_of_supply",
            risk_severity().alias("severity"),
        )


class RiskScoreStream(LatestSnapshotStream):
    """Scores each series' latest snapshot with the saved random forest; stock-outs score null.

    The model version is stored in the table metadata, so a resumed job stays pinned to it.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, tables: Tables, models: ModelStore
    ):
        super().__init__(spark, out_dir, tables, "risk_scores")
        version = self.assessed.notes().get("model_version") or models.newest_version(
            RISK_MODEL
        )
        self.model = models.load(RISK_MODEL, version)
        self.notes = {"model_version": version}

    def assess(self, risk_features: DataFrame) -> DataFrame:
        score = when(~col("is_stocked_out"), col("score"))
        return self.model.predict(risk_features, "score").select(
            *SERIES_KEYS, *SNAPSHOT_COLUMNS, score.alias("risk_score")
        )


class InventoryAnomalyStream(RescoringStream):
    """Detects anomalous inventory changes, independent of batch boundaries.

    Snapshots that are undated or loaded more than a week late are quarantined with a reason. This
    check depends only on the row itself. All others are deduplicated and added to the history.
    """

    source = "raw_inventory_snapshots"
    order = ("snapshot_date", "snapshot_id")
    look_back = LOOKBACK_SNAPSHOTS
    # A snapshot that is at most a week late belongs to the current or previous month.
    open_months = 2

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir, "inventory_anomalies")
        self.history = self.table("counts", to_month_key("snapshot_date"))
        self.set_aside = self.table("set_aside_counts", to_month_key("load_date"))

    def record(self, batch: MicroBatch) -> DataFrame:
        delay_days = datediff("load_date", "snapshot_date")
        reason = when(isnull("snapshot_date"), "undated").when(
            delay_days > RECENT_DAYS, "too_late"
        )
        valid_snapshots = batch.rows.filter(reason.isNull()).select(
            *SERIES_KEYS, *SNAPSHOT_COLUMNS
        )
        rejected_snapshots = batch.rows.withColumn("reason", reason).dropna(
            subset="reason"
        )
        outputs = {
            self.history: (valid_snapshots, "snapshot_date"),
            self.set_aside: (rejected_snapshots, "load_date"),
        }

        def append_new_rows(table: Table) -> None:
            df, date_col = outputs[table]
            table.append_new(df, ["snapshot_id"], date_col, batch.notes)

        run_concurrently(self.spark, append_new_rows, filter(batch.is_new_to, outputs))
        return valid_snapshots

    def detect(self, observations: DataFrame) -> DataFrame:
        anomalies = inventory_anomalies(observations).filter("is_anomaly")
        return anomalies.drop("prev_units_on_hand", "is_anomaly")
