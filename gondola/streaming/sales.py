"""Streaming jobs over sales transactions and store sales files.

Transactions can arrive months late and must still be counted, so a watermark could never evict
state. These jobs therefore keep their state in tables and append only each batch's changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from gondola.functions.dates import to_month_key
from gondola.functions.numbers import ratio
from gondola.plans.models import Tables
from gondola.session import run_concurrently
from gondola.sources import sales_files
from gondola.sources.schemas import SERIES_KEYS
from gondola.streaming.base import MicroBatch, StreamJob
from gondola.streaming.rescoring import RescoringStream
from gondola.warehouse import facts
from gondola.warehouse.anomalies import HISTORY_ROWS, sales_anomalies

DAILY_KEYS = (*SERIES_KEYS, "sale_date")


class FactSalesStream(StreamJob):
    """Appends deduplicated transactions, with their gross margin, to the sales fact table.

    A resent transaction is an exact duplicate, including its load date, so deduplication checks
    only the stored rows for the batch's load dates rather than the full history.
    """

    source = "raw_sales_transactions"

    def __init__(self, spark: SparkSession, out_dir: str, tables: Tables):
        super().__init__(spark, out_dir)
        self.tables = tables
        self.fact = self.table("fact_sales", to_month_key("load_date"))

    def apply(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.fact):
            transactions = facts.sales(
                batch.rows, self.tables["dim_products"], "load_date"
            )
            self.fact.append_new(
                transactions, ["transaction_id"], "load_date", batch.notes
            )

    def result(self) -> DataFrame:
        return self.fact.read().drop("load_date")


def _sum_per_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DAILY_KEYS).agg(
        *(F.sum(name).alias(name) for name in rows.drop(*DAILY_KEYS).columns)
    )


class SalesDailyStream(StreamJob):
    """Maintains daily sales per store and SKU. Late transactions update their sale date's totals."""

    source = "raw_sales_transactions"
    # Store only additive measures, so each batch can append its partial sums.
    amounts = {
        "daily_units_sold": "units_sold",
        "daily_revenue": "revenue",
        "price_sum": "unit_price_actual",
        "priced_lines": "if(unit_price_actual is null, 0, 1)",
        "promoted_lines": "if(is_promoted, 1, 0)",
    }

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.daily = self.change_log(
            "sales_daily", _sum_per_day, to_month_key("sale_date")
        )

    def apply(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.daily):
            measures = (F.expr(expr).alias(name) for name, expr in self.amounts.items())
            self.daily.add(
                _sum_per_day(batch.rows.select(*DAILY_KEYS, *measures)), batch.notes
            )

    def result(self) -> DataFrame:
        return self.daily.current().select(
            *DAILY_KEYS,
            "daily_units_sold",
            "daily_revenue",
            ratio("price_sum", "priced_lines").alias("avg_price"),
            (col("promoted_lines") > 0).cast("int").alias("was_promoted"),
        )


class SalesAnomalyStream(RescoringStream):
    """Detects sales spikes and drops, and updates or retracts them when late data arrives."""

    source = "raw_sales_transactions"
    order = ("sale_date",)
    look_back = HISTORY_ROWS
    # Late-arriving transactions are rarely older than this.
    open_months = 8

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir, "sales_anomalies")
        self.history = self.change_log(
            "daily_units", _sum_per_day, to_month_key("sale_date")
        )

    def record(self, batch: MicroBatch) -> DataFrame:
        transactions = batch.rows.select(
            *DAILY_KEYS, col("units_sold").alias("daily_units_sold")
        )
        if batch.is_new_to(self.history):
            self.history.add(_sum_per_day(transactions), batch.notes)
        return transactions

    def steps(self, history: DataFrame) -> DataFrame:
        # Repartition by series so the aggregation and the downstream windows share one shuffle.
        return _sum_per_day(history.repartition(*SERIES_KEYS))

    def detect(self, observations: DataFrame) -> DataFrame:
        anomalies = sales_anomalies(observations).filter("is_anomaly")
        return anomalies.select(
            *DAILY_KEYS, "daily_units_sold", "z_score", "anomaly_type"
        )


class SalesFileStream(StreamJob):
    """Loads each CSV sales file once, quarantines invalid lines and records the file in a ledger."""

    source = "raw_sales_files"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.lines = self.table("sales_file_lines")
        self.quarantine = self.table("sales_file_quarantine")
        self.ledger = self.table("sales_file_ledger")

    def apply(self, batch: MicroBatch) -> None:
        if not batch.is_new_to(self.ledger):
            return
        files = batch.rows.dropDuplicates(["file_id"])
        if self.ledger.exists():
            files = files.join(self.ledger.read(), "file_id", "left_anti")
        validated = sales_files.validate_lines(files).persist()
        try:
            self._load(batch, files, validated)
        finally:
            validated.unpersist()

    def _load(self, batch: MicroBatch, files: DataFrame, validated: DataFrame) -> None:
        outputs = {
            self.lines: sales_files.accepted_lines(validated).select(
                *sales_files.LOADED_COLUMNS
            ),
            self.quarantine: sales_files.rejected_lines(validated),
        }
        pending_tables = filter(batch.is_new_to, outputs)
        run_concurrently(
            self.spark,
            lambda table: table.append(outputs[table], batch.notes),
            pending_tables,
        )
        # Write the ledger last so it only lists fully loaded files.
        self.ledger.append(_ledger_entries(files, validated), batch.notes)

    def result(self) -> DataFrame:
        return self.ledger.read()


def _ledger_entries(files: DataFrame, validated: DataFrame) -> DataFrame:
    is_accepted = col("reason").isNull()
    totals = validated.groupBy("file_id").agg(
        count_if(is_accepted).alias("accepted_lines"),
        count_if(~is_accepted).alias("rejected_lines"),
        *(
            F.sum(when(is_accepted, col(name))).alias(name)
            for name in ("units_sold", "revenue")
        ),
    )
    return (
        files.select("file_id", "file_name").join(totals, "file_id", "left").fillna(0)
    )
