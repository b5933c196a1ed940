"""Training datasets: inventory snapshots with stock-out labels, and daily sales with lag features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lag, lit

from gondola.functions.dates import to_month_key
from gondola.operators.intervals import flag_covered_days
from gondola.operators.time_split import TrainTestSplit, split_by_time
from gondola.operators.trailing import trailing_mean
from gondola.plans.models import Tables
from gondola.sources.schemas import SERIES_KEYS
from gondola.sources.tables import Table
from gondola.warehouse.anomalies import daily_sales_window
from gondola.warehouse.features import inventory_risk, with_day_context

HORIZON_DAYS = 14
# Start of the evaluation period for backtests and the seasonal check.
TEST_PERIOD_START = date(2025, 8, 4)

LABEL_COLUMN = "stockout_within_14d"
UNITS_COLUMN = "daily_units_sold"
# Feature columns for the classifiers and the demand models.
STOCKOUT_FEATURES = (
    "units_on_hand",
    "units_in_backroom",
    "days_of_supply",
    "reorder_point",
    "safety_stock",
    "below_reorder_point",
    "insufficient_supply_for_leadtime",
    "low_reliability_supplier",
    "is_perishable",
    "category",
    "reliability_score",
    "lead_time_days_avg",
)
DEMAND_FEATURES = (
    "month",
    "day_of_week",
    "is_weekend",
    "is_december",
    "is_holiday_season",
    "region",
    "foot_traffic_tier",
    "category",
    "is_perishable",
    "units_lag_1d",
    "units_lag_7d",
    "units_rolling_avg_7d",
    "units_rolling_avg_30d",
)


def with_stockout_label(
    snapshots: DataFrame, stockouts: DataFrame, label_col: str = LABEL_COLUMN
) -> DataFrame:
    """Add a label: 1 if the series has a stock-out 1 to 14 days after the snapshot, else 0."""
    label_windows = stockouts.select(
        *SERIES_KEYS,
        date_sub("stockout_date", HORIZON_DAYS).alias("first_day"),
        date_sub("stockout_date", 1).alias("last_day"),
    )
    flagged = flag_covered_days(
        snapshots, "snapshot_date", label_windows, SERIES_KEYS, label_col
    )
    return flagged.withColumn(label_col, col(label_col).cast("int"))


def stockout_rows(tables: Tables) -> DataFrame:
    """Build labelled in-stock snapshots, excluding those where the stock-out has already happened."""
    in_stock = tables["fact_inventory"].filter(~col("is_stocked_out"))
    # Labelling may shuffle, so join the dimensions afterwards to keep the shuffled rows narrow.
    labelled = with_stockout_label(in_stock, tables["fact_stockouts"])
    enriched = inventory_risk(labelled, tables["dim_products"], tables["dim_suppliers"])
    return enriched.select(
        "snapshot_id", *SERIES_KEYS, "snapshot_date", *STOCKOUT_FEATURES, LABEL_COLUMN
    )


def forecast_rows(tables: Tables) -> DataFrame:
    """Build daily sales with lags and rolling means over prior selling days only, to avoid leakage."""
    window = daily_sales_window()
    history_features = {
        "units_lag_1d": lag(UNITS_COLUMN, 1).over(window),
        "units_lag_7d": lag(UNITS_COLUMN, 7).over(window),
        "units_rolling_avg_7d": trailing_mean(UNITS_COLUMN, window, 7),
        "units_rolling_avg_30d": trailing_mean(UNITS_COLUMN, window, 30),
    }
    # Shuffle only four narrow columns for the window, and join the dimensions afterwards.
    daily_sales = tables["feat_sales_daily"].select(
        *SERIES_KEYS, "sale_date", UNITS_COLUMN
    )
    with_history = daily_sales.withColumns(history_features).dropna(
        subset="units_lag_7d"
    )
    enriched = with_day_context(
        with_history, tables["dim_stores"], tables["dim_products"]
    )
    return enriched.select(*daily_sales.columns, *DEMAND_FEATURES)


@dataclass(frozen=True)
class DatasetSpec:
    """A training dataset's builder, columns, chronological order and file sort order."""

    name: str
    rows: Callable[[Tables], DataFrame]
    day: str
    tie_breakers: tuple[str, ...]
    target: str
    features: tuple[str, ...]
    text_features: tuple[str, ...]
    file_order: tuple[str, ...]

    def store(self, tables: Tables, out_dir: str) -> DataFrame:
        """Build the dataset, overwrite its month-partitioned table under `out_dir` and read it back."""
        df = self.rows(tables)
        path = f"{out_dir}/{self.name}_set"
        sort_col, *tie_breakers = self.file_order
        table = Table(
            df.sparkSession, path, to_month_key(self.day), sort_col, tie_breakers
        )
        return table.replace(df).read()

    def split(self, df: DataFrame) -> TrainTestSplit:
        """Split chronologically: the earliest 80% of rows for training, the rest for testing."""
        return split_by_time(df, self.day, self.tie_breakers)

    def describe_sides(self, split: TrainTestSplit) -> DataFrame:
        """Return the row count, date range and target sum of the train and test splits."""
        return split.both.groupBy(lit(self.name).alias("data_set"), "side").agg(
            count("*").alias("row_count"),
            F.min(self.day).alias("first_date"),
            F.max(self.day).alias("last_date"),
            F.sum(self.target).alias("target_sum"),
        )


STOCKOUT_DATASET = DatasetSpec(
    name="stockout",
    rows=stockout_rows,
    day="snapshot_date",
    tie_breakers=("snapshot_id",),
    target=LABEL_COLUMN,
    features=STOCKOUT_FEATURES,
    text_features=("category",),
    # Most features are product attributes, so they compress well when sorted by SKU.
    file_order=("sku_id", "store_id", "snapshot_date"),
)
FORECAST_DATASET = DatasetSpec(
    name="forecast",
    rows=forecast_rows,
    day="sale_date",
    tie_breakers=SERIES_KEYS,
    target=UNITS_COLUMN,
    features=DEMAND_FEATURES,
    text_features=("category", "region", "foot_traffic_tier"),
    file_order=("sale_date",),
)
