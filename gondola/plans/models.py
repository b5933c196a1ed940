"""Registry of warehouse models with their transforms and inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gondola.functions.dates import UNDATED_MONTH
from gondola.sources.raw import read_source
from gondola.sources.schemas import SOURCE_SCHEMAS
from gondola.sources.tables import Table
from gondola.warehouse import anomalies, facts, features, marts, staging

# Source tables and models by name, as provided by ModelTables and Warehouse.
Tables = Mapping[str, DataFrame]

STAGING = "staging"
DIMENSIONS = ("dim_stores", "dim_products", "dim_suppliers")

# Layer -> model name -> (transform function, *input table names).
MODELS_BY_LAYER = {
    STAGING: {
        "stg_stores": (staging.stores, "raw_stores"),
        "stg_products": (staging.unchanged, "raw_products"),
        "stg_suppliers": (staging.suppliers, "raw_suppliers"),
        "stg_promotions": (staging.promotions, "raw_promotions"),
        "stg_store_layout": (staging.unchanged, "raw_store_layout"),
        "stg_stockout_events": (staging.stockout_events, "raw_stockout_events"),
        "stg_inventory_snapshots": (staging.unchanged, "raw_inventory_snapshots"),
        "stg_replenishment_logs": (
            staging.replenishment_logs,
            "raw_replenishment_logs",
        ),
        "stg_sales_transactions": (staging.unchanged, "raw_sales_transactions"),
        "stg_demand_forecasts": (staging.demand_forecasts, "raw_demand_forecasts"),
    },
    "core": {
        "dim_stores": (staging.unchanged, "stg_stores"),
        "dim_products": (staging.unchanged, "stg_products"),
        "dim_suppliers": (staging.unchanged, "stg_suppliers"),
        "fact_sales": (facts.sales, "stg_sales_transactions", "stg_products"),
        "fact_inventory": (facts.inventory, "stg_inventory_snapshots", "stg_products"),
        "fact_replenishment": (
            facts.replenishment,
            "stg_replenishment_logs",
            "stg_products",
            "stg_suppliers",
        ),
        "fact_stockouts": (staging.unchanged, "stg_stockout_events"),
    },
    "features": {
        "feat_sales_daily": (
            features.sales_daily,
            "fact_sales",
            "dim_stores",
            "dim_products",
        ),
        "feat_inventory_risk": (
            features.inventory_risk,
            "fact_inventory",
            "dim_products",
            "dim_suppliers",
        ),
        "feat_replenishment_signals": (
            features.replenishment_signals,
            "fact_replenishment",
        ),
        "feat_shelf_efficiency": (
            features.shelf_efficiency,
            "stg_store_layout",
            "feat_sales_daily",
            "dim_products",
        ),
    },
    "anomalies": {
        "anomaly_sales": (anomalies.sales_anomalies, "feat_sales_daily"),
        "anomaly_inventory": (anomalies.inventory_anomalies, "fact_inventory"),
    },
    "reporting": {
        "mart_sales_performance": (
            marts.sales_performance,
            "fact_sales",
            "dim_stores",
            "dim_products",
        ),
        "mart_inventory_health_summary": (
            marts.inventory_health,
            "fact_inventory",
            "dim_stores",
            "dim_products",
        ),
        "mart_stockout_summary": (
            marts.stockout_summary,
            "fact_stockouts",
            *DIMENSIONS,
        ),
        "mart_replenishment_performance": (
            marts.replenishment_performance,
            "fact_replenishment",
            *DIMENSIONS,
        ),
        "mart_shelf_swap_recommendations": (
            marts.shelf_swaps,
            "feat_shelf_efficiency",
            "fact_sales",
        ),
    },
}
# Models that grow daily, mapped to the date column used to partition them by month.
DATE_COLUMNS = {
    "fact_sales": "sale_date",
    "feat_sales_daily": "sale_date",
    "anomaly_sales": "sale_date",
    "fact_inventory": "snapshot_date",
    "feat_inventory_risk": "snapshot_date",
    "anomaly_inventory": "snapshot_date",
    "fact_replenishment": "replenishment_date",
    "fact_stockouts": "stockout_date",
}
# These models repeat product attributes in every row, so sorting by product improves compression.
SECONDARY_SORT_COLUMNS = dict.fromkeys(
    ("feat_sales_daily", "feat_inventory_risk"), ("sku_id", "store_id")
)


@dataclass(frozen=True)
class Model:
    layer: str
    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    @property
    def is_view(self) -> bool:
        return self.layer == STAGING

    def compute(self, tables: Tables) -> DataFrame:
        return self.transform(*(tables[name] for name in self.inputs))


MODELS = {
    name: Model(layer, transform, tuple(inputs))
    for layer, layer_models in MODELS_BY_LAYER.items()
    for name, (transform, *inputs) in layer_models.items()
}


def with_upstream(names: Iterable[str]) -> set[str]:
    """Return the given model names plus all their upstream models and source tables."""
    required = set(names)
    for name in required & MODELS.keys():
        required |= with_upstream(MODELS[name].inputs)
    return required


def model_table(spark: SparkSession, base_dir: str, name: str) -> Table:
    date_col = DATE_COLUMNS.get(name)
    sort_cols = SECONDARY_SORT_COLUMNS.get(name, ())
    return Table.monthly(spark, f"{base_dir}/{name}", date_col, sort_cols)


def read_recent_months(tables: Tables, name: str, num_months: int) -> DataFrame:
    """Read a model's latest `num_months` monthly partitions, or all rows if it isn't materialized."""
    table = tables.stored(name) if isinstance(tables, ModelTables) else None
    if table is None:
        return tables[name]
    return table.read(
        [month for month in table.parts() if month != UNDATED_MONTH][-num_months:]
    )


class ModelTables(Tables):
    """Name-to-DataFrame mapping of the source tables in `data_dir` and all derived models.

    Models materialized in `data_dir` are read from storage. The rest are lazy plans, which Spark
    prunes to the columns and joins that a job uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._plans: dict[str, DataFrame] = {}

    def stored(self, name: str) -> Table | None:
        """Return the model's materialized table, or None if there isn't one."""
        if MODELS[name].is_view:
            return None
        table = model_table(self.spark, self.data_dir, name)
        return table if table.exists() else None

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._plans:
            return self._plans[name]
        if name in SOURCE_SCHEMAS:
            return self._plans.setdefault(
                name, read_source(self.spark, self.data_dir, name)
            )
        if table := self.stored(name):
            return table.read()
        return self._plans.setdefault(name, MODELS[name].compute(self))

    def __iter__(self) -> Iterator[str]:
        return iter((*SOURCE_SCHEMAS, *MODELS))

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS) + len(MODELS)
