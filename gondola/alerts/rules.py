"""The five alert rules and their union into a single daily alerts table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, lit, regexp_replace, when

from gondola.functions.text import fill_template, format_fixed_point, format_thousands
from gondola.operators.joins import union_all
from gondola.operators.ordering import top_n_per_group, nulls_last
from gondola.plans.models import Tables, read_recent_months
from gondola.session import checkpoint_frame, run_concurrently
from gondola.sources.schemas import SERIES_KEYS
from gondola.warehouse.features import inventory_risk

RECENT_DAYS = 7
MAX_ANOMALY_ALERTS = 50
SLOTS_PER_STORE = 3

# Ordered from most to least severe.
SEVERITIES = ("critical", "high", "medium", "watch", "low")
TIERS = {
    "stockout_risk": 1,
    "sales_anomaly": 2,
    "inventory_anomaly": 2,
    "shelf_removal_candidate": 3,
    "shelf_expansion_candidate": 3,
}
# Messages shown to store staff, keyed by alert type.
MESSAGE_TEMPLATES = {
    "stockout_risk": (
        "{sku_id} at {store_id}: only {days} days of supply left, below the supplier's typical "
        "lead time. Reorder now."
    ),
    "sales_anomaly": (
        "{sku_id} at {store_id} on {sale_date} 00:00:00: unusual sales {anomaly_type} "
        "(z-score {z})."
    ),
    "inventory_anomaly": (
        "{sku_id} at {store_id} on {snapshot_date} 00:00:00: unexplained inventory {direction} "
        "of {units} units."
    ),
    "shelf_removal_candidate": (
        "{sku_id} at {store_id} ({aisle_name}): occupies {capacity_units} capacity units but "
        "hasn't sold here, despite selling {chainwide} units chainwide. Consider reallocating "
        "this space."
    ),
    "shelf_expansion_candidate": (
        "{sku_id} at {store_id} ({aisle_name}): high sales velocity relative to its "
        "{capacity_units}-unit space ({rate} units sold per capacity unit). Consider expanding "
        "its shelf allocation."
    ),
}


def latest_counts(snapshots: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest `count` inventory snapshots per series. Null dates sort as oldest."""
    return top_n_per_group(
        snapshots, SERIES_KEYS, [desc("snapshot_date"), desc("snapshot_id")], count
    )


def has_insufficient_supply() -> Column:
    """Return a predicate for in-stock products whose days of supply is below the lead time."""
    return ~col("is_stocked_out") & col("insufficient_supply_for_leadtime")


def risk_severity() -> Column:
    """Return a snapshot's severity based on its risk features, or null if it raises no alert."""
    severity = when(col("below_reorder_point"), "critical").otherwise("high")
    return when(has_insufficient_supply(), severity)


def get_at_risk_inventory(tables: Tables) -> DataFrame:
    """Return the latest snapshots that have insufficient supply, with risk features and severity."""
    latest_snapshots = latest_counts(tables["fact_inventory"])
    risk_features = inventory_risk(
        latest_snapshots, tables["dim_products"], tables["dim_suppliers"]
    )
    return risk_features.filter(has_insufficient_supply()).withColumn(
        "severity", risk_severity()
    )


def stockout_risk(tables: Tables) -> DataFrame:
    """Return alerts for products projected to run out before a new order could arrive."""
    message = fill_template(
        MESSAGE_TEMPLATES["stockout_risk"], days=format_fixed_point("days_of_supply", 1)
    )
    return get_at_risk_inventory(tables).select(
        *SERIES_KEYS, "severity", "category", "days_of_supply", message.alias("message")
    )


def _get_latest_anomalies(
    tables: Tables, model: str, date_col: str, *detail_cols: str
) -> DataFrame:
    """Return the latest anomalies with `detail_cols`, which also act as tie-breakers.

    The one-week lookback ends on the last scored date rather than the run date, so only the last
    two months are read. A single pass selects the latest N anomalous and N non-anomalous rows,
    and each task shuffles at most that many.
    """
    detail_cols = (*SERIES_KEYS, *detail_cols)
    scored = read_recent_months(tables, model, 2).select(
        date_col, "is_anomaly", *detail_cols
    )
    sort_order = [desc(date_col), *nulls_last(*detail_cols)]
    latest_rows = checkpoint_frame(
        top_n_per_group(scored, ["is_anomaly"], sort_order, MAX_ANOMALY_ALERTS)
    )
    is_recent = col(date_col) >= date_sub(
        latest_rows.agg(F.max(date_col)).scalar(), RECENT_DAYS
    )
    return latest_rows.filter(col("is_anomaly") & is_recent).withColumn(
        "severity", lit("watch")
    )


def sales_anomaly(tables: Tables) -> DataFrame:
    """Return alerts for the latest sales spikes and drops in the last week of data."""
    anomalies = _get_latest_anomalies(
        tables, "anomaly_sales", "sale_date", "anomaly_type", "z_score"
    )
    message = fill_template(
        MESSAGE_TEMPLATES["sales_anomaly"], z=format_fixed_point("z_score", 1)
    )
    return anomalies.select(
        *SERIES_KEYS,
        "sale_date",
        "severity",
        "anomaly_type",
        "z_score",
        message.alias("message"),
    )


def inventory_anomaly(tables: Tables) -> DataFrame:
    """Return alerts for the latest unexplained inventory changes in the last week of data."""
    change_col = "day_over_day_change"
    anomalies = _get_latest_anomalies(
        tables, "anomaly_inventory", "snapshot_date", "snapshot_id", change_col
    )
    direction = when(col(change_col) < 0, "drop").otherwise("spike")
    message = fill_template(
        MESSAGE_TEMPLATES["inventory_anomaly"],
        direction=direction,
        units=F.abs(change_col),
    )
    return anomalies.select(
        *SERIES_KEYS, "snapshot_date", "severity", change_col, message.alias("message")
    )


def _get_top_slots(
    tables: Tables, recommendation_type: str, sort_col: str, severity: str
) -> DataFrame:
    slots = tables["mart_shelf_swap_recommendations"].filter(
        col("recommendation_type") == recommendation_type
    )
    sort_order = [
        desc(sort_col),
        *nulls_last("sku_id", "slot_id", "aisle_name", "capacity_units"),
    ]
    top_slots = top_n_per_group(slots, ["store_id"], sort_order, SLOTS_PER_STORE)
    return top_slots.withColumn("severity", lit(severity))


def shelf_removal(tables: Tables) -> DataFrame:
    """Return alerts for each store's largest slots whose products sell only in other stores."""
    metric_col = "evidence_chainwide_units"
    message = fill_template(
        MESSAGE_TEMPLATES["shelf_removal_candidate"],
        chainwide=format_thousands(metric_col),
    )
    return _get_top_slots(tables, "removal_candidate", "capacity_units", "low").select(
        *SERIES_KEYS,
        "slot_id",
        "severity",
        "capacity_units",
        metric_col,
        message.alias("message"),
    )


def shelf_expansion(tables: Tables) -> DataFrame:
    """Return alerts for each store's top expansion candidates by sales per capacity unit."""
    metric_col = "sales_per_capacity_unit"
    rate = regexp_replace(format_fixed_point(metric_col, 2), "0$", "")
    message = fill_template(MESSAGE_TEMPLATES["shelf_expansion_candidate"], rate=rate)
    return _get_top_slots(tables, "expansion_candidate", metric_col, "medium").select(
        *SERIES_KEYS,
        "slot_id",
        "severity",
        "capacity_units",
        metric_col,
        message.alias("message"),
    )


RULES = {
    "stockout_risk": stockout_risk,
    "sales_anomaly": sales_anomaly,
    "inventory_anomaly": inventory_anomaly,
    "shelf_removal_candidate": shelf_removal,
    "shelf_expansion_candidate": shelf_expansion,
}


def build_all_alerts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Union the alerts from all rules without deduplicating; a store and SKU may have several."""

    def apply_rule(alert_type: str) -> DataFrame:
        return RULES[alert_type](tables).withColumn("alert_type", lit(alert_type))

    alerts = union_all(run_concurrently(spark, apply_rule, RULES))
    return checkpoint_frame(
        alerts.select("alert_type", "severity", *SERIES_KEYS, "category", "message")
    )
