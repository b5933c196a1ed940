"""Alert jobs over the source tables and any built models in `data_dir`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gondola.alerts import rules
from gondola.alerts.log import (
    CRITICAL_PREVIEW_LIMIT,
    count_alerts,
    get_top_critical_alerts,
    raise_alerts,
)
from gondola.alerts.replay import replay_stockout_alerts
from gondola.plans.models import ModelTables
from gondola.session import resolve_output_dir

# The timestamp only labels a run. A fixed default keeps runs reproducible when none is given.
DEFAULT_RUN_TIMESTAMP = datetime(2026, 1, 1, 6, 0, 0)


def daily_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stamp: datetime = DEFAULT_RUN_TIMESTAMP,
) -> DataFrame:
    """Write the day's prioritised alert log to `alert_logs` in `out_dir` and return its rows."""
    log_dir = f"{resolve_output_dir(spark, out_dir)}/alert_logs"
    return raise_alerts(spark, ModelTables(spark, data_dir), log_dir, stamp)


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts a run would raise and the stores affected, without writing a log."""
    return count_alerts(rules.build_all_alerts(spark, ModelTables(spark, data_dir)))


def top_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day's first five critical alerts in log order."""
    return get_top_critical_alerts(
        alerts_stockout_risk(spark, data_dir), CRITICAL_PREVIEW_LIMIT
    )


def alerts_stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-stock products whose latest days of supply is below the supplier's lead time."""
    return rules.stockout_risk(ModelTables(spark, data_dir))


def alerts_sales_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent sales spikes and drops in the last week of data."""
    return rules.sales_anomaly(ModelTables(spark, data_dir))


def alerts_inventory_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent unexplained inventory changes in the last week of data."""
    return rules.inventory_anomaly(ModelTables(spark, data_dir))


def alerts_shelf_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's three largest slots whose products sell only in other stores."""
    return rules.shelf_removal(ModelTables(spark, data_dir))


def alerts_shelf_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top three expansion candidates by sales per capacity unit."""
    return rules.shelf_expansion(ModelTables(spark, data_dir))


def stockout_alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and new stock-out alerts per store and day over the full history."""
    return replay_stockout_alerts(ModelTables(spark, data_dir)["feat_inventory_risk"])
