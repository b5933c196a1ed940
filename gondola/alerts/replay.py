"""Day-by-day replay of the stock-out alert rule over historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    lag,
    lead,
    max_by,
    sequence,
    when,
)

from gondola.alerts.rules import risk_severity
from gondola.sources.schemas import SERIES_KEYS

QUIET, HIGH, CRITICAL = 0, 1, 2


def replay_stockout_alerts(risk_features: DataFrame) -> DataFrame:
    """Count critical, high and newly raised alerts for each store and day with active alerts.

    A snapshot is valid until the next one. To avoid forward-filling every series, only state
    transitions are kept and summed cumulatively per store; date ranges are exploded last.
    """
    snapshots = risk_features.withColumnRenamed("snapshot_date", "day").dropna(
        subset="day"
    )
    severity = risk_severity()
    level = (
        when(severity == "critical", CRITICAL)
        .when(severity == "high", HIGH)
        .otherwise(QUIET)
    )
    current_state = col("now")
    previous_state = col("before")

    def net_change(state: int) -> Column:
        return count_if(current_state == state) - count_if(previous_state == state)

    daily_deltas = (
        snapshots.groupBy(*SERIES_KEYS, "day")
        .agg(max_by(level, "snapshot_id").alias("now"))
        .withColumn(
            "before",
            lag(current_state, 1, QUIET).over(
                Window.partitionBy(*SERIES_KEYS).orderBy("day")
            ),
        )
        .filter(current_state != previous_state)
        .groupBy("store_id", "day")
        .agg(
            net_change(CRITICAL).alias("critical_alerts"),
            net_change(HIGH).alias("high_alerts"),
            count_if(previous_state == QUIET).alias("raised"),
        )
    )

    store_window = Window.partitionBy("store_id").orderBy("day")
    running_totals = {
        name: F.sum(name).over(store_window)
        for name in ("critical_alerts", "high_alerts")
    }
    last_day = snapshots.agg(F.max("day")).scalar()
    new_alerts = when(col("alert_date") == col("day"), col("raised")).otherwise(0)
    return (
        daily_deltas.withColumns(
            running_totals | {"until": date_sub(lead("day").over(store_window), 1)}
        )
        .filter(col("critical_alerts") + col("high_alerts") > 0)
        .withColumn("until", coalesce("until", last_day))
        .withColumn("alert_date", explode(sequence("day", "until")))
        .select(
            "alert_date", "store_id", *running_totals, new_alerts.alias("new_alerts")
        )
    )
