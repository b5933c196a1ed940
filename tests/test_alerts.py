"""Tests for the alert rules, alert log and digest."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from gondola.alerts import jobs, rules
from gondola.alerts.digest import write_digest
from gondola.alerts.log import ALERT_SCHEMA, AlertLog
from gondola.session import small_frame
from tests.support import assert_same_rows, day, collect_sorted, write_sources

RUN_TIMESTAMP = datetime(2026, 3, 2, 6, 0, 0)


def alerts_frame(spark, **severity_counts):
    rows = [
        ("stockout_risk", severity, 1, i, None, f"note {i}", None)
        for severity, count in severity_counts.items()
        for i in range(count)
    ]
    return small_frame(spark, rows, ALERT_SCHEMA)


def test_stockout_risk_uses_only_latest_snapshot(spark, tmp_path):
    snapshots = [
        (1, 1, day(1), 5, 1.0),
        (2, 1, day(2), 5, None),
        (3, 2, day(2), 0, 0.0),
        (4, 2, None, 5, 1.0),
        (5, None, day(1), 5, 9.0),
        (6, None, day(1), 5, 2.25),
    ]
    columns = (
        "snapshot_id",
        "store_id",
        "snapshot_date",
        "units_on_hand",
        "days_of_supply",
    )
    data_dir = write_sources(
        tmp_path,
        raw_inventory_snapshots=[
            dict(zip(columns, row, strict=True), sku_id=7) for row in snapshots
        ],
        raw_products=[{"sku_id": 7, "supplier_id": 1}],
        raw_suppliers=[{"supplier_id": 1, "lead_time_days_avg": 3}],
    )
    (alert,) = jobs.alerts_stockout_risk(spark, data_dir).collect()
    assert alert.severity == "high"
    assert alert.message.startswith("7 at None: only 2.2 days of supply left")


def test_anomaly_alerts_keep_latest_rows_from_last_scored_week(spark):
    def collect_alerts(rows):
        scored_df = small_frame(
            spark, rows, "sale_date date, store_id bigint, is_anomaly boolean"
        )
        scored_df = scored_df.selectExpr(
            "*", "1L as sku_id", "'drop' as anomaly_type", "-4D as z_score"
        )
        return collect_sorted(
            rules.sales_anomaly({"anomaly_sales": scored_df}), "sale_date", "store_id"
        )

    no_anomaly_on_last_day = [
        (day(10), 1, False),
        (day(3), 1, True),
        (day(2), 1, True),
        (None, 1, True),
    ]
    assert collect_alerts(no_anomaly_on_last_day) == [(day(3), 1)]
    over_alert_limit = [
        (day(offset), store, True) for offset in (8, 9) for store in [None, *range(39)]
    ]
    expected = [(day(8), store) for store in range(10)] + [
        (day(9), s) for s in [None, *range(39)]
    ]
    assert collect_alerts(over_alert_limit) == expected


def test_alert_log_is_sorted_and_rerun_is_idempotent(spark, odd_dir, tmp_path):
    logged_df = jobs.daily_alerts(spark, odd_dir, str(tmp_path), RUN_TIMESTAMP)
    assert_same_rows(
        jobs.daily_alerts(spark, odd_dir, str(tmp_path), RUN_TIMESTAMP), logged_df
    )
    (log_dir,) = (tmp_path / "alert_logs").iterdir()
    assert log_dir.name == "alerts_20260302_060000.csv"
    sort_keys = []
    for part_path in sorted(log_dir.glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            for row in csv.DictReader(csv_file):
                ids = (float(row[key] or "inf") for key in ("store_id", "sku_id"))
                sort_keys.append((rules.SEVERITIES.index(row["severity"]), *ids))
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == logged_df.count()


def test_digest_covers_only_latest_complete_run(spark, tmp_path):
    log = AlertLog(spark, f"{tmp_path}/alert_logs")
    with pytest.raises(FileNotFoundError):
        log.newest_run()
    log.write(alerts_frame(spark, low=1200, watch=12, critical=12), RUN_TIMESTAMP)
    log.write(alerts_frame(spark, high=1), RUN_TIMESTAMP.replace(day=1))
    Path(log.path(RUN_TIMESTAMP.replace(day=3))).mkdir()

    digest = write_digest(spark, log.folder, str(tmp_path))
    assert digest.subject == "Alerts — 12 critical, 1224 total"
    assert digest.lines == (
        "Daily Alert Digest",
        "Run: 2026-03-02 06:00:00",
        "",
        "Summary:",
        "  LOW: 1,200",
        "  CRITICAL: 12",
        "  WATCH: 12",
        "",
        "Top 10 critical alerts:",
        *(f"  - note {i}" for i in range(10)),
        "",
        "Full detail: 1,224 total alerts in alert_logs/alerts_20260302_060000.csv",
    )
    assert (tmp_path / "digest_20260302_060000.txt").read_text(
        encoding="utf-8"
    ) == digest.text()


def test_run_without_alerts_writes_log_and_digest(spark, tmp_path):
    AlertLog(spark, str(tmp_path)).write(alerts_frame(spark), RUN_TIMESTAMP)
    digest = write_digest(spark, str(tmp_path), str(tmp_path))
    assert digest.subject == "Alerts — 0 critical, 0 total"
