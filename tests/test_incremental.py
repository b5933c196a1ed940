"""Tests that incremental job output is unaffected by input order, replays or interruptions."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import date_add, expr, lit

from gondola.definitions import load_sql_definitions
from gondola.incremental import jobs, labels, sales, stockouts
from gondola.incremental.sales_mart import SalesMart
from gondola.plans.models import ModelTables
from gondola.sources.tables import Table
from tests.support import (
    assert_same_rows,
    day,
    collect_sorted,
    count_stored_rows,
    run_sql,
    source_frame,
    write_sources,
)

STATEMENTS = load_sql_definitions()


def test_merge_handles_duplicate_and_out_of_order_corrections(spark, odd_dir, tmp_path):
    tables = ModelTables(spark, odd_dir)
    path = f"{tmp_path}/sales"
    sales_table = sales.create_sales_table(
        tables["stg_sales_transactions"], path, width=500
    )
    base_count = count_stored_rows(tmp_path)
    quarantine = Table(spark, f"{tmp_path}/quarantine")
    for predicate in (
        "arrived_at > '2025-06-15'",
        "file_id % 2 = 0",
        "arrived_at < '2025-06-15'",
    ):
        files_df = tables["raw_sales_files"].filter(predicate)
        sales.apply_corrections(
            sales.open_sales_table(spark, path), quarantine, files_df
        )
    merged_df = sales.read_current_sales(sales_table)
    assert_same_rows(merged_df, run_sql(odd_dir, STATEMENTS["merge_sales_corrections"]))
    assert_same_rows(
        quarantine.read(), run_sql(odd_dir, STATEMENTS["sales_file_rejects"])
    )
    changed_count = merged_df.filter("origin != 'kept'").count()
    merge_count = 3
    assert (
        count_stored_rows(tmp_path / "sales") - base_count
        <= merge_count * changed_count
        < base_count / 10
    )


def test_ongoing_report_does_not_reopen_closed_event(spark, odd_dir, tmp_path):
    reports_df = ModelTables(spark, odd_dir)["fact_stockouts"]
    event_table = stockouts.create_event_table(
        reports_df.filter("not is_ongoing"), str(tmp_path), width=20
    )
    for _ in range(2):
        stockouts.upsert_reports(event_table, reports_df.filter("is_ongoing"))
    assert_same_rows(
        event_table.current(), run_sql(odd_dir, STATEMENTS["merge_stockout_updates"])
    )


def test_refresh_is_idempotent_and_overwrites_only_affected_partitions(
    spark, odd_dir, tmp_path
):
    tables = ModelTables(spark, odd_dir)
    dimensions = tables["dim_stores"], tables["dim_products"]
    late_flag = expr("month(sale_date) <=> 3 and transaction_id % 2 = 0").cast("int")
    load_columns = {
        "load": late_flag + 1,
        "load_date": date_add(lit(day(0)), late_flag),
    }
    fact_df = tables["fact_sales"].withColumns(load_columns)
    interrupted = SalesMart(spark, str(tmp_path))
    interrupted.refresh(fact_df, *dimensions, before=day(1))
    april_files = interrupted.mart.read([2025_04]).inputFiles()
    interrupted.mart.replace_parts = Mock(side_effect=OSError("stop"))
    with pytest.raises(OSError, match="stop"):
        interrupted.refresh(fact_df, *dimensions)

    resumed = SalesMart(spark, str(tmp_path))
    for _ in range(2):
        resumed.refresh(fact_df, *dimensions)
    assert list(resumed.applied_loads()) == ["2025-01-01", "2025-01-02"]
    assert_same_rows(
        resumed.mart.read().drop("last_load"), tables["mart_sales_performance"]
    )
    assert april_files and resumed.mart.read([2025_04]).inputFiles() == april_files


def test_mart_picks_up_appended_rows_even_within_same_load_date(
    spark, odd_rows, tmp_path
):
    rows = sorted(odd_rows["raw_sales_transactions"], key=lambda row: row["load_date"])
    dates = [row["load_date"] for row in rows]
    mid_load_index = next(
        n for n in range(len(rows) // 2, len(rows)) if dates[n] == dates[n - 1]
    )
    for count in (dates.index(dates[len(rows) // 3]), mid_load_index, len(rows)):
        source_tables = odd_rows | {"raw_sales_transactions": rows[:count]}
        data_dir = write_sources(tmp_path / f"source-{count}", **source_tables)
        mart_df = jobs.refresh_sales_performance(spark, data_dir, f"{tmp_path}/mart")
        assert_same_rows(
            mart_df, run_sql(data_dir, STATEMENTS["refresh_sales_performance"])
        )


def test_labels_update_across_months_and_late_snapshots_use_existing_events(
    spark, tmp_path
):
    def make_snapshots(*day_offsets):
        base = {"store_id": 1, "sku_id": 1, "units_on_hand": 5}
        rows = (base | {"snapshot_id": n, "snapshot_date": day(n)} for n in day_offsets)
        return source_frame(spark, "raw_inventory_snapshots", rows)

    def make_events(*day_offsets):
        rows = (
            {"store_id": 1, "sku_id": 1, "stockout_date": day(n)} for n in day_offsets
        )
        return source_frame(spark, "raw_stockout_events", rows)

    table = labels.open_label_table(spark, str(tmp_path))
    labels.build_labels(table, make_snapshots(5, 45, 80, 81, 81), make_events(10))
    february_files = table.read([2025_02]).inputFiles()
    for _ in range(2):
        labels.refresh_labels(
            table, make_snapshots(9, 81, 95), make_events(95), make_events(10, 95)
        )
    assert collect_sorted(
        table.read(), "snapshot_id", "first_label", "stockout_within_14d"
    ) == [
        (5, 1, 1),
        (9, None, 1),
        (45, 0, 0),
        (80, 0, 0),
        (81, 0, 1),
        (95, None, 0),
    ]
    assert february_files and table.read([2025_02]).inputFiles() == february_files
