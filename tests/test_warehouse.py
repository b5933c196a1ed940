"""Tests for warehouse builds, resumed runs, data quality checks and business rule edge cases."""

from dataclasses import replace
from datetime import date, datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from gondola.definitions import load_sql_definitions
from gondola.plans.models import MODELS, ModelTables
from gondola.plans.warehouse import Warehouse
from gondola.sources.raw import SourceError
from gondola.warehouse import jobs, quality
from tests.support import (
    arrow_source,
    assert_same_rows,
    day,
    collect_sorted,
    run_sql,
    write_sources,
)


def test_resumed_build_writes_only_missing_tables(
    spark, odd_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), odd_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stop"):
        failing_model = replace(
            MODELS["feat_sales_daily"], transform=Mock(side_effect=OSError("stop"))
        )
        patch.setitem(MODELS, "feat_sales_daily", failing_model)
        warehouse.build(run_id="night")
    assert (
        warehouse.table("fact_sales").exists()
        and not warehouse.table("anomaly_sales").exists()
    )

    warehouse.build(run_id="night")
    statements = load_sql_definitions() | {"dim_products": "SELECT * FROM raw_products"}
    for name in (name for name, model in MODELS.items() if not model.is_view):
        expected = run_sql(odd_dir, statements[name])
        assert_same_rows(spark.table(name).select(*expected.column_names), expected)
        assert warehouse.table(name).version().number == 1


def test_selected_model_is_built_with_dependencies_and_overwritten_on_rerun(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), odd_dir)
    built_models = warehouse.build(["fact_sales"])
    assert built_models == ["stg_products", "stg_sales_transactions", "fact_sales"]
    first_run_df = warehouse["fact_sales"]
    warehouse.build(["fact_sales"])
    assert [path.name for path in tmp_path.iterdir()] == ["fact_sales"]
    assert warehouse.table("fact_sales").version().number == 2
    assert_same_rows(warehouse["fact_sales"], first_run_df)
    with pytest.raises(ValueError, match="unknown models: fact_nothing"):
        warehouse.build(["fact_nothing"])


def test_missing_source_column_fails_build(spark, tmp_path):
    pq.write_table(
        arrow_source("raw_stores", []).drop(["region"]), tmp_path / "raw_stores.parquet"
    )
    with pytest.raises(SourceError, match="raw_stores lacks the columns region"):
        Warehouse(spark, str(tmp_path)).build(["dim_stores"])


def test_quality_report_indicates_whether_all_checks_passed(spark, odd_dir, tmp_path):
    tables = ModelTables(spark, odd_dir)
    passing_checks = [quality.primary_key("stg_stores", "store_id")]
    mixed_checks = [
        quality.foreign_key("stg_store_layout", "store_id", "stg_stores"),
        *passing_checks,
    ]
    assert quality.run_tests(tables, str(tmp_path), passing_checks).all_passed
    report = quality.run_tests(tables, str(tmp_path), mixed_checks)
    assert not report.all_passed
    assert collect_sorted(report.results, "passed") == [
        (False,),
        (False,),
        (True,),
        (True,),
    ]


def test_shelf_status_boundary_values(spark, tmp_path):
    capacities = [None, 0, 19, 20, 200, 201, 320]
    slots = [
        {"store_id": 1, "assigned_sku_id": 1, "capacity_units": size}
        for size in capacities
    ]
    net_zero_sales = [
        {"store_id": 1, "sku_id": 2, "sale_date": day(n), "units_sold": n}
        for n in (-4, 4)
    ]
    data_dir = write_sources(
        tmp_path,
        raw_store_layout=[
            *slots,
            {"store_id": 1, "assigned_sku_id": 2, "capacity_units": 999},
        ],
        raw_sales_transactions=[
            {"store_id": 1, "sku_id": 1, "units_sold": 10},
            *net_zero_sales,
        ],
    )
    efficiency_df = jobs.feat_shelf_efficiency(spark, data_dir)
    assert collect_sorted(
        efficiency_df, "capacity_units", "sales_per_capacity_unit", "shelf_status"
    ) == [
        (None, None, "balanced"),
        (0, None, "balanced"),
        (19, 0.5263, "high_velocity_undersized"),
        (20, 0.5, "balanced"),
        (200, 0.05, "balanced"),
        (201, 0.0498, "underperforming"),
        (320, 0.0313, "underperforming"),
        (999, 0.0, "dead_stock"),
    ]


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_forecast_creation_date_is_independent_of_session_time_zone(
    spark, tmp_path, zone
):
    timestamps = [datetime(2025, 3, 1), datetime(2025, 3, 1, 23, 59, 59)]
    data_dir = write_sources(
        tmp_path, raw_demand_forecasts=[{"created_at": ts} for ts in timestamps]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    staged_df = jobs.stg_demand_forecasts(session, data_dir)
    assert collect_sorted(staged_df, "created_at") == [(date(2025, 3, 1),)] * 2
