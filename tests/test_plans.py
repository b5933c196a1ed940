"""Tests for query plan properties that affect scalability."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import date_add

from gondola.cli import JOBS
from gondola.ml.datasets import (
    FORECAST_DATASET,
    LABEL_COLUMN,
    STOCKOUT_DATASET,
    with_stockout_label,
)
from gondola.operators.joins import lookup
from gondola.plans.models import DATE_COLUMNS, MODELS, ModelTables, model_table
from tests.support import (
    assert_same_rows,
    data_folder,
    count_scanned_rows,
    count_shuffled_rows,
)

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|SinglePartition"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_models_avoid_cross_joins_python_udfs_and_single_partitions(
    spark, odd_dir, plan_of
):
    tables = ModelTables(spark, odd_dir)
    dfs = {name: tables[name] for name in MODELS}
    dfs |= {
        dataset.name: dataset.rows(tables)
        for dataset in (STOCKOUT_DATASET, FORECAST_DATASET)
    }
    assert [
        name for name, df in dfs.items() if UNSCALABLE_PLAN_PATTERN.search(plan_of(df))
    ] == []


def test_dimension_tables_are_broadcast_only_below_threshold(spark, odd_dir, plan_of):
    assert "BroadcastHashJoin" in plan_of(
        ModelTables(spark, odd_dir)["feat_inventory_risk"]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    assert "Broadcast" not in plan_of(
        ModelTables(session, odd_dir)["feat_inventory_risk"]
    )


def test_unused_joins_and_columns_are_pruned(spark, odd_dir, plan_of):
    plan = plan_of(ModelTables(spark, odd_dir)["anomaly_sales"])
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<store_id:bigint,sku_id:bigint,sale_date:date,units_sold:bigint>"
    ]
    assert len(re.findall(r"^\(\d+\) Sort$", plan, re.MULTILINE)) == 1


def test_latest_snapshots_are_selected_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        JOBS["alerts_stockout_risk"](spark, odd_dir)
    )


def test_backtest_date_filter_is_pushed_down(spark, odd_dir, plan_of):
    plan = plan_of(JOBS["backtest_catchable_events"](spark, odd_dir))
    for column in ("snapshot_date", "stockout_date"):
        assert f"GreaterThanOrEqual({column},2025-08-04)" in plan


def test_date_filters_on_stored_dataset_scan_only_matching_months(spark, tmp_path):
    stored_df = FORECAST_DATASET.store(
        ModelTables(spark, data_folder("sf0.001")), str(tmp_path)
    )
    august_count = stored_df.where("trunc(sale_date, 'month') = '2025-08-01'").count()
    since_august_count = stored_df.where("sale_date >= '2025-08-01'").count()
    assert (
        0
        < count_scanned_rows(stored_df.where("sale_date <=> date'2025-08-04'"))
        <= august_count
    )
    assert (
        august_count
        < count_scanned_rows(stored_df.where("sale_date >= '2025-08-04'"))
        <= since_august_count
    )
    assert (
        count_scanned_rows(FORECAST_DATASET.split(stored_df).test)
        < 0.3 * stored_df.count()
    )


@pytest.mark.parametrize("name", ["feat_sales_daily", "feat_inventory_risk"])
def test_feature_files_are_sorted_by_date_sku_and_store(spark, odd_dir, tmp_path, name):
    df = ModelTables(spark, odd_dir)[name]
    stored_df = model_table(spark, str(tmp_path), name).replace(df).read()
    assert_same_rows(stored_df, df)
    sort_columns = [DATE_COLUMNS[name], "sku_id", "store_id"]
    for path in tmp_path.rglob("*.parquet"):
        keys = pq.read_table(path, columns=sort_columns)
        sort_order = [(key, "ascending") for key in sort_columns]
        assert keys.equals(keys.sort_by(sort_order, null_placement="at_start"))


def test_training_files_are_partitioned_and_sorted_by_sku_store_and_date(
    spark, odd_dir, tmp_path
):
    tables = ModelTables(spark, odd_dir)
    assert_same_rows(
        STOCKOUT_DATASET.store(tables, str(tmp_path)), STOCKOUT_DATASET.rows(tables)
    )
    sort_columns = ["sku_id", "store_id", "snapshot_date"]
    paths = list(tmp_path.rglob("*.parquet"))
    assert len({path.parent for path in paths}) > 1
    for path in paths:
        keys = pq.read_table(path, columns=sort_columns)
        sort_order = [(key, "ascending") for key in sort_columns]
        assert keys.equals(keys.sort_by(sort_order, null_placement="at_start"))


def test_snapshots_far_from_any_stockout_are_labelled_without_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    snapshots_df = session.range(20_000).selectExpr(
        "id % 10 as store_id",
        "id div 10 % 10 as sku_id",
        "date'2025-01-01' + int(id div 100) as snapshot_date",
    )
    stockouts_df = snapshots_df.where("snapshot_date = '2025-04-01'")
    stockouts_df = stockouts_df.withColumnRenamed("snapshot_date", "stockout_date")
    labelled_df = with_stockout_label(snapshots_df, stockouts_df)
    assert dict(labelled_df.groupBy(LABEL_COLUMN).count().collect()) == {
        0: 18_600,
        1: 1400,
    }
    assert 1400 <= count_shuffled_rows(labelled_df) < 2500


@pytest.fixture
def busy_series(spark):
    """Return a skewed DataFrame in a session with auto-broadcast disabled and a low skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session.range(40_000, numPartitions=8).selectExpr(
        "id",
        "id div 39999 as store_id",
        "if(id % 50 = 0, id, 7) as sku_id",
        "date'2025-01-09' + int(id % 2) as snapshot_date",
    )


def test_lookup_uses_skew_join_when_broadcast_is_disabled(busy_series, plan_of):
    products_df = busy_series.sparkSession.range(1000).selectExpr(
        "id + 1 as sku_id", "1 as aisle"
    )
    joined_df = lookup(busy_series, products_df, "sku_id", "aisle")
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in plan_of(joined_df)


def test_stockout_labelling_uses_skew_join(busy_series, plan_of):
    stockouts_df = busy_series.withColumn("stockout_date", date_add("snapshot_date", 3))
    labelled_df = with_stockout_label(busy_series, stockouts_df)
    assert [row[LABEL_COLUMN] for row in labelled_df.collect()] == [1] * 40_000
    assert "skew=true" in plan_of(labelled_df)
