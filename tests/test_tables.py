"""Tests for table storage and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gondola.session import resolve_output_dir, get_shared_dir, small_frame
from gondola.sources.tables import ChangeLog, Table
from tests.support import collect_sorted


def frame(spark, *rows):
    return small_frame(spark, rows, "shelf int, id int")


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(spark, f"{tmp_path}/with space/table", col("shelf"))
    return partitioned_table.replace(frame(spark, (10, 1), (20, 2)), {"load": 1})


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(9).selectExpr(
        "10 as shelf", "if(id < 8, 0, raise_error('stop')) as id"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df, {"load": 2})
    assert (collect_sorted(table.read()), table.notes()) == (
        [(10, 1), (20, 2)],
        {"load": 1},
    )


def test_replace_preserves_snapshot_isolation_for_readers(spark, table):
    snapshot_df = table.read()
    table.replace(frame(spark, (30, 3)))
    assert collect_sorted(snapshot_df) == [(10, 1), (20, 2)]
    assert (collect_sorted(table.read()), table.notes()) == ([(30, 3)], {})
    (unused_dir,) = table.unused_folders()
    assert all(Path(unused_dir).name in path for path in snapshot_df.inputFiles())


def test_replace_writes_sorted_partitions_without_shuffle(spark, tmp_path):
    df = spark.range(0, 100, numPartitions=2).selectExpr(
        "int(id % 2) as shelf", "-id as id"
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    previous_job_ids = set(get_job_ids())
    table = Table(spark, str(tmp_path), col("shelf"), "id").replace(df)
    assert len(set(get_job_ids()) - previous_job_ids) == 1
    assert collect_sorted(table.read([1])) == collect_sorted(df.filter("shelf = 1"))
    for path in table.read().inputFiles():
        ids = [row.id for row in spark.read.parquet(path).collect()]
        assert ids == sorted(ids)


@pytest.mark.parametrize("divided", [False, True])
def test_sequential_ids_compress_to_under_half_a_byte_each(spark, tmp_path, divided):
    df = spark.range(0, 200_000, numPartitions=1)
    partition_expr = expr("int(id div 100000)") if divided else None
    stored_df = Table(spark, str(tmp_path), partition_expr, "id").replace(df).read()
    assert (stored_df.count(), df.exceptAll(stored_df).count()) == (200_000, 0)
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 100_000


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read([20]).inputFiles()
    table.merge(
        frame(spark, (10, 5), (30, 6)), lambda old, new: old.union(new), {"more": 1}
    )
    assert collect_sorted(table.read()) == [(10, 1), (10, 5), (20, 2), (30, 6)]
    assert table.read([20]).inputFiles() == unaffected_files
    assert table.notes() == {"load": 1, "more": 1}
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=10"]


def test_unpartitioned_append_to_partitioned_table_raises(spark, table):
    with pytest.raises(ValueError, match="with the parts"):
        Table(spark, table.path).append(frame(spark, (10, 3)))


def test_replacing_partitions_with_no_rows_drops_them(spark, table):
    assert table.replace_parts([10], frame(spark)).parts() == [20]
    empty_df = table.replace_parts([20], frame(spark)).read()
    assert (empty_df.columns, empty_df.count()) == (["shelf", "id"], 0)


def test_append_new_skips_existing_keys_and_duplicates(spark, table):
    table.append_new(frame(spark, (10, 1), (10, 3), (10, 3)), ["id"], rising="id")
    assert collect_sorted(table.read()) == [(10, 1), (10, 3), (20, 2)]


def test_change_log_compacts_partition_at_append_threshold(
    spark, tmp_path, monkeypatch
):
    def get_max_id_per_shelf(df):
        return df.groupBy("shelf").agg(F.max("id").alias("id"))

    monkeypatch.setattr("gondola.sources.tables.APPENDS_PER_FOLD", 2)
    log = ChangeLog(spark, str(tmp_path), get_max_id_per_shelf, col("shelf"))
    log.add(frame(spark, (10, 1), (20, 2)))
    log.add(frame(spark, (10, 5), (20, 3)))
    log.add(frame(spark, (10, 4)), {"batch": 2})
    assert collect_sorted(log.read()) == [(10, 5), (20, 2), (20, 3)]
    assert (collect_sorted(log.current()), log.notes()) == (
        [(10, 5), (20, 3)],
        {"batch": 2},
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_default_output_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
