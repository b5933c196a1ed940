"""Tests comparing order-dependent operators with brute-force implementations."""

import math
import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lag, lit, spark_partition_id

from gondola.operators.ordering import nulls_last, running_total, explode_duplicates
from gondola.operators.time_split import split_by_time
from gondola.operators.trailing import (
    apply_trailing_window,
    trailing_mean,
    with_trailing_z_score,
)
from gondola.session import small_frame
from gondola.warehouse.anomalies import inventory_anomalies
from tests.support import assert_same_rows, day, collect_sorted, source_frame


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_running_total_across_partitions(spark):
    rng = random.Random(1)
    group_sizes = {1: 300, None: 40, 2: 1}
    weights = {
        key: [rng.randrange(5) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [
        (key, i, weight) for key in weights for i, weight in enumerate(weights[key])
    ]
    rng.shuffle(rows)
    df = small_frame(spark, rows, "key int, place int, weight bigint")
    totals = running_total(df, ["key"], ["place"], "weight").collect()
    assert len(totals) == len(rows)
    for row in totals:
        assert row.before == sum(weights[row.key][: row.place])
        assert row.total == sum(weights[row.key])


def test_explode_duplicates_distributes_rows_across_partitions(spark):
    duplicate_counts = [("none", 0), ("few", 10), ("many", 1001)]
    df = small_frame(spark, duplicate_counts, "name string, copies bigint")
    exploded_df = explode_duplicates(df, block_rows=10)
    assert collect_sorted(exploded_df) == [("few", n) for n in range(10)] + [
        ("many", n) for n in range(1001)
    ]
    assert max_partition_rows(exploded_df) < 500


def score(spark, values, size):
    rows = ((0, step, value) for step, value in enumerate(values))
    df = small_frame(spark, rows, "key int, step int, x bigint")
    window = Window.partitionBy("key").orderBy("step")
    df = df.withColumn("mean", trailing_mean("x", window, size))
    return with_trailing_z_score(df, "x", window, size, 3).orderBy("step").collect()


@pytest.mark.parametrize("outlier", [90, 1_000_001, -4_006_381_333_931, 10**15])
def test_trailing_statistics_stay_exact_after_any_outlier(spark, outlier):
    rng = random.Random(2)
    values = [rng.choice([None, -1, 3, 4, 5, 5, outlier]) for _ in range(80)]
    values += [outlier] * 8 + [outlier + 1] * 2 + [None] * 7 + [5] * 9 + [6, 4]
    for row in score(spark, values, size=6):
        history = [
            Fraction(x)
            for x in values[max(row.step - 6, 0) : row.step]
            if x is not None
        ]
        mean = statistics.mean(history) if history else None
        variance = statistics.variance(history) if len(history) > 1 else None
        assert row.mean == row.trailing_mean == pytest.approx(mean and float(mean))
        assert row.trailing_std == pytest.approx(variance and math.sqrt(variance))
        if not variance:
            assert (row.z_score, row.is_anomaly) == (None, False)
        elif row.x is None:
            assert (row.z_score, row.is_anomaly) == (None, None)
        else:
            assert row.z_score == pytest.approx((row.x - mean) / math.sqrt(variance))
            assert row.is_anomaly == ((row.x - mean) ** 2 > 9 * variance)


@pytest.mark.parametrize(
    ("last", "flagged"), [(13, False), (14, True), (7, False), (6, True)]
)
def test_z_score_threshold_is_exclusive(spark, last, flagged):
    assert score(spark, [9, 10, 11, last], size=3)[-1].is_anomaly is flagged


@pytest.mark.parametrize("block_rows", [7, 100])
def test_anomaly_scores_are_independent_of_block_size(spark, odd_rows, block_rows):
    rows = odd_rows["raw_inventory_snapshots"]
    null_key_rows = [row | {"store_id": None, "sku_id": None} for row in rows[:200]]
    snapshots_df = source_frame(
        spark, "raw_inventory_snapshots", rows[200:] + null_key_rows + [rows[-1]] * 250
    )
    assert_same_rows(
        inventory_anomalies(snapshots_df, block_rows), inventory_anomalies(snapshots_df)
    )


def test_trailing_window_distributes_long_series_across_partitions(spark):
    def with_lag(df, window):
        return df.withColumn("previous", lag("id").over(window))

    series_df = spark.range(2000).withColumn("key", lit(1))
    lagged_df = apply_trailing_window(
        series_df, ["key"], nulls_last("id"), 1, with_lag, block_rows=50
    )
    assert collect_sorted(lagged_df, "id", "previous") == [
        (n, n - 1 if n else None) for n in range(2000)
    ]
    assert max_partition_rows(lagged_df) < 1000


SPLIT_CASES = {
    "no rows": [],
    "one row": [(1, 1)],
    "cut between days": [(n, n) for n in range(10)],
    "cut inside a day with null ids": [
        (1, 5),
        (2, None),
        (2, 9),
        (2, 1),
        (2, None),
        (2, 3),
    ],
    "cut between copies": [(1, 1)] * 3 + [(2, 2)] * 9 + [(3, 3), (None, 4)],
    "cut among undated rows": [(1, 9)] + [(None, n) for n in range(8)],
}


@pytest.mark.parametrize("rows", SPLIT_CASES.values(), ids=SPLIT_CASES)
@pytest.mark.parametrize("block_rows", [0, 100], ids=["large day", "small day"])
def test_time_split_assigns_first_80_percent_to_train(spark, rows, block_rows):
    rows = [(day(offset), row_id) for offset, row_id in rows]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    train_size = len(rows) * 4 // 5
    expected = [
        (*row, "train" if i < train_size else "test")
        for i, row in enumerate(sorted_rows)
    ]
    df = small_frame(spark, rows, "day date, id int")
    split = split_by_time(df, "day", ["id"], block_rows=block_rows)
    assert Counter(collect_sorted(split.both)) == Counter(expected)
    assert Counter(collect_sorted(split.train)) == Counter(sorted_rows[:train_size])
    assert Counter(collect_sorted(split.test)) == Counter(sorted_rows[train_size:])
