"""Tests that compare distributions, correlations, samples and sketches with exact results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gondola.exploration import jobs
from gondola.exploration.profiles import NumericProfiler
from gondola.exploration.signals import (
    correlate_delays_with_stockouts,
    correlate_shortfalls_with_cost,
)
from gondola.insights.jobs import approx_distinct_assortment
from gondola.insights.supply import estimate_assortment_breadth
from gondola.operators.sampling import sample_join, sample_rows
from gondola.plans.models import ModelTables
from gondola.session import small_frame
from tests.support import assert_same_rows, data_folder, day, collect_sorted, run_sql

RNG = np.random.default_rng(5)
COLUMNS = {
    "smooth": RNG.normal(50, 9, 3000),
    "heavy_tail": np.append(RNG.lognormal(0, 1.5, 3000), 5000.0),
    "few_values": RNG.choice([-1.0, 0.0, 0.0, 7.0], 3000),
    "far_from_zero": 1e9 + RNG.integers(0, 9, 500),
    "two_values": np.array([1.0, 2.0]),
    "constant": np.full(7, 0.1),
    "single": np.array([4.0]),
    "only_nulls": np.array([]),
}


@pytest.fixture(scope="module")
def measures(spark):
    tables = {
        name: small_frame(spark, ([x] for x in [*values.tolist(), None]), "x double")
        for name, values in COLUMNS.items()
    }
    return NumericProfiler(tables, dict.fromkeys(COLUMNS, ["x"]))


def test_profile_is_exact(measures):
    profile = {row.table_name: row for row in measures.profile().collect()}
    assert tuple(profile.pop("only_nulls"))[2:] == (0, *[None] * 7)
    assert tuple(profile.pop("single"))[2:] == (1, 4.0, None, *[4.0] * 5)
    assert profile["constant"].std_value == 0
    for name, row in profile.items():
        values = COLUMNS[name]
        quantiles = np.quantile(values, np.linspace(0, 1, 5))
        expected = (len(values), values.mean(), values.std(ddof=1), *quantiles)
        assert tuple(row)[2:] == pytest.approx(expected, rel=1e-9)


def test_histograms_count_all_non_null_values(measures):
    bins = measures.histograms().toPandas().sort_values("bin_no").groupby("table_name")
    assert bins.value_count.sum().to_dict() == {
        k: len(v) for k, v in COLUMNS.items() if len(v)
    }
    counts, _ = np.histogram(COLUMNS["smooth"], 50)
    assert list(bins.get_group("smooth").value_count) == list(counts)
    assert (bins.bin_start.min()["single"], bins.bin_end.max()["single"]) == (3.5, 4.5)


def test_density_approximates_exact_gaussian_kde(measures):
    points = measures.densities().toPandas().sort_values("point_no")
    curves = dict(list(points.groupby("table_name")))
    assert set(curves) == {
        name for name, values in COLUMNS.items() if len(set(values)) > 1
    }
    for name, curve in curves.items():
        values = COLUMNS[name]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        exact_density = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(curve.x, grid, atol=1e-9)
        np.testing.assert_allclose(curve.bandwidth, bandwidth, rtol=1e-6)
        np.testing.assert_allclose(
            curve.density, exact_density, atol=0.0025 * exact_density.max()
        )


def test_approximate_quartiles_are_within_rank_error_bound(spark, measures):
    large_df = spark.range(600_000, numPartitions=7).selectExpr(
        "exp(randn(1)) + id / 1e5 as x"
    )
    columns = COLUMNS | {"long": large_df.toArrow()["x"].to_numpy()}
    profilers = (measures, NumericProfiler({"long": large_df}, {"long": ["x"]}))
    rows = [
        row
        for profiler in profilers
        for row in profiler.approximate_quartiles().collect()
    ]
    assert len(rows) == 3 * len(columns)
    for row in rows:
        values = columns[row.table_name]
        fraction = row.percent / 100
        assert row.value_count == len(values)
        if not len(values):
            assert row.estimate is None
            continue
        assert row.estimate in values
        assert (values < row.estimate).sum() <= (fraction + 0.001) * len(values) + 1
        assert (values <= row.estimate).sum() >= (fraction - 0.001) * len(values) - 1


@pytest.mark.parametrize(
    "rows",
    [[], [(1.0, 2.0)], [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (5.0, None)]],
    ids=len,
)
def test_correlation_is_null_without_variance(spark, rows):
    df = small_frame(spark, rows, "x double, y double")
    assert correlate_shortfalls_with_cost(df, [("x", "y")]).first().correlation is None


def test_hot_key_pairs_are_counted_without_materializing_join(spark):
    series_df = spark.range(300_000).selectExpr(
        "1L as store_id", "1L as sku_id", "id % 7 as days"
    )
    result_df = correlate_delays_with_stockouts(
        series_df.withColumnRenamed("days", "lead_time_variance"),
        series_df.withColumnRenamed("days", "duration_days"),
    )
    assert tuple(result_df.first()) == pytest.approx((9e10, 9e10, 0), abs=1e-9)


def assert_proportional(sampled: Counter, population: Counter):
    for group, size in population.items():
        expected = sampled.total() * size / population.total()
        assert abs(sampled[group] - expected) <= 5 * math.sqrt(expected) + 5


def test_row_sample_is_uniform_with_duplicates_and_independent_of_partitioning(spark):
    ids = [*range(-100, 6000), *range(3000, 4000), *[17] * 3000]
    df = small_frame(spark, ((n, n // 500) for n in ids), "id bigint, block int")
    sample = collect_sorted(sample_rows(df, "id", 900, seed=1))
    sample_counts = Counter(n for n, _ in sample)
    assert sample_counts.total() == 900 and sample_counts <= Counter(ids)
    assert_proportional(sample_counts, Counter(ids))
    assert_proportional(
        Counter(block for _, block in sample), Counter(n // 500 for n in ids)
    )
    assert collect_sorted(sample_rows(df.repartition(7), "id", 900, seed=1)) == sample
    assert collect_sorted(sample_rows(df, "id", 900, seed=2)) != sample
    assert sample_rows(df, "id", len(ids) - 1, seed=1).count() == len(ids) - 1


def test_join_sample_is_uniform_over_pairs(spark):
    sizes = {1: (60, 50), 2: (5, 200), 3: (1, 1), 4: (9, 0), None: (30, 30)}
    left_rows = [
        (key, n // 2) for key, (count, _) in sizes.items() for n in range(count)
    ]
    right_rows = [
        (key, n // 3 or None) for key, (_, count) in sizes.items() for n in range(count)
    ]
    pairs = [
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key and key == right_key
    ]
    left_df = small_frame(spark, left_rows, "key int, a int")
    right_df = small_frame(spark, right_rows, "key int, b int")
    sample = collect_sorted(sample_join(left_df, right_df, ["key"], 1500, seed=1))
    assert [row[0] for row in sample] == list(range(1500))
    assert Counter(row[1:] for row in sample) <= Counter(pairs)
    for column in range(3):
        sample_counts = Counter(row[column + 1] for row in sample)
        assert_proportional(sample_counts, Counter(pair[column] for pair in pairs))
    assert (
        collect_sorted(
            sample_join(left_df.repartition(5), right_df, ["key"], 1500, seed=1)
        )
        == sample
    )


def test_sampling_small_tables_returns_all_rows(spark, odd_dir):
    tables = ModelTables(spark, odd_dir)
    sales_df = jobs.sample_sales(spark, odd_dir)
    assert_same_rows(sales_df, tables["fact_sales"].select(*sales_df.columns))
    pairs_df = jobs.sample_lead_time_pairs(spark, odd_dir)
    joined_df = tables["fact_replenishment"].join(
        tables["fact_stockouts"], ["store_id", "sku_id"]
    )
    assert_same_rows(
        pairs_df, joined_df.withColumn("for_plot", lit(True)).select(*pairs_df.columns)
    )


def test_five_thousand_sampled_pairs_are_flagged_for_plotting(spark):
    pairs_df = jobs.sample_lead_time_pairs(spark, data_folder("sf0.01"), size=6000)
    assert collect_sorted(pairs_df.groupBy("for_plot").count()) == [
        (False, 1000),
        (True, 5000),
    ]


def test_small_assortments_are_counted_exactly(spark, odd_dir):
    exact_sql = """
        SELECT region, category, period, count(*) AS line_count,
               count(DISTINCT sku_id) AS approx_skus,
               count(DISTINCT store_id || '/' || sku_id) AS approx_listings
        FROM (SELECT *, unnest([coalesce(strftime(sale_date, '%Y-%m'), 'undated'), 'all']) AS period
              FROM raw_sales_transactions)
        LEFT JOIN raw_stores USING (store_id) LEFT JOIN raw_products USING (sku_id)
        GROUP BY ALL"""
    assert_same_rows(
        approx_distinct_assortment(spark, odd_dir), run_sql(odd_dir, exact_sql)
    )


def test_large_assortment_estimates_ignore_duplicates(spark, empty_dir):
    tables = ModelTables(spark, empty_dir)
    dimensions = tables["dim_stores"], tables["dim_products"]
    sales_df = spark.range(120_000).selectExpr(
        "id % 3 as store_id", "id div 3 as sku_id"
    )
    sales_df = sales_df.withColumn("sale_date", lit(day(0)))
    estimates = collect_sorted(
        estimate_assortment_breadth(sales_df, *dimensions),
        "approx_skus",
        "approx_listings",
    )
    assert estimates == [pytest.approx((40_000, 120_000), rel=0.05)] * 2
    with_duplicates_df = estimate_assortment_breadth(
        sales_df.union(sales_df).repartition(7), *dimensions
    )
    assert (
        collect_sorted(with_duplicates_df, "approx_skus", "approx_listings")
        == estimates
    )
