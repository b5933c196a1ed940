"""Distribution statistics for multiple numeric columns at once.

Each input column is identified by a zero-based `measure` index, assigned in order. Each table is
scanned once, and measures with no values are reported as empty.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    stack,
    struct,
    when,
)

from gondola.functions.numbers import as_double, percent, ratio
from gondola.operators.joins import aggregate_to_rows, union_all
from gondola.operators.ordering import running_total
from gondola.session import checkpoint_frame, small_frame

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
CELLS_PER_BANDWIDTH = 8
KERNEL_CUTOFF = 6
# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def _enumerate_measures(
    tables: Sequence[DataFrame],
) -> Iterator[tuple[DataFrame, dict[int, Column]]]:
    measure_ids = itertools.count()
    for table in tables:
        yield table, {next(measure_ids): as_double(name) for name in table.columns}


def approx_quartiles(tables: Sequence[DataFrame]) -> DataFrame:
    """Estimate quartiles deterministically, as observed values within 0.1% of the exact rank."""

    def build_estimates(measure_id: int, value: Column) -> Iterator[Column]:
        quartiles = percentile_approx(value, list(QUARTILES.values()), SKETCH_ACCURACY)
        for index, probability in enumerate(QUARTILES.values()):
            yield struct(
                lit(measure_id).alias("measure"),
                lit(int(100 * probability)).alias("percent"),
                F.count(value).alias("value_count"),
                quartiles[index].alias("estimate"),
            )

    return union_all(
        aggregate_to_rows(
            table, (row for item in measures.items() for row in build_estimates(*item))
        )
        for table, measures in _enumerate_measures(tables)
    )


def _count_values(tables: Sequence[DataFrame]) -> DataFrame:
    """Count `rows` per measure and value. `weight` is the same count, but 0 for null values."""
    unpivoted_dfs, placeholder_rows = [], []
    for table, measures in _enumerate_measures(tables):
        stack_args = (
            arg
            for measure_id, value in measures.items()
            for arg in (lit(measure_id), value)
        )
        pairs = stack(lit(len(measures)), *stack_args)
        unpivoted_dfs.append(table.select(pairs.alias("measure", "value")))
        placeholder_rows += [(measure_id, 0, 0) for measure_id in measures]
    counts = (
        union_all(unpivoted_dfs)
        .groupBy("measure", "value")
        .agg(F.count("value").alias("weight"), F.count("*").alias("rows"))
    )
    schema = "measure int, weight bigint, rows bigint"
    return union_all(
        [counts, small_frame(counts.sparkSession, placeholder_rows, schema)]
    )


class Distributions:
    """Exact statistics per measure, derived from value counts computed in a single scan.

    Prices, units and days have low cardinality, so the counts are far smaller than the tables, and
    even a heavily skewed value takes a single row. The counts still remain distributed.
    """

    def __init__(self, tables: Sequence[DataFrame]):
        self._counts = checkpoint_frame(_count_values(tables))

    @cached_property
    def _ranges(self) -> DataFrame:
        low, high = F.min("value"), F.max("value")
        mean = ratio(F.sum(col("weight") * col("value")), F.sum("weight"))
        return _aggregate_per_measure(
            self._counts,
            value_count=F.sum("weight"),
            # Use a constant column's value as its mean, so rounding can't cause nonzero variance.
            mean_value=when(low < high, mean).otherwise(low),
            min_value=low,
            max_value=high,
        )

    @cached_property
    def _moments(self) -> DataFrame:
        deviation = col("value") - col("mean_value")
        variance = ratio(
            F.sum(col("weight") * deviation * deviation), F.sum("weight") - 1
        )
        range_aggs = {
            name: F.max(name) for name in self._ranges.drop("measure").columns
        }
        with_means = self._counts.join(broadcast(self._ranges), "measure")
        return _aggregate_per_measure(
            with_means, **range_aggs, std_value=sqrt(variance)
        )

    @cached_property
    def _quartiles(self) -> DataFrame:
        # Spark's built-in exact percentile would collect a measure's distinct values in one task.
        ranked = running_total(self._counts, ["measure"], ["value"], "weight")
        return _aggregate_per_measure(
            ranked, **{name: _quantile(p) for name, p in QUARTILES.items()}
        )

    def profile(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, max and interpolated quartiles."""
        columns = (
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
        return self._moments.join(self._quartiles, "measure").select(
            "measure", *columns
        )

    def outliers(self) -> DataFrame:
        """Count values more than 1.5 interquartile ranges below Q1 or above Q3 (Tukey's fences)."""
        margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
        fences = self._quartiles.select("measure", "q1", "q3").withColumns(
            {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
        )
        is_outlier = ~col("value").between(col("lower_fence"), col("upper_fence"))
        return (
            self._counts.join(broadcast(fences), "measure")
            .groupBy(*fences.columns)
            .agg(
                F.sum(when(is_outlier, col("weight")).otherwise(0)).alias(
                    "outlier_count"
                ),
                F.sum("rows").alias("total_rows"),
            )
            .withColumn("outlier_pct", percent("outlier_count", "total_rows", 2))
        )

    def histograms(self, num_bins: int) -> DataFrame:
        """Count values in equal-width bins, keeping empty bins. The last bin includes the maximum."""
        margin = when(col("min_value") == col("max_value"), 0.5).otherwise(0.0)
        low = col("min_value") - margin
        high = col("max_value") + margin
        bin_index = floor(ratio(num_bins * (col("value") - low), high - low))
        bin_counts = (
            self._counts.dropna()
            .join(broadcast(self._ranges), "measure")
            .groupBy(
                "measure",
                least(bin_index, lit(num_bins - 1)).cast("int").alias("bin_no"),
            )
            .agg(F.sum("weight").alias("weight"))
        )
        bin_no = col("bin_no")
        return (
            self._ranges.dropna()
            .withColumn("bin_no", explode(sequence(lit(0), lit(num_bins - 1))))
            .join(bin_counts, ["measure", "bin_no"], "left")
            .select(
                "measure",
                "bin_no",
                (low + bin_no * (high - low) / num_bins).alias("bin_start"),
                (low + (bin_no + 1) * (high - low) / num_bins).alias("bin_end"),
                coalesce("weight", lit(0)).alias("value_count"),
            )
        )

    def densities(self, num_points: int) -> DataFrame:
        """Evaluate a Gaussian kernel density estimate with Scott's bandwidth on a uniform grid.

        Values are binned into cells an eighth of a bandwidth wide, each represented by its mean,
        and the kernel is truncated at six bandwidths. The combined error of both approximations
        stays below 0.25% of the peak density.
        """
        low = col("min_value")
        high = col("max_value")
        count = col("value_count")
        value = col("value")
        weight = col("weight")
        bandwidth = col("bandwidth")
        kde_params = self._moments.filter(low < high)
        kde_params = kde_params.withColumn(
            "bandwidth", col("std_value") * F.pow(count, -0.2)
        )
        cells = (
            self._counts.dropna()
            .join(broadcast(kde_params), "measure")
            .groupBy("measure", floor((value - low) * CELLS_PER_BANDWIDTH / bandwidth))
            .agg(
                F.sum(weight).alias("weight"),
                (F.sum(weight * value) / F.sum(weight)).alias("centre"),
            )
        )

        step = (high - low) / (num_points - 1)
        grid_position = (col("centre") - low) / step
        radius = KERNEL_CUTOFF * bandwidth / step
        points_in_radius = sequence(
            greatest(floor(grid_position - radius), lit(0)),
            least(ceil(grid_position + radius), lit(num_points - 1)),
        )
        x = low + col("point_no") * (high - low) / (num_points - 1)
        distance = (x - col("centre")) / bandwidth
        kernel_sums = (
            cells.join(broadcast(kde_params), "measure")
            .withColumn("point_no", explode(points_in_radius))
            .groupBy("measure", "point_no")
            .agg(F.sum(weight * exp(-distance * distance / 2)).alias("height"))
        )
        density = coalesce("height", lit(0.0)) / (
            count * bandwidth * math.sqrt(2 * math.pi)
        )
        return (
            kde_params.withColumn(
                "point_no", explode(sequence(lit(0), lit(num_points - 1)))
            )
            .join(kernel_sums, ["measure", "point_no"], "left")
            .select(
                "measure",
                "point_no",
                x.alias("x"),
                "bandwidth",
                density.alias("density"),
            )
        )


def _aggregate_per_measure(rows: DataFrame, **statistics: Column) -> DataFrame:
    """Eagerly compute one row of statistics per measure, which is small enough to broadcast."""
    summary = rows.groupBy("measure").agg(
        *(expr.alias(name) for name, expr in statistics.items())
    )
    return rows.sparkSession.createDataFrame(summary.toArrow(), summary.schema)


def _quantile(probability: float) -> Column:
    """Linearly interpolate between the two values around position `probability * (n - 1)`."""
    first_rank = col("before")
    position = probability * (col("total") - 1)
    lower, upper = (
        F.max(
            when(rank.between(first_rank, first_rank + col("weight") - 1), col("value"))
        )
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))
