"""Exact-size uniform sampling, determined by the seed and data regardless of partitioning."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    exists,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from gondola.operators.joins import broadcast_if_small
from gondola.operators.ordering import (
    collapse_duplicates,
    running_total,
    explode_duplicates,
)
from gondola.session import checkpoint_frame

HASH_SPACE_SIZE = 2**64
# IDs that may have more duplicates than this skip the hash prefilter and are always fetched.
MAX_HASHED_COPIES = 256


def sample_rows(df: DataFrame, id_col: str, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly min(sample_size, row count) rows without replacement.

    Rows with the same ID must be exact duplicates. Each copy is hashed separately, and the lowest
    hashes are selected (bottom-k sampling). IDs are shuffled only as one bitmask per 64 consecutive
    IDs. A mask's row count minus its distinct ID count bounds the duplicates of any of its IDs, so
    only slightly more than `sample_size` candidate IDs need their rows fetched and ranked.
    """
    id_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(id_col, 64).cast("int")
    )
    masks = checkpoint_frame(
        df.groupBy(shiftright(id_col, 6).alias("page")).agg(
            bit_or(id_bit).alias("ids"), count("*").alias("rows")
        )
    )
    row_count = masks.agg(F.sum("rows")).first()[0] or 0
    if row_count <= sample_size:
        return df
    # Oversample by 12 standard deviations: the probability of too few candidates is below 1e-30.
    fraction = min((sample_size + 12 * math.sqrt(sample_size) + 150) / row_count, 1.0)
    threshold = int(fraction * HASH_SPACE_SIZE) - HASH_SPACE_SIZE // 2 - 1

    def hash_row(copy_no: Column) -> Column:
        return xxhash64(lit(seed), col(id_col).cast("bigint"), copy_no)

    max_duplicates = col("rows") - bit_count("ids")
    is_candidate = exists(
        sequence(lit(0), max_duplicates), lambda copy_no: hash_row(copy_no) <= threshold
    )
    candidate_ids = checkpoint_frame(
        masks.withColumn("place", explode(sequence(lit(0), lit(63))))
        .withColumn(id_col, col("page") * 64 + col("place"))
        .filter(
            (getbit("ids", "place") == 1)
            & ((max_duplicates > MAX_HASHED_COPIES) | is_candidate)
        )
        .select(id_col)
    )
    candidates = df.join(
        broadcast_if_small(candidate_ids, candidate_ids.count()), id_col, "left_semi"
    )
    row_hash = hash_row(col("copy_no"))
    return (
        explode_duplicates(checkpoint_frame(collapse_duplicates(candidates)))
        .filter(row_hash <= threshold)
        .orderBy(row_hash, id_col)
        .limit(sample_size)
        .select(*df.columns)
    )


def sample_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly min(sample_size, join size) rows of an inner join without computing the join.

    Joined pairs are indexed implicitly: each left row covers one position per matching right row.
    Distinct positions are drawn at random and mapped back to their left and right rows. `draw_no`
    records the draw order, so the first k draws are also a uniform sample.
    """
    keys = list(keys)
    right_indexed = running_total(
        collapse_duplicates(right), [], _keys_first(right, keys), "copies"
    )
    right_indexed = checkpoint_frame(right_indexed.withColumnRenamed("copies", "width"))
    match_ranges = right_indexed.groupBy(*keys).agg(
        F.sum("width").alias("partners"), F.min("before").alias("first_partner")
    )
    weighted = collapse_duplicates(left).join(match_ranges, keys)
    weighted = weighted.withColumn("width", col("copies") * col("partners"))
    left_indexed = running_total(weighted, [], _keys_first(left, keys), "width")

    pair_count = _total_width(left_indexed)
    positions = random.Random(seed).sample(
        range(pair_count), min(sample_size, pair_count)
    )
    columns = {"draw_no": range(len(positions)), "position": positions}
    draws = left.sparkSession.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )

    right_position = col("first_partner") + (col("position") - col("before")) % col(
        "partners"
    )
    left_sample = _join_rows_at_positions(
        left_indexed, pair_count, draws, sample_size
    ).select("draw_no", *left.columns, right_position.alias("position"))
    pairs = _join_rows_at_positions(
        right_indexed.drop(*keys), _total_width(right_indexed), left_sample, sample_size
    )
    return pairs.select("draw_no", *left.columns, *right.drop(*keys).columns)


def _keys_first(df: DataFrame, keys: list[str]) -> list[str]:
    return keys + df.drop(*keys).columns


def _total_width(df: DataFrame) -> int:
    return df.agg(F.sum("width")).first()[0] or 0


def _join_rows_at_positions(
    df: DataFrame, total_width: int, draws: DataFrame, max_draws: int
) -> DataFrame:
    """Join each of at most `max_draws` draws to the row whose range contains its `position`.

    Both sides are binned with about one draw per bin, turning the range join into an equi-join.
    """
    bin_size = total_width // max(max_draws, 1) + 1
    position = col("position")
    first = col("before")
    last = first + col("width") - 1
    ranges = df.withColumn(
        "_cell", explode(sequence(first - first % bin_size, last, lit(bin_size)))
    )
    draws = broadcast_if_small(
        draws.withColumn("_cell", position - position % bin_size), max_draws
    )
    return ranges.join(draws, "_cell").filter(position.between(first, last))
