"""Date interval operators that avoid joining each row to every interval with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    date_add,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    stack,
    unix_date,
    when,
    xxhash64,
)

from gondola.operators.joins import BROADCAST_KEY_ROWS, join_aggregates, union_all

PAGE_BITS = 5
PAGE_DAYS = 1 << PAGE_BITS
# Maximum rows and 64-bit words per row in the broadcast prefilter, regardless of interval count.
SIEVE_ROWS = BROADCAST_KEY_ROWS
SIEVE_WORDS = 8


def flag_covered_days(
    df: DataFrame,
    date_col: str,
    intervals: DataFrame,
    keys: Sequence[str],
    flag_col: str,
) -> DataFrame:
    """Flag rows whose `date_col` is in an interval (`first_day` to `last_day`) with the same key.

    Intervals are aggregated into one bitmask per key and 32-day calendar page. Each row then joins
    at most one mask, and skewed keys are spread across their pages. Nulls never match.

    Only rows that pass a broadcast prefilter are shuffled for the join. As a trade-off, `df` and
    `intervals` are read twice and must be deterministic.
    """
    first_day = unix_date("first_day")
    last_day = unix_date("last_day")
    page_start = col("_page") * PAGE_DAYS
    low_bit = greatest(first_day - page_start, lit(0))
    high_bit = least(last_day - page_start, lit(PAGE_DAYS - 1))
    interval_masks = (
        intervals.filter(first_day <= last_day)
        .withColumn(
            "_page", explode(sequence(_page_index(first_day), _page_index(last_day)))
        )
        .select(
            *keys,
            "_page",
            (_bit_mask(high_bit + 1) - _bit_mask(low_bit)).alias("_days"),
        )
    )
    masks = interval_masks.groupBy(*keys, "_page").agg(bit_or("_days").alias("_days"))
    epoch_day = unix_date(date_col)
    is_covered = coalesce(
        col("_days").bitwiseAND(_bit_mask(epoch_day - page_start)) != 0, lit(False)
    )
    probed = _with_candidate_day_mask(
        df.withColumn("_page", _page_index(epoch_day)), interval_masks, keys
    )
    non_candidates = probed.filter(~is_covered).select(
        *df.columns, lit(False).alias(flag_col)
    )
    candidates = join_aggregates(
        probed.filter(is_covered).drop("_days"), masks, [*keys, "_page"]
    )
    return non_candidates.unionByName(
        candidates.select(*df.columns, is_covered.alias(flag_col))
    )


def _with_candidate_day_mask(
    df: DataFrame, masks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `_days`, a superset of the covered days for each key and page, without shuffling `df`.

    Masks are hashed into the 32-bit half words of a broadcast, Bloom-style prefilter. Colliding
    masks are ORed, so a saturated filter gives more false positives but never a false negative.
    """
    # Cast keys to a common type, since equal values of different types can hash differently.
    key_schema = union_all([df.select(*keys), masks.select(*keys)]).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in key_schema), "_page"
    )
    bucket_cols = {
        "_slot": pmod(key_hash, SIEVE_ROWS),
        "_word": pmod(shiftright(key_hash, 32), SIEVE_WORDS),
    }
    bit_offset = pmod("_page", 2) * PAGE_DAYS
    shifted_mask = call_function("shiftleft", col("_days"), bit_offset)
    words = (
        bit_or(when(col("_word") == word, shifted_mask)) for word in range(SIEVE_WORDS)
    )
    prefilter = (
        masks.withColumns(bucket_cols)
        .groupBy("_slot")
        .agg(array(*words).alias("_words"))
    )
    day_mask = call_function(
        "shiftright", get("_words", col("_word").cast("int")), bit_offset
    )
    joined = df.withColumns(bucket_cols).join(broadcast(prefilter), "_slot", "left")
    return joined.select(*df.columns, day_mask.alias("_days"))


def _page_index(epoch_day: Column) -> Column:
    return shiftright(epoch_day, PAGE_BITS)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def with_running_balances(
    df: DataFrame,
    deltas: DataFrame,
    keys: Sequence[str],
    date_col: str,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add the per-key cumulative sum of each amount in `deltas`, up to and including the row's date.

    Deltas are pre-aggregated by day, so even a skewed key has at most one window row per date.
    Null keys and dates never match, and the balance is 0 when there are no deltas.
    """
    join_keys = [*keys, date_col]
    requested_dates = df.select(*join_keys, lit(True).alias("_asked"))
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balances = (
        union_all([deltas.select(*join_keys, *amount_cols), requested_dates])
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.max("_asked").alias("_asked"),
            *(F.sum(name).alias(name) for name in amount_cols),
        )
        .withColumns({name: F.sum(name).over(window) for name in amount_cols})
        .filter("_asked")
    )
    return join_aggregates(df, balances, join_keys).select(
        *df.columns, *(coalesce(name, lit(0)).alias(name) for name in amount_cols)
    )


def intervals_to_deltas(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    date_col: str,
    amount_col: str,
) -> DataFrame:
    """Convert inclusive intervals to deltas whose running sum is the number of active intervals.

    Each interval emits +1 on its start date and -1 the day after it ends. A null end is open-ended.
    """
    deltas = stack(lit(2), start_col, lit(1), date_add(end_col, 1), lit(-1))
    valid_intervals = intervals.filter(col(start_col) <= coalesce(end_col, start_col))
    return valid_intervals.select(*keys, deltas.alias(date_col, amount_col))
