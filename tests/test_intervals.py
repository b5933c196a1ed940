import random

import pytest

from gondola.operators.intervals import flag_covered_days, with_running_balances
from gondola.session import small_frame
from tests.support import day, collect_sorted

# Day offsets spanning the Unix epoch (1970-01-01), where epoch days change sign.
DAYS = range(-20_150, -20_020)


def test_covered_days_match_brute_force_search(spark):
    rng = random.Random(3)
    intervals = [
        (
            rng.choice([1, 2, None]),
            day(offset),
            day(offset + rng.choice([-1, 0, 5, 40])),
        )
        for offset in rng.sample(DAYS, 12)
    ]
    dirty_intervals = [*intervals, *intervals, (1, None, None)]
    rows = [(key, day(n)) for key in (1, 2, 3, None) for n in [*DAYS, None]]
    flagged_rows = flag_covered_days(
        small_frame(spark, rows, "key int, day date"),
        "day",
        small_frame(spark, dirty_intervals, "key int, first_day date, last_day date"),
        ["key"],
        "covered",
    ).collect()
    assert len(flagged_rows) == len(rows)
    for key, row_date, is_covered in flagged_rows:
        key_intervals = [
            interval
            for interval in intervals
            if key and row_date and interval[0] == key
        ]
        assert is_covered is any(
            start <= row_date <= end for _, start, end in key_intervals
        )


@pytest.mark.parametrize("sieve_rows, sieve_words", [(1, 1), (3, 2), (1000, 8)])
def test_flags_are_exact_regardless_of_prefilter_saturation_and_key_types(
    spark, monkeypatch, sieve_rows, sieve_words
):
    monkeypatch.setattr("gondola.operators.intervals.SIEVE_ROWS", sieve_rows)
    monkeypatch.setattr("gondola.operators.intervals.SIEVE_WORDS", sieve_words)
    rng = random.Random(5)
    starts = [(rng.randrange(20), rng.choice(DAYS)) for _ in range(40)]
    intervals = [(key, day(n), day(n + 13)) for key, n in starts]
    covered_days = {(key, day(n + offset)) for key, n in starts for offset in range(14)}
    rows = 2 * [(key, day(n)) for key in range(22) for n in DAYS]
    flagged_df = flag_covered_days(
        small_frame(spark, rows, "key int, day date"),
        "day",
        small_frame(spark, intervals, "key bigint, first_day date, last_day date"),
        ["key"],
        "covered",
    )
    assert collect_sorted(flagged_df) == sorted(
        (*row, row in covered_days) for row in rows
    )


def test_running_balances_match_brute_force_sum(spark):
    rng = random.Random(4)
    key_dates = [
        (rng.choice([1, 2, None]), day(rng.choice([None, *range(20)])))
        for _ in range(160)
    ]
    deltas = [(*key_date, rng.choice([None, -2, 1, 7])) for key_date in key_dates[:100]]
    balances = with_running_balances(
        small_frame(spark, [*key_dates[100:], (3, day(1))], "key int, day date"),
        small_frame(spark, deltas, "key int, day date, units int"),
        ["key"],
        "day",
        ["units"],
    ).collect()
    assert len(balances) == 61
    for key, as_of_date, balance in balances:
        key_deltas = [
            delta
            for delta in deltas
            if as_of_date and None not in delta and delta[0] == key
        ]
        assert balance == sum(
            units for _, delta_date, units in key_deltas if delta_date <= as_of_date
        )
