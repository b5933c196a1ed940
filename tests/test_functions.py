from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from gondola.functions.csv_fields import parse_strict, split_fields
from gondola.functions.dates import to_month_key, parse_iso_date
from gondola.functions.numbers import percent
from gondola.functions.text import fill_template, format_fixed_point, format_thousands
from gondola.session import small_frame


def assert_expression_results(spark, dtype, expression, cases):
    input_df = small_frame(spark, ([value] for value in cases), f"x {dtype}")
    assert dict(input_df.select("x", expression).collect()) == cases


def test_parse_iso_date_accepts_only_valid_dates(spark):
    leap_day = date(2024, 2, 29)
    valid_inputs = [
        "2024-02-29",
        "  2024-02-29 ",
        "2024-02-29 23:59:59",
        "2024-02-29 7:05",
    ]
    invalid_inputs = [
        "2023-02-29",
        "2024-2-29",
        "2024-02",
        "2024-02-29T10:00:00",
        "2024-02-29 soon",
        "2024-02-29\n",
        "\t2024-02-29",
        "0000-01-01",
        "TBD",
        "",
        None,
    ]
    cases = dict.fromkeys(valid_inputs, leap_day) | dict.fromkeys(invalid_inputs)
    assert_expression_results(spark, "string", parse_iso_date("x"), cases)


def test_to_month_key(spark):
    assert_expression_results(
        spark, "date", to_month_key("x"), {date(2025, 3, 31): 2025_03, None: 9999_99}
    )


def test_percent_rounds_half_up_and_handles_division_by_zero(spark):
    cases = {20_000: 1.01, 201: 100.0, 0: None, None: None}
    assert_expression_results(spark, "int", percent(lit(201), "x", 2), cases)


def test_number_and_template_formatting(spark):
    one_decimal_cases = {2.25: "2.2", 2.75: "2.8", -3.0: "-3.0", 1e7: "10000000.0"}
    assert_expression_results(
        spark, "double", format_fixed_point("x", 1), one_decimal_cases
    )
    assert_expression_results(
        spark, "bigint", format_thousands("x"), {999: "999", 1_234_567: "1,234,567"}
    )
    message = fill_template("<{x}|{y}>", y=col("x") + 1)
    assert_expression_results(spark, "int", message, {1: "<1|2>", None: "<None|None>"})


def test_split_fields_splits_on_unquoted_commas(spark):
    long_field = 'a,"b' * 5000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b",c': ["a,b", "c"],
        '"say ""hi""",""': ['say "hi"', ""],
        'a\\,"b\\"': ["a\\", "b\\"],
        " a , b ": [" a ", " b "],
        'a,"open': None,
        '"' + long_field.replace('"', '""') + '"': [long_field],
    }
    assert_expression_results(spark, "string", split_fields(col("x")), cases)


@pytest.mark.parametrize(
    ("kind", "fitting", "misfits"),
    [
        ("bigint", {"+7": 7, "-007": -7}, ["1.0", " 1", "٣"]),
        ("bigint", {str(2**63 - 1): 2**63 - 1}, [str(2**63)]),
        (
            "double",
            {"1.": 1, "-.5": -0.5, "3": 3},
            ["1e3", "NaN", "Infinity", ".", "1d", "4,5"],
        ),
        ("boolean", {"TRUE": True, "fAlSe": False}, ["t", "yes", "1"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-02-29 00:00:00", "2024"],
        ),
    ],
)
def test_parse_strict_casts_only_valid_values(spark, kind, fitting, misfits):
    assert_expression_results(
        spark, "string", parse_strict(col("x"), kind), fitting | dict.fromkeys(misfits)
    )
