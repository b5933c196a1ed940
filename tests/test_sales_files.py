"""Tests for parsing store sales files. The file contents are synthetic and deliberately malformed."""

from pyspark.sql.functions import spark_partition_id

from gondola.sources import sales_files
from tests.support import collect_sorted, source_frame

BODY = "\N{BYTE ORDER MARK}" + "\r\n".join(
    [
        'Revenue,TRANSACTION_ID,note,"store_id",revenue',
        '1.5,1,"a, ""b""",7,ignored',
        "",
        ",2,,,",
        '"2.",3,c\\,"",',
        "1,4,x,7",
        "1,5,x,7,1,extra",
        '1,6,"open,7,1',
        "bad,,x,7,1",
        "bad,8,x, 7,1",
        " ",
    ]
)


def sales_files_frame(spark, *bodies):
    rows = (
        {"file_id": n, "file_name": f"{n}.csv", "body": body}
        for n, body in enumerate(bodies)
    )
    return source_frame(spark, "raw_sales_files", rows)


def test_each_data_line_is_accepted_or_rejected_with_first_error(spark, tmp_path):
    result = sales_files.load_files(
        sales_files_frame(spark, BODY, None, "", "store_id\n1\n"), str(tmp_path)
    )
    assert collect_sorted(
        result.accepted, "line_no", "transaction_id", "revenue", "store_id", "sku_id"
    ) == [
        (2, 1, 1.5, 7, None),
        (4, 2, None, None, None),
        (5, 3, 2.0, None, None),
    ]
    assert collect_sorted(
        result.rejected, "file_id", "line_no", "raw_line", "reason", "bad_column"
    ) == [
        (0, 6, "1,4,x,7", "field_count", None),
        (0, 7, "1,5,x,7,1,extra", "field_count", None),
        (0, 8, '1,6,"open,7,1', "field_count", None),
        (0, 9, "bad,,x,7,1", "missing_id", None),
        (0, 10, "bad,8,x, 7,1", "bad_value", "store_id"),
        (0, 11, " ", "field_count", None),
        (3, 2, "1", "missing_id", None),
    ]
    assert (result.accepted_count, result.rejected_count) == (3, 7)


def test_large_file_is_parsed_in_parallel_and_preserves_line_numbers(spark):
    body = "\n".join(["transaction_id", *map(str, range(2, 9001))])
    lines_df = sales_files.validate_lines(sales_files_frame(spark, body))
    assert collect_sorted(lines_df, "line_no", "transaction_id") == [
        (n, n) for n in range(2, 9001)
    ]
    assert lines_df.select(spark_partition_id()).distinct().count() > 1


def test_single_incompatible_value_widens_inferred_type(spark):
    body = "\n".join(
        [
            "Flag,whole,huge,day,mixed,blank",
            "TRUE,1,1,2024-02-29,1,",
            f"false,-2,{2**63},,2024-02-29,",
            "lines,with,other,lengths,are,not,counted",
        ]
    )
    assert collect_sorted(
        sales_files.infer_column_types(
            sales_files_frame(spark, body, "only_header\n", None, "")
        )
    ) == [
        (0, 1, "flag", 2, "boolean"),
        (0, 2, "whole", 2, "bigint"),
        (0, 3, "huge", 2, "double"),
        (0, 4, "day", 1, "date"),
        (0, 5, "mixed", 2, "string"),
        (0, 6, "blank", 0, "string"),
        (1, 1, "only_header", 0, "string"),
    ]
