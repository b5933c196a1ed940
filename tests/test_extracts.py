"""Tests for loading CSV extracts. The files are synthetic, and some are deliberately malformed."""

import gzip
from dataclasses import replace

import pytest

from gondola.sources import extracts
from gondola.sources.extracts import (
    extract_path,
    load_extracts,
    read_extract,
    write_csv,
)
from gondola.sources.raw import SourceError, read_source
from gondola.sources.schemas import EXTRACT_SCHEMAS
from gondola.sources.tables import Table
from tests.support import assert_same_rows, collect_sorted

STORE_HEADER = ",".join(EXTRACT_SCHEMAS["raw_stores"])


def test_csv_round_trip_and_reload_preserve_all_tables(
    spark, odd_dir, odd_rows, tmp_path
):
    extract_dir = f"{tmp_path}/extracts"
    warehouse_dir = f"{tmp_path}/warehouse"
    for table in EXTRACT_SCHEMAS:
        write_csv(read_source(spark, odd_dir, table), extract_path(extract_dir, table))
    load_extracts(spark, extract_dir, warehouse_dir, ["raw_stores"])
    report = load_extracts(spark, extract_dir, warehouse_dir).collect()
    for table in EXTRACT_SCHEMAS:
        assert_same_rows(
            read_source(spark, warehouse_dir, table), read_source(spark, odd_dir, table)
        )

    assert len(report) == sum(map(len, EXTRACT_SCHEMAS.values()))
    for table, column, _, row_count, null_count, char_count in report:
        values = [row[column] for row in odd_rows[table]]
        is_string = EXTRACT_SCHEMAS[table][column] == "string"
        assert (row_count, null_count) == (len(values), values.count(None))
        assert char_count == (
            sum(len(text or "") for text in values) if is_string else None
        )


def test_gzip_round_trip_preserves_rows(spark, odd_dir, tmp_path):
    for table in ("raw_products", "raw_sales_transactions"):
        source_df = read_source(spark, odd_dir, table)
        write_csv(source_df, extract_path(str(tmp_path), table), zipped=True)
        assert_same_rows(read_extract(spark, str(tmp_path), table).rows, source_df)
    assert {path.suffix for path in tmp_path.glob("*/part-*")} == {".gz"}


@pytest.fixture(params=["40", "1g"], ids=["split", "whole"])
def reader(spark, request):
    """Return a Spark session that reads files either in partitions of a few lines or unsplit."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    return session


def test_files_are_unioned_by_column_name(reader, tmp_path, job_log):
    extract_dir = tmp_path / "stores.csv"
    extract_dir.mkdir()
    (extract_dir / "full.csv").write_text(
        f'{STORE_HEADER}\n1,"a,""b""",North,,,,,,,\n2,"",,,,,,,,'
    )
    dos_text = "REGION,Store_Id,extra,store_name\r\nSouth,3,x,c\r\n"
    (extract_dir / "dos.csv").write_bytes(dos_text.encode("utf-8-sig"))
    (extract_dir / "breaks.csv").write_bytes(b'store_id,store_name\n4,"d\r\ne"\n')
    (extract_dir / "packed.csv.gz").write_bytes(
        gzip.compress(b"store_name,store_id\n f ,5\n")
    )
    (extract_dir / "empty.csv").write_bytes(b"")
    stores_df = read_extract(reader, str(tmp_path), "raw_stores").rows
    assert "column extra of raw_stores is extra" in job_log.text
    assert dict(stores_df.dtypes) == EXTRACT_SCHEMAS["raw_stores"]
    assert collect_sorted(stores_df, "store_id", "store_name", "region") == [
        (1, 'a,"b"', "North"),
        (2, "", None),
        (3, "c", "South"),
        (4, "d\r\ne", None),
        (5, " f ", None),
    ]


@pytest.mark.parametrize(
    "names",
    [["a", "#b"], ["a\nb", '\r\n\n"\n', "c\r", f"\n{STORE_HEADER}\n"]],
    ids=["one line each", "line breaks"],
)
def test_load_handles_mixed_line_endings_and_blank_lines(reader, tmp_path, names):
    expected = list(enumerate(names * 4))
    line_endings = ["\r\n", "\n", "\n\n", "\r\n\r\n", "\n\r\n"]
    escaped_rows = ((i, name.replace('"', '""')) for i, name in expected)
    lines = (
        f'{i},"{name}",,,,,,,,{i}{line_endings[i % 5]}' for i, name in escaped_rows
    )
    (tmp_path / "stores.csv").write_bytes(
        f"{STORE_HEADER}\r\n{''.join(lines)}".encode()
    )
    load_extracts(reader, str(tmp_path), str(tmp_path), ["raw_stores"])
    stores_df = read_source(reader, str(tmp_path), "raw_stores")
    assert collect_sorted(stores_df, "sq_footage", "store_name") == expected


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path):
    lines = (f'{store_id},"{"x," * 250}",,,,,,,,' for store_id in range(20_000))
    (tmp_path / "stores.csv").write_text("\n".join([STORE_HEADER, *lines]))
    stores_df = read_extract(spark, str(tmp_path), "raw_stores").rows
    assert stores_df.rdd.getNumPartitions() > 1
    assert collect_sorted(stores_df, "store_id") == [
        (store_id,) for store_id in range(20_000)
    ]


@pytest.mark.parametrize(
    "bad_line, complaint",
    [
        ("two,b,,,,,,,,", "MALFORMED_RECORD"),
        ("2,b", "MALFORMED_RECORD"),
        ("2,b,,,,,,,,,,", "MALFORMED_RECORD"),
        ("   ", "MALFORMED_RECORD"),
        ('2,"b,,,,,,,,', "never closed"),
        ('2,5" disk,,,,,,,,\n3,8" disk,,,,,,,,', "misplaced quotes"),
        (STORE_HEADER, "repeats that header"),
    ],
)
def test_malformed_extract_is_not_published(reader, tmp_path, bad_line, complaint):
    (tmp_path / "stores.csv").write_text(f"{STORE_HEADER}\n1,a,,,,,,,,\n{bad_line}\n")
    with pytest.raises(Exception, match=complaint):
        load_extracts(reader, str(tmp_path), str(tmp_path), ["raw_stores"])
    assert not Table(reader, f"{tmp_path}/raw_stores").exists()


def test_row_count_mismatch_preserves_previous_load(spark, tmp_path, monkeypatch):
    csv_path = tmp_path / "stores.csv"
    data_dir = str(tmp_path)
    csv_path.write_text(f"{STORE_HEADER}\n1,a,,,,,,,,\n")
    load_extracts(spark, data_dir, data_dir, ["raw_stores"])
    csv_path.write_text(f"{STORE_HEADER}\n2,b,,,,,,,,\n3,c,,,,,,,,\n")
    full_extract = read_extract(spark, data_dir, "raw_stores")
    truncated_extract = replace(full_extract, rows=full_extract.rows.limit(1))
    monkeypatch.setattr(extracts, "read_extract", lambda *_: truncated_extract)
    with pytest.raises(ValueError, match="would get 1 rows, not 2"):
        load_extracts(spark, data_dir, data_dir, ["raw_stores"])
    assert collect_sorted(read_source(spark, data_dir, "raw_stores"), "store_id") == [
        (1,)
    ]


@pytest.mark.parametrize("delimiter", [";", "\t", "|"])
def test_load_reports_schema_drift_and_keeps_extra_columns(spark, tmp_path, delimiter):
    text = 'Mgr. `Name`,store_id\n" 007,\nx",1\n,2\n'.replace(",", delimiter)
    (tmp_path / "stores.csv").write_text(text)
    delimiters = {"raw_stores": delimiter}
    data_dir = str(tmp_path)
    report = load_extracts(
        spark, data_dir, data_dir, delimiters, delimiters, drifted=True
    ).collect()
    column_stats = {row.column_name: row[2:] for row in report}
    assert column_stats["store_id"] == ("declared", 2, 0, None)
    assert column_stats["city"] == ("absent", 2, 2, 0)
    assert column_stats["mgr. `name`"] == ("extra", 2, 1, 7)
    stored_rows = Table(spark, f"{data_dir}/raw_stores").read().collect()
    assert {(row[0], row[-1]) for row in stored_rows} == {
        (1, f" 007{delimiter}\nx"),
        (2, None),
    }


def test_missing_extract_or_column_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="no extract"):
        read_extract(spark, str(tmp_path), "raw_stores")
    (tmp_path / "stores.csv").write_text(STORE_HEADER.replace("city", "town"))
    with pytest.raises(SourceError, match="lacks the columns city"):
        read_extract(spark, str(tmp_path), "raw_stores")
