"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gondola.sources.schemas import SOURCE_SCHEMAS, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def day(offset: int | None) -> date | None:
    """Return the date `offset` days after 2025-01-01."""
    return None if offset is None else date(2025, 1, 1) + timedelta(offset)


def arrow_source(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in SOURCE_SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def source_frame(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        arrow_source(table_name, rows), to_ddl(SOURCE_SCHEMAS[table_name])
    )


def write_sources(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            arrow_source(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str, **dataframes: DataFrame) -> pa.Table:
    """Run a DuckDB query against the source tables in `data_dir` and any named DataFrames."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("raw_*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any order, with a float tolerance of 1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _types(actual) == _types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sorted(actual), _sorted(expected.select(actual.column_names))
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            mismatch = next(pair for pair in pairs if pair[0][name] != pair[1][name])
            raise AssertionError(
                f"{name} differs:\n got    {mismatch[0]}\n wanted {mismatch[1]}"
            )


def _types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: str(field.type).removeprefix("large_") for field in table.schema
    }


def _sorted(table: pa.Table) -> pa.Table:
    non_float_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    keys = {name: table[name] for name in non_float_cols}
    keys |= {
        name: pc.cast(pc.add(table[name], np.pi), pa.float32())
        for name in table.column_names
        if name not in non_float_cols
    }
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and count the rows scanned from Parquet. The plan must have no shuffles."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and count the shuffle records written. The plan must not use AQE."""

    def count_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def count_stored_rows(root_dir: Path) -> int:
    """Count the rows in all table data files under `root_dir`, including older versions."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in root_dir.glob("**/data-*/**/*.parquet")
    )
