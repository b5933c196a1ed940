"""Load CSV extracts from the source systems into raw tables.

The extract for table `raw_stores` is `stores.csv`, either a single file or a directory of files.
"""

from __future__ import annotations

import csv
import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    from_csv,
    isnull,
    lit,
)

from gondola.session import run_concurrently, small_frame
from gondola.sources.csv_records import read_records
from gondola.sources.files import HadoopFileSystem
from gondola.sources.raw import SourceError, require_columns
from gondola.sources.schemas import EXTRACT_SCHEMAS, to_ddl
from gondola.sources.tables import Table

log = logging.getLogger(__name__)

# RFC 4180 quoting without trimming. An empty field is null unless quoted, which gives "".
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "THREE"}
# Spark reads empty strings as null unless `nullValue` is set to something else. This sentinel uses
# Unicode noncharacters, which are reserved for internal use and never appear in exchanged text.
NULL_MARKER = "\ufdd0null\ufdef"
HEADER_READER_THREADS = 16
# The large extracts are partitioned by load month.
DATE_COLUMNS = {
    "raw_sales_transactions": "load_date",
    "raw_inventory_snapshots": "load_date",
}


def write_csv(
    rows: DataFrame, path: str, delimiter: str = ",", zipped: bool = False
) -> None:
    """Write a new directory of CSV files that round-trip losslessly through `csv_reader`."""
    options = CSV_DIALECT | (FAST_GZIP if zipped else {})
    rows.write.options(**options, sep=delimiter, lineSep="\n").option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def csv_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    """Return a reader that preserves strings as is and fails fast on malformed records."""
    return spark.read.schema(schema).options(
        **CSV_DIALECT,
        lineSep="\n",
        multiLine=True,
        nullValue=NULL_MARKER,
        mode="FAILFAST",
    )


def extract_path(extract_dir: str, table: str) -> str:
    return f"{extract_dir}/{table.removeprefix('raw_')}.csv"


@dataclass(frozen=True)
class Extract:
    """An extract's rows, first-pass record count and per-column schema status.

    A column is 'declared', 'extra' if it is only in the files, or 'absent' if no file has it.
    """

    rows: DataFrame
    record_count: int
    statuses: dict[str, str]


def read_extract(
    spark: SparkSession,
    extract_dir: str,
    table: str,
    delimiter: str = ",",
    drifted: bool = False,
) -> Extract:
    """Read an extract with its declared schema, unioning its files by column name.

    Files are grouped by header, and each group is parsed with its own column order. Columns missing
    from a file are null in its rows. By default, columns absent from all files raise an error and
    extra columns are dropped with a warning. Set `drifted` to allow schema drift, which tolerates
    absent columns and keeps extra columns as strings.
    """
    paths_by_header = _group_files_by_header(spark, extract_path(extract_dir, table))
    names_by_header = {
        header: [
            name.lower() for name in next(csv.reader([header], delimiter=delimiter))
        ]
        for header in paths_by_header
    }
    declared = EXTRACT_SCHEMAS[table]
    present = set().union(*names_by_header.values())
    extra = sorted(present - declared.keys())
    statuses = {name: "declared" if name in present else "absent" for name in declared}
    statuses |= dict.fromkeys(extra, "extra")
    if not drifted or present.isdisjoint(declared):
        require_columns(table, present)
    for name, status in statuses.items():
        if status != "declared":
            log.warning("column %s of %s is %s", name, table, status)

    columns = declared | dict.fromkeys(extra if drifted else (), "string")
    parsed_dfs, record_count = [], 0
    for header, paths in paths_by_header.items():
        records = read_records(spark, paths, header, delimiter)
        parsed_dfs.append(
            _parse_records(records.rows, names_by_header[header], columns, delimiter)
        )
        record_count += records.count
    return Extract(reduce(DataFrame.union, parsed_dfs), record_count, statuses)


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    fs = HadoopFileSystem(spark, path)
    if not fs.exists(path):
        raise SourceError(f"there is no extract at {path}")
    nonempty_files = [name for name, size in fs.sizes(path).items() if size]
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(HEADER_READER_THREADS) as pool:
        for name, line in zip(
            nonempty_files, pool.map(fs.first_line, nonempty_files), strict=True
        ):
            if line:
                paths_by_header[line.removesuffix("\n").removesuffix("\r")].append(name)
    return paths_by_header


def _parse_records(
    records: DataFrame, names: list[str], columns: Mapping[str, str], delimiter: str
) -> DataFrame:
    """Parse records with fields `names` into the typed `columns`, failing on malformed records."""
    csv_schema = {
        f"field_{i}": columns.get(name, "string") for i, name in enumerate(names)
    }
    options = CSV_DIALECT | {
        "sep": delimiter,
        "nullValue": NULL_MARKER,
        "mode": "FAILFAST",
    }
    parsed = records.select(
        from_csv("record", to_ddl(csv_schema), options).alias("fields")
    )
    fields = {name: col(f"fields.field_{names.index(name)}") for name in names}
    return parsed.select(
        *(
            fields.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in columns.items()
        )
    )


def load_extracts(
    spark: SparkSession,
    extract_dir: str,
    warehouse_dir: str,
    tables: Iterable[str] = EXTRACT_SCHEMAS,
    delimiters: Mapping[str, str] | None = None,
    drifted: bool = False,
) -> DataFrame:
    """Create or replace the raw tables from their extracts and return a load report.

    `delimiters` overrides the default comma per table. A table is committed only if its row count
    matches the source record count. The report has one row per table and column: status, row count,
    null count and, for string columns, total characters.
    """

    def load_table(table: str) -> list[Sequence]:
        delimiter = (delimiters or {}).get(table, ",")
        extract = read_extract(spark, extract_dir, table, delimiter, drifted)
        target = Table.monthly(
            spark, f"{warehouse_dir}/{table}", DATE_COLUMNS.get(table)
        )
        loaded_df = target.replace(
            extract.rows, expected_rows=extract.record_count
        ).read()
        return _column_report(table, loaded_df, extract.statuses)

    return small_frame(
        spark,
        (
            row
            for report in run_concurrently(spark, load_table, tables)
            for row in report
        ),
        "table_name string, column_name string, status string, "
        "rows_loaded bigint, null_count bigint, text_chars bigint",
    )


def _column_report(
    table: str, df: DataFrame, statuses: Mapping[str, str]
) -> list[Sequence]:
    # Rename by position: extra column names come from the files and may contain any character.
    renamed_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    stat_exprs = []
    for name, dtype in renamed_df.dtypes:
        char_count = expr(
            f"coalesce(sum(length({name})), 0)" if dtype == "string" else "null"
        )
        stat_exprs.append(array(count_if(isnull(name)), char_count))
    row_count, *column_stats = renamed_df.agg(count("*"), *stat_exprs).first()
    log.info("loaded %d rows into %s", row_count, table)
    return [
        (table, name, statuses[name], row_count, *stats)
        for name, stats in zip(df.columns, column_stats, strict=True)
    ]
