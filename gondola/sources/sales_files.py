"""Parse and validate the CSV files in which stores send missed sales lines and corrections.

Each file is one input row with its full contents in `body`, and each has its own header.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from gondola.functions.csv_fields import TYPE_PATTERNS, parse_strict, split_fields
from gondola.session import checkpoint_frame, run_concurrently
from gondola.sources.schemas import SALES_LINE_SCHEMA
from gondola.sources.tables import store

log = logging.getLogger(__name__)

CHUNK_LINES = 1000
LOADED_COLUMNS = ("file_id", "line_no", *SALES_LINE_SCHEMA)
QUARANTINE_COLUMNS = (
    "file_id",
    "line_no",
    "file_name",
    "raw_line",
    "reason",
    "bad_column",
)


def split_lines(files_df: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Explode files into a row per non-empty line: `line_no`, `raw_line`, `fields` and `header`.

    The header itself is line 1. Lines are repartitioned in chunks before their fields are parsed,
    so a very large file is spread across many tasks.
    """
    text = regexp_replace("body", r"\A\x{FEFF}?(?:\r?\n)*+", "")
    all_lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    lines = col("lines")
    metadata_columns = files_df.drop("body").columns
    chunk_starts = sequence(lit(1), size(lines), lit(chunk_lines))
    chunks = transform(chunk_starts, lambda start: F.slice(lines, start, chunk_lines))
    chunks_df = (
        files_df.filter(col("body").isNotNull())
        .withColumn("lines", all_lines)
        .withColumn("header", split_fields(lower(lines[0])))
        .select(
            *metadata_columns, "header", posexplode(chunks).alias("chunk_no", "chunk")
        )
    )
    return (
        chunks_df.repartition("file_id", "chunk_no")
        .select("*", posexplode("chunk").alias("offset", "raw_line"))
        .filter(col("raw_line") != "")
        .select(
            *metadata_columns,
            "header",
            (col("chunk_no") * chunk_lines + col("offset") + 1).alias("line_no"),
            "raw_line",
            split_fields(col("raw_line")).alias("fields"),
        )
    )


def _matches_header() -> Column:
    """Return whether a line has balanced quotes and the same field count as its header."""
    return coalesce(array_size("fields") == array_size("header"), lit(False))


def validate_lines(files_df: DataFrame) -> DataFrame:
    """Parse each data line into typed sales columns and set a rejection `reason` if invalid."""
    raw_cols = {name: col(f"{name}_text") for name in SALES_LINE_SCHEMA}
    field_lookups = {
        f"{name}_text": nullif(
            get("fields", (array_position("header", name) - 1).cast("int")), lit("")
        )
        for name in SALES_LINE_SCHEMA
    }
    typed = {
        name: parse_strict(raw_cols[name], dtype)
        for name, dtype in SALES_LINE_SCHEMA.items()
    }
    first_invalid_column = coalesce(
        *(
            when(raw.isNotNull() & col(name).isNull(), name)
            for name, raw in raw_cols.items()
        )
    )
    is_well_formed = _matches_header()
    has_id = raw_cols["transaction_id"].isNotNull()
    reason = (
        when(~is_well_formed, "field_count")
        .when(~has_id, "missing_id")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    return (
        split_lines(files_df)
        .filter(col("line_no") > 1)
        .withColumns(field_lookups)
        .withColumns(typed)
        .withColumn("bad_column", when(is_well_formed & has_id, first_invalid_column))
        .withColumn("reason", reason)
        .drop("header", "fields", *field_lookups)
    )


def accepted_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reason").isNull())


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


@dataclass(frozen=True)
class FileLoadResult:
    accepted: DataFrame
    rejected: DataFrame
    accepted_count: int
    rejected_count: int


def load_files(files_df: DataFrame, out_dir: str) -> FileLoadResult:
    """Parse the files once and overwrite the accepted-lines and quarantine tables."""
    validated_df = checkpoint_frame(validate_lines(files_df))
    outputs = {
        "sales_file_lines": accepted_lines(validated_df).select(*LOADED_COLUMNS),
        "sales_file_quarantine": rejected_lines(validated_df),
    }
    accepted_df, rejected_df = run_concurrently(
        files_df.sparkSession,
        lambda name: store(outputs[name], f"{out_dir}/{name}"),
        outputs,
    )
    line_count, rejected_count = validated_df.agg(count("*"), count("reason")).first()
    log.info(
        "accepted %d sales lines and rejected %d",
        line_count - rejected_count,
        rejected_count,
    )
    return FileLoadResult(
        accepted_df, rejected_df, line_count - rejected_count, rejected_count
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file."""
    value = col("value")
    # Treat the header line as a row of nulls so that header-only files still report their columns.
    cell = when(col("line_no") > 1, nullif(get("fields", "place"), lit("")))
    cells_df = (
        split_lines(files_df.select("file_id", "body"))
        .filter(_matches_header())
        .select("*", posexplode("header").alias("place", "column_name"))
        .withColumn("value", cell)
    )
    value_count = count(value)
    candidate_types = [
        when(
            (value_count > 0) & (count(parse_strict(value, dtype)) == value_count),
            dtype,
        )
        for dtype in TYPE_PATTERNS
    ]
    return cells_df.groupBy(
        "file_id", (col("place") + 1).alias("column_no"), "column_name"
    ).agg(
        value_count.alias("value_count"),
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
    )
