"""Read source tables: plain `<name>.parquet` datasets or tables written by the extract loader."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gondola.sources.schemas import SOURCE_SCHEMAS, to_ddl
from gondola.sources.tables import Table


class SourceError(ValueError):
    """Raised when a source doesn't match its declared schema or format."""


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    table = Table(spark, f"{data_dir}/{name}")
    if table.exists():
        return table.read().select(*SOURCE_SCHEMAS[name])
    return spark.read.schema(to_ddl(SOURCE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def validate_source_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Check that a source table contains all of its declared columns."""
    table = Table(spark, f"{data_dir}/{name}")
    df = (
        table.read()
        if table.exists()
        else spark.read.parquet(f"{data_dir}/{name}.parquet")
    )
    require_columns(name, df.columns)


def require_columns(name: str, actual_columns: Iterable[str]) -> None:
    """Raise if a source is missing declared columns, which would otherwise be read as nulls."""
    found = {column.lower() for column in actual_columns}
    missing = [column for column in SOURCE_SCHEMAS[name] if column not in found]
    if missing:
        raise SourceError(f"{name} lacks the columns {', '.join(missing)}")
