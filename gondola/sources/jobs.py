"""Jobs that process the CSV sales files sent by stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gondola.session import resolve_output_dir
from gondola.sources import sales_files
from gondola.sources.raw import read_source
from gondola.sources.tables import store


def load_sales_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load files with varying headers into one typed table and quarantine invalid lines."""
    files_df = read_source(spark, data_dir, "raw_sales_files")
    return sales_files.load_files(files_df, resolve_output_dir(spark, out_dir)).accepted


def sales_file_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine each rejected line with its rejection reason so that stores can resend it."""
    validated_df = sales_files.validate_lines(
        read_source(spark, data_dir, "raw_sales_files")
    )
    quarantine_path = f"{resolve_output_dir(spark, out_dir)}/sales_file_quarantine"
    return store(sales_files.rejected_lines(validated_df), quarantine_path)


def sales_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's columns and inferred types to reveal schema drift."""
    return sales_files.infer_column_types(
        read_source(spark, data_dir, "raw_sales_files")
    )
