"""Split CSV files into records consistently, regardless of file size or task count.

A record ends at an LF or CRLF outside quotes, and empty lines are skipped. Files are read as
splittable text. Whether a line starts inside quotes is derived from the number of preceding lines
with an odd quote count, so even files with multiline fields are read in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from gondola.operators.joins import broadcast_if_small
from gondola.session import checkpoint_frame
from gondola.sources.raw import SourceError


@dataclass(frozen=True)
class CsvRecords:
    """Unparsed non-header records in a `record` column, and their count from the first pass."""

    rows: DataFrame
    count: int


def read_records(
    spark: SparkSession, paths: Sequence[str], header: str, delimiter: str
) -> CsvRecords:
    """Read the records of CSV files that share the same `header` line.

    Only files that contain multiline fields are shuffled.
    """
    lines = spark.read.text(list(paths), lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
        expr("""if(contains(value, '"'), regexp_count(value, '"') % 2, 0)""").alias(
            "odd"
        ),
    )
    is_header = col("line").isin(header, f"{header}\r")
    is_data = ~is_header & ~col("line").isin("", "\r")
    file_window = Window.partitionBy("file")
    split_stats = checkpoint_frame(
        lines.groupBy("file", "split")
        .agg(
            F.sum("odd").alias("odd_lines"),
            count_if(is_header).alias("headers"),
            count_if(is_data).alias("data_lines"),
        )
        .withColumn(
            "odd_through", F.sum("odd_lines").over(file_window.orderBy("split"))
        )
        .withColumn("odd_in_file", F.sum("odd_lines").over(file_window))
    )
    is_single_line = col("odd_in_file") == 0
    split_count, record_count, header_count, all_single_line, unclosed_quote_file = (
        split_stats.agg(
            F.count("*"),
            *(
                F.sum(when(is_single_line, col(c)).otherwise(0))
                for c in ("data_lines", "headers")
            ),
            bool_and(is_single_line),
            F.min(when(col("odd_in_file") % 2 == 1, col("file"))),
        ).first()
    )
    if unclosed_quote_file:
        raise SourceError(f"a quote in {unclosed_quote_file} is never closed")

    records = lines.select("line")
    if not all_single_line:
        indexed = lines.withColumn("place", monotonically_increasing_id())
        with_stats = indexed.join(
            broadcast_if_small(split_stats, split_count), ["file", "split"]
        )
        merged = checkpoint_frame(
            _merge_multiline_records(with_stats.filter(~is_single_line), delimiter)
        )
        merged_headers, merged_count = merged.agg(
            count_if(is_header), count_if(is_data)
        ).first()
        header_count = header_count + merged_headers
        record_count = record_count + merged_count
        records = with_stats.filter(is_single_line).select("line").union(merged)
    if header_count != len(paths):
        raise SourceError(
            f"{paths[0]} or a file with the same header repeats that header"
        )
    record = regexp_replace("line", r"\r\z", "").alias("record")
    return CsvRecords(records.filter(is_data).select(record), record_count)


def _merge_multiline_records(lines: DataFrame, delimiter: str) -> DataFrame:
    """Reassemble multiline records from their lines, failing if one has misplaced quotes."""
    split_window = Window.partitionBy("file", "split").orderBy("place")
    running_odd_count = (
        col("odd_through") - col("odd_lines") + F.sum("odd").over(split_window)
    )
    lines = lines.withColumn("odd_so_far", running_odd_count)
    is_fragment = (col("odd") == 1) | (col("odd_so_far") % 2 == 1)
    sorted_lines = sort_array(collect_list(struct("split", "place", "line")))["line"]
    merged = (
        lines.filter(is_fragment)
        .groupBy("file", expr("(odd_so_far + 1) div 2"))
        .agg(array_join(sorted_lines, "\n").alias("line"))
    )
    separator = re.escape(delimiter)
    field_regex = rf'(?:(?:"[^"]*+")++|[^"\n{separator}]*+)'
    is_well_formed = col("line").rlike(
        rf"\A{field_regex}(?:{separator}{field_regex})*+\r?\z"
    )
    quote_error = raise_error(concat(lit("misplaced quotes in "), "file"))
    validated = merged.select(when(is_well_formed, col("line")).otherwise(quote_error))
    return lines.filter(~is_fragment).select("line").union(validated)
