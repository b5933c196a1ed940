"""Running numpy code over a text column in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

# Work arrays take tens of bytes per character, and are fastest while they fit the CPU's cache.
BATCH_BYTES = 512 * 1024


def iter_byte_slices(values: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Cut strings into runs of about `limit` bytes. A longer string stays whole."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    runs = (np.cumsum(sizes) - sizes) // limit
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(runs, prepend=-1)), len(values)]
    ):
        yield slice(int(start), int(stop))


def decode_strings(texts: pa.Array) -> list[str]:
    """Python strings, with null as the empty text and U+FFFD for bytes that aren't UTF-8."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in raw]


def release_memory() -> None:
    """Hand freed memory back. A worker outlives its task and would otherwise stay at its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    compute: Callable[[list[str]], Columns], schema: str, text: Column
) -> Column:
    """A struct column whose fields `compute` gives for a list of texts, one value per text."""
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    @arrow_udf(struct)
    def over_texts(texts: pa.Array) -> pa.Array:
        results = (
            compute(decode_strings(texts[run])) for run in iter_byte_slices(texts)
        )
        parts = [
            pa.RecordBatch.from_pydict(part, fields).to_struct_array()
            for part in results
        ]
        return pa.chunked_array(parts, pa.struct(fields)).combine_chunks()

    return over_texts(text)


def map_batches(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str,
) -> DataFrame:
    """Turn each batch of rows into any number of rows; `sized_by` names the large column."""
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in iter_byte_slices(batch[sized_by]):
                yield pa.RecordBatch.from_pydict(compute(batch[run]), fields)
        release_memory()

    return rows.mapInArrow(over_batches, struct)
