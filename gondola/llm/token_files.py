"""ORC storage for token ids, supporting stripe-level reads and lookups by document id.

The files hold one row per document in ascending doc_id order:

    doc_id    indexed with a Bloom filter and min/max statistics in every row index entry
    shard     the file number
    offset    the number of token ids before this document in the same file
    n_tokens  the length of `ids`
    ids       the document's token ids plus the EOS id, run-length encoded like all ORC integers
"""

from __future__ import annotations

import os
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from gondola.llm.batches import iter_byte_slices, release_memory
from gondola.llm.tokenizing import CachingEncoder
from gondola.operators.joins import broadcast_if_small
from gondola.session import checkpoint_frame

FILE_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
ENCODE_BATCH_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Reads are parallel per stripe and skip `index_rows` rows at a time."""

    stripe_bytes: int = 16 * 1024 * 1024
    index_rows: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_rows,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int = 0,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each `text` in full, append `eos_id` and write the ids to the new directory `path`.

    Texts are sorted before tokenization, since they are smaller than their token ids. Only the
    driver needs access to `tokenizer_file`.

    Every row is written, including duplicates. A null or empty text produces only the EOS id. Rows
    with the same doc_id are ordered by a hash of the text, and null doc_ids sort last. Other
    columns are ignored, and empty input produces a directory that reads back as empty.
    """
    sc = docs.sparkSession.sparkContext
    state_bc = sc.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_worker_encoder(state_bc.value)
        tokens_written = 0
        for batch in batches:
            for row_slice in iter_byte_slices(batch["text"], ENCODE_BATCH_BYTES):
                ids = encoder.encode(batch["text"][row_slice], eos_id)
                offsets = ids.offsets.to_numpy().astype(np.int64) + tokens_written
                tokens_written = offsets[-1]
                key_columns = {
                    name: batch[name][row_slice] for name in ("doc_id", "shard")
                }
                yield pa.record_batch(
                    key_columns
                    | {"offset": offsets[:-1], "n_tokens": np.diff(offsets), "ids": ids}
                )
        release_memory()

    sorted_df = (
        docs.select(col("doc_id").cast("long"), "text")
        .orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        .withColumn("shard", spark_partition_id())
    )
    sorted_df.mapInArrow(encode_shard, FILE_SCHEMA).write.options(
        **layout.options()
    ).orc(path)


def _get_worker_encoder(state: dict) -> CachingEncoder:
    """Get or create the encoder, stored in the broadcast value to reuse its cache across tasks."""
    if "encoder" not in state:
        # Each task has one core, so stop `tokenizers` from starting a thread per machine core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        state["encoder"] = CachingEncoder(state["definition"])
    return state["encoder"]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored documents as doc_id, `start` (the global token offset), n_tokens and ids.

    Shard offsets are computed from the token counts alone, without reading any ids.
    """
    tokens_df = spark.read.schema(FILE_SCHEMA).orc(path)
    shard_lengths = tokens_df.groupBy("shard").agg(F.sum("n_tokens").alias("length"))
    shard_offset = F.sum("length").over(Window.orderBy("shard")) - col("length")
    shards = checkpoint_frame(
        shard_lengths.select("shard", shard_offset.alias("before"))
    )
    return tokens_df.join(broadcast_if_small(shards, shards.count()), "shard").select(
        "doc_id", (col("before") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def lookup_tokens(
    spark: SparkSession, path: str, doc_ids: Collection[int]
) -> DataFrame:
    """Look up token ids for a few documents, using statistics and Bloom filters to skip data."""
    tokens_df = spark.read.schema(FILE_SCHEMA).orc(path)
    return tokens_df.filter(col("doc_id").isin(*doc_ids)).select("doc_id", "ids")
