"""Inner-product nearest neighbour search using binary quantization with exact reranking.

Query blocks are cross joined with index blocks into tiles of bounded size. Each tile scans the
codes and computes exact scores only for vectors whose error bound could put them in the top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from gondola.llm.bit_codes import (
    QuantizedVectors,
    encode,
    estimate_inner_products,
    random_rotation,
)
from gondola.session import checkpoint_frame, force_repartition

# Low-dimensional vectors are rotated into more dimensions, because error scales as 1 / sqrt(bits).
MIN_BITS = 256
MAX_DIMENSION = 8192
# Limit on rows per block times bits per code, which bounds the memory used by a tile.
MAX_BLOCK_CELLS = 2_500_000
RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class BitIndex:
    """A binary-quantized vector index.

    `rows` holds vec_id, embedding, code, scale and error. `frame` holds the centroid and rotation.
    """

    rows: DataFrame
    size: int
    dimension: int
    bits: int
    frame: Broadcast


def build_index(
    vectors: DataFrame, min_bits: int = MIN_BITS, seed: int = 0
) -> BitIndex:
    """Build an index by mean-centring and quantizing every valid `embedding`.

    Rows are dropped if their vec_id is null, or their vector is null, zero, contains a null or
    non-finite component, or does not have the most common dimension. Duplicate vec_ids keep the
    lexicographically smallest vector. Other columns are ignored. Empty input gives an empty index.
    """
    valid_df = checkpoint_frame(_filter_valid_vectors(vectors))
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dimension, size = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    if dimension > MAX_DIMENSION:
        raise ValueError(
            f"the rotation of {dimension} dimensions is too large to broadcast"
        )
    valid_df = valid_df.filter(F.size("embedding") == dimension)
    centroid = np.zeros(dimension)
    for pos, mean in (
        valid_df.select(posexplode("embedding")).groupBy("pos").avg("col").collect()
    ):
        centroid[pos] = mean
    bits = max(dimension, min_bits, 2)
    sc = vectors.sparkSession.sparkContext
    transform_bc = sc.broadcast((centroid, random_rotation(dimension, bits, seed)))
    step = max(MAX_BLOCK_CELLS // bits, 1)

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        )
        for chunk in chunks:
            codes = encode(_to_matrix(chunk["embedding"]), *transform_bc.value)
            packed = pa.array([row.tobytes() for row in codes.bits], pa.binary())
            names = [*chunk.schema.names, "code", "scale", "error"]
            yield pa.record_batch(
                [*chunk.columns, packed, codes.scales, codes.errors], names
            )

    schema = f"{valid_df.schema.toDDL()}, code binary, scale double, error double"
    return BitIndex(
        checkpoint_frame(valid_df.mapInArrow(add_codes, schema)),
        size,
        dimension,
        bits,
        transform_bc,
    )


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 3.0,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the top `k` matches found per query: query_id, 1-based rank, vec_id and exact score.

    A vector is reranked unless its estimate plus `confidence` standard errors is below the k-th
    exact score. Self-matches are excluded, ties go to the smaller vec_id, and all candidates are
    returned if there are fewer than `k`. Queries that fail the index's validation return no rows.

    Every code is scanned for every query, so the cost is queries x codes, spread evenly over tiles.
    """
    queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimension
    )
    block_rows = block_rows or max(MAX_BLOCK_CELLS // index.bits, 1)
    sizes = {"row": queries.count(), "column": index.size}
    n_blocks = {
        axis: max(math.ceil(size / block_rows), 1) for axis, size in sizes.items()
    }
    transform_bc = index.frame

    def group_by_tile(vectors: DataFrame, axis: str, other_axis: str) -> GroupedData:
        blocked = vectors.withColumn(
            axis, pmod(xxhash64("vec_id"), n_blocks[axis]).cast("int")
        )
        tiled = blocked.withColumn(
            other_axis, explode(sequence(lit(0), lit(n_blocks[other_axis] - 1)))
        )
        return force_repartition(tiled, "row", "column").groupBy("row", "column")

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(index_block):
            return RESULT_SCHEMA.empty_table()
        columns = zip(
            *_top_k_in_tile(query_block, index_block, transform_bc.value, k, confidence)
        )
        return pa.table([np.concatenate(column) for column in columns], RESULT_SCHEMA)

    matches = (
        group_by_tile(queries, "row", "column")
        .cogroup(group_by_tile(index.rows, "column", "row"))
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _top_k_in_tile(
    query_block: pa.Table,
    index_block: pa.Table,
    transform: tuple,
    k: int,
    confidence: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids = index_block["vec_id"].to_numpy()
    vectors = _to_matrix(index_block["embedding"].combine_chunks())
    packed = np.frombuffer(b"".join(index_block["code"].to_pylist()), np.uint8).reshape(
        len(ids), -1
    )
    codes = QuantizedVectors(
        packed, index_block["scale"].to_numpy(), index_block["error"].to_numpy()
    )
    # The second term covers rounding error in estimates that would otherwise be exact.
    margins = confidence * codes.errors + 1e-5 * np.linalg.norm(vectors, axis=1)
    queries = _to_matrix(query_block["embedding"].combine_chunks())
    norms = np.linalg.norm(queries, axis=1)
    estimates = estimate_inner_products(codes, queries / norms[:, None], *transform)
    query_ids = query_block["vec_id"].to_numpy()
    for query_id, query, norm, estimate in zip(query_ids, queries, norms, estimates):
        is_candidate = ids != query_id
        if len(ids) > 2 * k:
            shortlist = np.argpartition(estimate, -2 * k - 1)[-2 * k - 1 :]
            threshold = np.sort(vectors[shortlist[is_candidate[shortlist]]] @ query)[-k]
            is_candidate &= estimate + margins >= threshold / norm
            is_candidate[shortlist] = ids[shortlist] != query_id
        # Sum row by row so that identical vectors get identical scores regardless of position.
        scores = (vectors[is_candidate] * query).sum(axis=1)
        top_k = np.lexsort((ids[is_candidate], -scores))[:k]
        yield np.full(len(top_k), query_id), ids[is_candidate][top_k], scores[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    is_nonzero = exists("embedding", lambda value: value != 0)
    is_valid = forall("embedding", is_finite) & is_nonzero
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_valid)
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
