"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents that have the same shingle set.
2. Hash shingles into segments per size band. A set with more unique segments than the maximum
   allowed difference cannot have a match, which prunes most of a corpus.
3. Build an inverted index of the remaining sets on their segment subsets and those subsets'
   one-deletion neighbourhoods. Each set probes the segments with the shortest posting lists.
4. Merge the probed lists by anchor (a list's minimum set_id), split them into tiles of bounded
   size, and compute exact intersection sizes within each tile.
5. Merge the tiles' spanning stars into connected components.

No step materialises all pairs or truncates a posting list. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from gondola.llm.batches import decode_strings, map_batches
from gondola.llm.components import find_connected_components
from gondola.llm.frames import checkpoint_and_cleanup, temp_column_name
from gondola.llm.segments import (
    PigeonholeScheme,
    allocate_probe_units,
    fingerprint,
    iter_shingle_sets,
)
from gondola.llm.tiles import LINKS_SCHEMA, verify_tile
from gondola.operators.joins import join_aggregates, broadcast_if_small
from gondola.session import checkpoint_frame, force_repartition

# Approximate limits on the sets and shingles in a block (one side of a tile).
SETS_PER_BLOCK = 500
SHINGLES_PER_BLOCK = 200_000


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have Jaccard similarity >= `similarity`.

    Words are split on ASCII whitespace, with A to Z lower-cased. Returns one row per input row with
    doc_id, n_shingles, component_id (the minimum doc_id in its connected component) and n_links
    (the number of other rows it links to directly).

    A text shorter than `width` words is a single shingle. A null or blank text has no shingles and
    no links. A row with a null doc_id is not matched and has no component. Duplicate rows link to
    each other like any identical texts, and different texts that share a doc_id are compared
    separately. Long texts are not truncated, other columns are ignored, and empty input returns
    no rows.
    """
    scheme = PigeonholeScheme.of(similarity)
    texts = docs.select(col("doc_id").cast("long"), "text")
    doc_fingerprints = checkpoint_frame(_compute_fingerprints(texts, width, scheme))
    distinct_sets = checkpoint_frame(
        doc_fingerprints.filter("fingerprint is not null")
        .groupBy("fingerprint", "size", "bands")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    candidates = checkpoint_and_cleanup(
        _find_candidates(texts, distinct_sets, width, scheme)
    )
    shingled = checkpoint_and_cleanup(_with_shingles(texts, candidates, width))
    entries = checkpoint_and_cleanup(_build_inverted_index(shingled, scheme))
    probes = checkpoint_frame(_select_probes(entries, scheme))
    links = checkpoint_and_cleanup(
        _verify_candidates(
            _build_memberships(entries, probes), shingled, scheme, sets_per_block
        )
    )
    return _assign_document_components(doc_fingerprints, distinct_sets, links)


def _compute_fingerprints(
    texts: DataFrame, width: int, scheme: PigeonholeScheme
) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = list(iter_shingle_sets(decode_strings(batch["text"]), width))
        valid_id_mask = batch["doc_id"].is_valid().to_pylist()
        return {
            "doc_id": batch["doc_id"],
            "size": [len(shingles) for shingles in shingle_sets],
            "bands": [
                [
                    (band, scheme.max_difference_in(size, band))
                    for band in scheme.bands(size)
                ]
                for size in map(len, shingle_sets)
            ],
            "fingerprint": [
                fingerprint(shingles) if has_id and len(shingles) else None
                for shingles, has_id in zip(shingle_sets, valid_id_mask)
            ],
        }

    bands_type = "array<struct<band long, max_difference long>>"
    schema = f"doc_id long, size long, bands {bands_type}, fingerprint binary"
    return map_batches(texts, fingerprint_batch, schema, "text")


def _find_candidates(
    texts: DataFrame, distinct_sets: DataFrame, width: int, scheme: PigeonholeScheme
) -> DataFrame:
    """Return the sets that could have a match, with the bands in which a match is possible."""

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        result = {"fingerprint": [], "band": [], "subsets": []}
        for shingles in iter_shingle_sets(decode_strings(batch["text"]), width):
            set_fingerprint = fingerprint(shingles)
            for band in scheme.bands(len(shingles)):
                result["fingerprint"].append(set_fingerprint)
                result["band"].append(band)
                result["subsets"].append(
                    scheme.signatures(shingles, band)[0].view(np.int64)
                )
        return result

    owner_key = xxhash64("fingerprint", "band").alias("owner")
    unique_segment_counts = (
        map_batches(
            texts,
            compute_signatures,
            "fingerprint binary, band long, subsets array<long>",
            "text",
        )
        .select(owner_key, "subsets")
        .select("owner", explode("subsets").alias("subset"))
        .groupBy("subset")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("own_segments"))
    )
    return (
        distinct_sets.select("*", inline("bands"))
        .select("*", owner_key)
        .join(unique_segment_counts, "owner", "left")
        .filter("coalesce(own_segments, 0) <= max_difference")
        .groupBy("set_id", "doc_id", "fingerprint", "copies")
        .agg(collect_list("band").alias("bands"))
    )


def _with_shingles(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Add each candidate set's shingles, recomputed from its document with the lowest doc_id."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = list(iter_shingle_sets(decode_strings(batch["text"]), width))
        return {
            "fingerprint": [fingerprint(shingles) for shingles in shingle_sets],
            "size": [len(shingles) for shingles in shingle_sets],
            "shingles": [shingles.tobytes() for shingles in shingle_sets],
        }

    candidate_ids = broadcast_if_small(candidates.select("doc_id"), candidates.count())
    schema = "fingerprint binary, size long, shingles binary"
    return (
        map_batches(
            texts.join(candidate_ids, "doc_id", "left_semi"),
            shingle_batch,
            schema,
            "text",
        )
        .dropDuplicates(["fingerprint"])
        .join(candidates, "fingerprint")
        .select("set_id", "size", "copies", "bands", "shingles")
    )


def _build_inverted_index(shingled: DataFrame, scheme: PigeonholeScheme) -> DataFrame:
    """Return the index entries that could match another set, with their posting list statistics.

    An entry is a segment's subset, either in full or with one shingle deleted. Each signature has a
    posting list for either kind of entry, containing only the sets that are in their own band.
    """

    def iter_entries(batch: pa.RecordBatch) -> Iterator[dict]:
        for row in batch.to_pylist():
            shingles = np.frombuffer(row["shingles"], np.uint64)
            for band in row["bands"]:
                subsets, segment_ids = scheme.signatures(shingles, band)
                signatures = np.concatenate(
                    [subsets, subsets[segment_ids] - shingles]
                ).view(np.int64)
                yield {
                    "set_id": np.full(len(signatures), row["set_id"]),
                    "size": np.full(len(signatures), len(shingles)),
                    "band": np.full(len(signatures), band),
                    "slot": np.concatenate(
                        [2 * np.arange(len(subsets)), 2 * segment_ids + 1]
                    ),
                    "signature": signatures,
                }

    def index_batch(batch: pa.RecordBatch) -> dict:
        parts = list(iter_entries(batch))
        return {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }

    schema = "set_id long, size long, band long, slot long, signature long"
    entries = map_batches(shingled, index_batch, schema, "shingles")
    posting_stats = entries.groupBy("signature").agg(
        count_if(_is_full_segment() & _is_in_own_band()).alias("n_whole"),
        count_if(~_is_full_segment() & _is_in_own_band()).alias("n_deleted"),
        F.min(when(_is_in_own_band(), col("set_id"))).alias("anchor"),
        (bool_or(_is_full_segment()) & (F.count("*") > 1)).alias("can_match"),
    )
    matchable_stats = posting_stats.filter("can_match and anchor is not null").drop(
        "can_match"
    )
    return join_aggregates(entries, matchable_stats, ["signature"]).filter(
        "anchor is not null"
    )


def _is_full_segment() -> Column:
    """Check for a full subset: slot 2s holds segment s in full, and slot 2s + 1 its deletions."""
    return col("slot") % 2 == 0


def _is_in_own_band() -> Column:
    return col("size") <= col("band")


def _select_probes(entries: DataFrame, scheme: PigeonholeScheme) -> DataFrame:
    """Select the posting lists each set probes, using its cheapest allocation of units to segments.

    A segment's first unit finds equal subsets. Its second finds subsets that differ by one shingle.
    """

    def build_lookup(unit: int, targets_full: bool, cost: Column) -> Column:
        unit_index = col("slot") - col("slot") % 2 + unit
        fields = {"unit": unit_index, "cost": cost, "of_whole": lit(targets_full)}
        aliased = (value.alias(name) for name, value in fields.items())
        return struct(*aliased, "signature", "anchor")

    @arrow_udf("array<boolean>")
    def compute_probe_mask(
        sizes: pa.Array, bands: pa.Array, lookups: pa.Array
    ) -> pa.Array:
        units, costs = (
            lookups.values.field(name).to_numpy() for name in ("unit", "cost")
        )
        selected = np.zeros(len(units), bool)
        offsets = lookups.offsets.to_pylist()
        per_set = zip(sizes.to_pylist(), bands.to_pylist(), offsets, offsets[1:])
        for size, band, start, stop in per_set:
            set_units = units[start:stop]
            unit_costs = np.bincount(
                set_units, costs[start:stop], 2 * scheme.segments(band)
            )
            required_units = scheme.max_difference(size, min(size, band)) + 1
            allocation = allocate_probe_units(unit_costs.reshape(-1, 2), required_units)
            selected[start:stop] = set_units % 2 < allocation[set_units // 2]
        return pa.ListArray.from_arrays(lookups.offsets, selected)

    n_other_full = col("n_whole") - _is_in_own_band().cast("long")
    candidate_lookups = when(
        _is_full_segment(),
        array(
            build_lookup(0, True, n_other_full),
            build_lookup(1, False, col("n_deleted")),
        ),
    ).otherwise(array(build_lookup(1, True, col("n_whole"))))
    return (
        entries.withColumn("lookup", explode(candidate_lookups))
        .filter("lookup.cost > 0")
        .groupBy("set_id", "size", "band")
        .agg(collect_list("lookup").alias("lookups"))
        .withColumn("bought", compute_probe_mask("size", "band", "lookups"))
        .withColumn("chosen", F.filter("lookups", lambda _, i: col("bought")[i]))
        .withColumn("least", array_min("chosen.anchor"))
        # With a plain inline, Spark would infer a filter that evaluates the allocation UDF twice.
        .select("set_id", "band", "least", inline_outer("chosen"))
        .filter("anchor is not null")
        .drop("unit", "cost")
    )


def _build_memberships(entries: DataFrame, probes: DataFrame) -> DataFrame:
    """Return, per band and anchor, the sets that probe its posting lists or appear in a probed one.

    The lists that a set probes overlap heavily. Each anchor is therefore remapped to the minimum
    anchor its probing sets reach, so a near-duplicate group is verified once, not once per list.
    """
    postings = entries.filter(_is_in_own_band()).withColumn(
        "of_whole", _is_full_segment()
    )
    probe_counts = probes.groupBy("signature", "of_whole").agg(
        F.count("*").alias("readers")
    )
    postings = join_aggregates(
        postings, probe_counts, ["signature", "of_whole"]
    ).filter("readers > 0")
    keys = ["band", "anchor", "set_id"]
    roles = probes.select(*keys, lit(True).alias("is_probe")).unionByName(
        postings.select(*keys, lit(False).alias("is_probe"))
    )
    anchor_mapping = probes.groupBy("band", "anchor").agg(F.min("least").alias("least"))
    return checkpoint_frame(
        join_aggregates(roles, anchor_mapping, ["band", "anchor"])
        .groupBy("band", col("least").alias("anchor"), "set_id")
        .agg(
            bool_or("is_probe").alias("probes"),
            bool_or(~col("is_probe")).alias("listed"),
        )
    )


def _verify_candidates(
    memberships: DataFrame,
    shingled: DataFrame,
    scheme: PigeonholeScheme,
    sets_per_block: int,
) -> DataFrame:
    """Partition each anchor's sets into a grid of tiles and verify each tile.

    Probing sets are hashed to rows and indexed sets to columns. A long posting list that few sets
    probe therefore has a single row, and none of its sets is replicated in the shuffle.
    """
    block_size = greatest(
        least(SHINGLES_PER_BLOCK / col("band"), lit(sets_per_block)), lit(2)
    )
    grid_sizes = memberships.groupBy("band", "anchor").agg(
        ceil(count_if("probes") / block_size).alias("rows"),
        ceil(count_if("listed") / block_size).alias("columns"),
    )
    set_row, set_column = (
        pmod(xxhash64("set_id"), axis) for axis in ("rows", "columns")
    )

    def build_tiles(
        role_col: str, count_col: str, tile_fn: Callable[[Column], Column]
    ) -> Column:
        return when(
            col(role_col), transform(sequence(lit(0), col(count_col) - 1), tile_fn)
        )

    def build_tile(row: Column, column: Column) -> Column:
        flags = (row == set_row).alias("in_row"), (column == set_column).alias(
            "in_column"
        )
        return struct("anchor", row.alias("row"), column.alias("column"), *flags)

    set_tiles = array_union(
        build_tiles(
            "probes", "columns", lambda column: build_tile(set_row, column)
        ).otherwise(array()),
        build_tiles(
            "listed", "rows", lambda row: build_tile(row, set_column)
        ).otherwise(array()),
    )
    tile_members = (
        join_aggregates(memberships, grid_sizes, ["band", "anchor"])
        .withColumn("tiles", set_tiles)
        .groupBy("set_id", "band")
        .agg(
            collect_list(when(col("probes"), col("anchor"))).alias("probes"),
            collect_list(when(col("listed"), col("anchor"))).alias("listed"),
            flatten(collect_list("tiles")).alias("tiles"),
        )
        .join(shingled, "set_id")
        .select("*", inline("tiles"))
        .drop("tiles", "bands")
    )

    def verify(members: pa.Table) -> pa.Table:
        return verify_tile(scheme, members["anchor"][0].as_py(), members)

    keys = ["band", "anchor", "row", "column"]
    return (
        force_repartition(tile_members, *keys)
        .groupBy(*keys)
        .applyInArrow(verify, LINKS_SCHEMA)
    )


def _assign_document_components(
    doc_fingerprints: DataFrame, distinct_sets: DataFrame, links: DataFrame
) -> DataFrame:
    roots = find_connected_components(links.filter("parent < node"))
    degrees = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots, "node", "left")
    )
    set_components = distinct_sets.join(
        degrees.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).select(
        "fingerprint",
        "doc_id",
        coalesce("parent", "set_id").alias("root"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    component_ids = set_components.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_aggregates(
        doc_fingerprints,
        join_aggregates(set_components.drop("doc_id"), component_ids, ["root"]),
        ["fingerprint"],
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest doc_id in each `jaccard_join` component.

    All columns are preserved, as are rows with no links. Rows that share a retained doc_id are
    deduplicated by text.
    """
    components = jaccard_join(docs, width, similarity).filter("doc_id is not null")
    id_stats = components.groupBy("doc_id").agg(
        expr("bool_or(doc_id = component_id) as kept"), F.count("*").alias("rows")
    )
    id_col = temp_column_name()
    keep_col = temp_column_name()
    duplicate_ids = checkpoint_frame(
        id_stats.filter("not kept or rows > 1").drop("rows").toDF(id_col, keep_col)
    )
    count, has_repeated_ids = duplicate_ids.agg(F.count("*"), bool_or(keep_col)).first()
    join_condition = col("doc_id") == col(id_col)
    flagged = docs.join(
        broadcast_if_small(duplicate_ids, count), join_condition, "left"
    )
    result = flagged.filter(col(keep_col).isNull())
    if has_repeated_ids:
        result = result.union(
            flagged.filter(keep_col).dropDuplicates(["doc_id", "text"])
        )
    return result.drop(id_col, keep_col)
