"""Weighted mixing of corpus sources, using only DataFrame operations.

Each source's documents are ordered pseudorandomly and their words packed into fixed-length blocks.
The mix is a sequence of slots, split into shards. Each shard samples how many of its slots go to
each source, and a per-source permutation maps the source's k-th slot to a block.
The output is deterministic for a given seed, so reruns and recomputed tasks give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gondola.llm.frames import temp_column_name
from gondola.operators.joins import join_aggregates
from gondola.operators.ordering import running_total, explode_duplicates
from gondola.session import checkpoint_frame, force_repartition

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `volume` times the corpus word count, up to `max_epochs` per source."""

    max_epochs: int = 3
    volume: float = 1.0
    block_words: int = 512
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The per-document sample counts and shard layout of a mix.

    `documents` has one row per input row: doc_id, source, text_hash, size, source_size, target,
    `taken` (words sampled, including repeats) and `copies` (times its first word is sampled).
    `pieces` describes the shard contents: shard, slot, `offset` within the slot's block, doc_id,
    first_word (zero-based) and n_words.
    """

    documents: DataFrame
    pieces: DataFrame


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources in code point order, with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return array(*map(lit, weights))[source_index % len(weights)]


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of `docs` that samples each source in proportion to `weight`.

    `weight` is evaluated on a table with one row per `source`, the only data moved to a single
    partition. Targets are capped at `max_epochs` times the source size, and the excess is
    redistributed to the other sources by weight. Each source contributes its rounded target.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled, nor
    are sources with a null or non-positive weight. Duplicate rows count as separate documents. Long
    texts span multiple blocks. Other columns are ignored, and empty input gives an empty mix.
    """
    doc_sizes = checkpoint_frame(
        docs.select(
            "doc_id",
            struct("source").alias("key"),
            xxhash64("text").alias("text_hash"),
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    sources = checkpoint_frame(_compute_source_targets(doc_sizes, weight, config))
    slots = checkpoint_frame(
        _assign_blocks_to_slots(_allocate_shard_slots(sources, config), sources, config)
    )
    packed = _pack_into_blocks(doc_sizes, config)

    block_start = col("block") * config.block_words
    piece_start = greatest("before", block_start)
    piece_end = least(col("before") + col("size"), block_start + col("block_length"))
    n_words = when(
        col("slot").isNotNull(), greatest(piece_end - piece_start, lit(0))
    ).otherwise(0)
    pieces = packed.join(slots, ["key", "block"], "left").withColumns(
        {
            "offset": piece_start - block_start,
            "first_word": piece_start - col("before"),
            "n_words": n_words,
        }
    )
    doc_keys = ["key", "doc_id", "text_hash", "size"]
    sample_counts = pieces.groupBy(*doc_keys, "before").agg(
        F.sum("n_words").alias("taken"),
        count_if((col("first_word") == 0) & (col("n_words") > 0)).alias("copies"),
    )
    empty_docs = doc_sizes.filter("size = 0").withColumns(
        {"taken": lit(0), "copies": lit(0)}
    )
    documents = join_aggregates(
        sample_counts.drop("before").unionByName(empty_docs), sources, ["key"]
    ).select(
        "doc_id",
        "key.source",
        "text_hash",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
    )
    sampled_pieces = pieces.filter("n_words > 0")
    layout = sampled_pieces.select(
        "shard", "slot", "offset", "doc_id", "first_word", "n_words"
    )
    return MixPlan(documents, layout)


def mix_documents(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Sample whole documents, emitting one copy each time a document's first block is drawn.

    A document's expected word count matches `plan_mix`, and no text is truncated. All columns are
    preserved. Rows with the same doc_id, source and text are represented by one of them.
    """
    key_col = temp_column_name()
    copies_col = temp_column_name()
    copy_counts = (
        plan_mix(docs, weight, config)
        .documents.filter("copies > 0")
        .groupBy(struct("doc_id", "source", "text_hash").alias(key_col))
        .agg(F.sum("copies").alias(copies_col))
    )
    join_key = struct("doc_id", "source", xxhash64("text").alias("text_hash"))
    distinct_docs = docs.select(
        join_key.alias(key_col), struct("*").alias("row")
    ).dropDuplicates([key_col])
    sampled_docs = distinct_docs.join(copy_counts, key_col).select(
        "row", col(copies_col).alias("copies")
    )
    return explode_duplicates(sampled_docs).select("row.*")


def permute(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `count` - 1, seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up the indices
    and swaps each pair at random, so it is a bijection for any count and needs no lookup table.
    """

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = pmod(pmod(round_key, count) - position, count)
        should_swap = xxhash64(round_key, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(SHUFFLE_ROUNDS))
    round_keys = transform(rounds, lambda round_number: xxhash64(key, round_number))
    return aggregate(round_keys, index.cast("long"), swap_or_not)


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Compute each source's size and target word count by water-filling.

    Sources with the lowest capacity per unit of weight reach their cap first. Capping each prefix
    of that order leaves a level (words per unit of weight) for the remaining sources, and the
    final level after redistribution is the maximum of these.
    """
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "key.source")
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("room", col("source_size") * config.max_epochs)
    )
    capacity_window = Window.orderBy(
        try_divide("room", "weight").asc_nulls_last(), "key"
    )
    capped_window = capacity_window.rowsBetween(Window.unboundedPreceding, -1)
    uncapped_window = capacity_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    global_window = Window.partitionBy()
    budget = F.sum("source_size").over(global_window) * config.volume
    remaining_budget = budget - coalesce(F.sum("room").over(capped_window), lit(0))
    levels = sources.withColumn(
        "level", try_divide(remaining_budget, F.sum("weight").over(uncapped_window))
    )
    share = coalesce(F.max("level").over(global_window) * col("weight"), lit(0.0))
    return levels.select(
        "key", "source_size", least(share, col("room")).alias("target")
    )


def _block_counts(config: MixConfig) -> dict[str, Column]:
    """Return columns for a source's block count, full epochs and words in the last partial epoch."""
    target_words = "bigint(round(target))"
    return {
        "blocks": expr(
            f"(source_size + {config.block_words - 1}) div {config.block_words}"
        ),
        "full_epochs": expr(f"{target_words} div source_size"),
        "last_words": expr(f"{target_words} % source_size"),
    }


def _allocate_shard_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many slots of each shard go to each source.

    The counts are multinomial in the targets, conditional on each source's total: each source is
    exploded to one row per required block, and a permutation assigns those rows to slots.
    Independent draws would miss the targets of small sources and exceed their caps.
    """
    partial_epoch_blocks = ceil(col("last_words") / config.block_words)
    block_quotas = (
        sources.filter("source_size > 0")
        .withColumns(_block_counts(config))
        .select(
            "key",
            (col("full_epochs") * col("blocks") + partial_epoch_blocks).alias("copies"),
        )
        .withColumn(
            "first", F.sum("copies").over(Window.orderBy("key")) - col("copies")
        )
        .withColumn("slots", F.sum("copies").over(Window.partitionBy()))
    )
    slot = permute(col("first") + col("copy_no"), col("slots"), lit(config.seed))
    assignments = explode_duplicates(block_quotas).select(
        "key", floor(slot / config.shard_blocks).alias("shard")
    )
    return assignments.groupBy("key", "shard").agg(F.count("*").alias("copies"))


def _assign_blocks_to_slots(
    slot_counts: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign a block to each slot of each shard, with the number of its words to use.

    A source's blocks are sampled without replacement and reordered every epoch. Its partial last
    block ends each epoch, and its final draw is truncated at the target.
    """
    block_words = config.block_words
    draw_offsets = join_aggregates(
        running_total(slot_counts, ["key"], ["shard"], "copies"), sources, ["key"]
    )
    draws = (
        force_repartition(draw_offsets.withColumns(_block_counts(config)), "shard")
        .withColumn("draw", explode(expr("sequence(before, before + copies - 1)")))
        .withColumns({"epoch": expr("draw div blocks"), "turn": expr("draw % blocks")})
    )
    position = col("turn")
    full_blocks = expr(f"source_size div {block_words}")
    epoch_seed = xxhash64(lit(config.seed), "key", "epoch")
    block = when(
        position < full_blocks, permute(position, full_blocks, epoch_seed)
    ).otherwise(position)
    remaining_words = when(
        col("epoch") == col("full_epochs"), col("last_words") - position * block_words
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(epoch_seed, position), "key", "draw"
    )
    return draws.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "key",
        block.alias("block"),
        least(remaining_words, lit(block_words)).alias("block_length"),
    )


def _pack_into_blocks(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per block a document spans; `before` is its word offset within the source."""
    shuffled = doc_sizes.filter("size > 0").withColumn(
        "lot", xxhash64(lit(config.seed), "doc_id")
    )
    doc_offsets = running_total(
        shuffled, ["key"], ["lot", "doc_id", "text_hash", "size"], "size"
    )
    block_words = config.block_words
    blocks = expr(
        f"sequence(before div {block_words}, (before + size - 1) div {block_words})"
    )
    return doc_offsets.withColumn("block", explode(blocks)).drop("lot", "total")
