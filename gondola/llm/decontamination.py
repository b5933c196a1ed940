"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed is a binary mask over consecutive words: only the words at its set bits are hashed.
Matching hashes align a document with a benchmark item, and each candidate match is then verified
by comparing the surrounding words.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    zip_with,
)

from gondola.llm.batches import decode_strings, map_batches
from gondola.llm.frames import exclude_doc_ids
from gondola.llm.words import fold_plain, hash_windows, split_words
from gondola.operators.joins import join_aggregates
from gondola.session import checkpoint_frame

# The bitmap that prefilters document seeds has 2 ** 8 slots per benchmark seed, up to 128 MiB.
EXTRA_PREFILTER_BITS = 8
MAX_SCREEN_BITS = 30
BROADCAST_SEEDS = 200_000


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for finding `window` aligned words with at most `substitutions` mismatches.

    For every combination of mismatch positions, at least one mask must fit in the window without
    covering a mismatch. This is validated on construction, so no overlap is missed.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "1110111",
        "110011011",
        "1100101011",
        "1101000111",
        "11010010011",
    )

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "the window must hold up to 32 words, and more than may differ"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.picks()
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask fits between substitutions at {mismatches}")

    def picks(self) -> list[list[int]]:
        masks = (mask.strip("0") for mask in self.masks)
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"] for mask in masks
        ]

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - 1 - min(offsets[-1] for offsets in self.picks())


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping (doc_id, item_id), with the best window's `agreeing_words`.

    `first_word` and `last_word` are the word offsets in the document where the first and last
    verified seeds start. Words are lowercased alphanumeric sequences, so punctuation and line
    breaks don't prevent a match. Positions outside either text count as substitutions.

    Only seeds that pass a bitmap prefilter of the benchmark seeds are shuffled, along with their
    context words. The bitmap size is capped, so a larger benchmark only raises the prefilter's
    false positive rate.
    """
    item_seeds = checkpoint_frame(
        _extract_seeds(benchmark, "item_id", seeds).drop("word").distinct()
    )
    seed_count = item_seeds.count()
    doc_seeds = _extract_seeds(
        docs, "doc_id", seeds, _build_prefilter(item_seeds, seed_count)
    )
    # Choose the join strategy explicitly: Spark would estimate the size from the benchmark text,
    # which is much smaller than its seeds.
    targets = item_seeds.hint("broadcast" if seed_count <= BROADCAST_SEEDS else "merge")
    hits = doc_seeds.join(
        targets.withColumnRenamed("around", "item_around"), ["seed", "mask"]
    )
    return (
        hits.withColumn(
            "agreeing", _max_window_matches(col("around"), col("item_around"), seeds)
        )
        .filter(col("agreeing") >= seeds.window - seeds.substitutions)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("agreeing").alias("agreeing_words"),
            F.min("word").alias("first_word"),
            F.max("word").alias("last_word"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Flag documents that overlap a benchmark item.

    Returns one row per row of `docs`, with doc_id, `contaminated`, `n_items` (the number of
    overlapping items) and `agreeing_words`.

    Null texts, empty texts and texts shorter than the match threshold never match on either side.
    Rows with the same doc_id, including null, get the same result. An empty benchmark flags no
    documents. Long texts are searched in full, other columns are ignored, and an empty `docs`
    returns no rows.
    """
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark, seeds)
        .groupBy(struct("doc_id").alias("key"))
        .agg(
            count("*").alias("n_items"), F.max("agreeing_words").alias("agreeing_words")
        )
    )
    doc_keys = docs.select(
        struct(col("doc_id").cast("long").alias("doc_id")).alias("key")
    )
    return join_aggregates(doc_keys, overlap_stats, ["key"]).select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("agreeing_words", lit(0)).alias("agreeing_words"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    return exclude_doc_ids(docs, find_benchmark_overlaps(docs, benchmark, seeds))


def _extract_seeds(
    df: DataFrame, key: str, seeds: SpacedSeeds, prefilter: Broadcast | None = None
) -> DataFrame:
    """Return one row per seed in each text, with its mask, starting word offset and context."""
    lead = seeds.lead
    window = seeds.window
    masks = seeds.picks()

    def extract_batch(batch: pa.RecordBatch) -> dict:
        words = split_words(decode_strings(batch["text"]), fold_plain)
        # Concatenate the texts with `window` zeros of padding around each. No word hashes to zero.
        text_starts = words.offsets + window * np.arange(1, len(words.offsets) + 1)
        stream = np.zeros(text_starts[-1], np.uint64)
        word_positions = np.arange(len(words.codes)) + window * (
            words.text_numbers() + 1
        )
        stream[word_positions] = words.hashes() | np.uint64(1)
        mask_hits = [
            _find_mask_hits(stream, mask, prefilter and prefilter.value)
            for mask in masks
        ]
        positions, hashes = (np.concatenate(column) for column in zip(*mask_hits))
        text_indices = text_starts.searchsorted(positions, "right") - 1
        context = stream[positions[:, None] + np.arange(-lead, window)].astype(np.int32)
        return {
            key: batch[key].take(text_indices),
            "mask": np.repeat(
                np.arange(len(masks)), [len(hits) for hits, _ in mask_hits]
            ),
            "seed": hashes.view(np.int64),
            "word": positions - text_starts[text_indices],
            "around": pa.FixedSizeListArray.from_arrays(context.ravel(), lead + window),
        }

    schema = f"{key} long, mask int, seed long, word long, around array<int>"
    return map_batches(
        df.select(col(key).cast("long"), "text"), extract_batch, schema, "text"
    )


def _find_mask_hits(
    stream: np.ndarray, mask_offsets: list[int], prefilter: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes where a mask covers no padding and passes the prefilter."""
    hashes = hash_windows(stream, mask_offsets)
    if prefilter is None:
        positions = np.arange(len(hashes))
    else:
        slots = (hashes >> np.uint64(62 - len(prefilter).bit_length())).view(np.int64)
        positions = np.flatnonzero(prefilter.take(slots >> 3))
        positions = positions[
            (prefilter[slots[positions] >> 3] >> (slots[positions] & 7)) & 1 == 1
        ]
    positions = positions[stream[positions[:, None] + mask_offsets].all(axis=1)]
    return positions, hashes[positions]


def _build_prefilter(item_seeds: DataFrame, seed_count: int) -> Broadcast:
    """Build and broadcast a bitmap with a bit set for the hash prefix of each benchmark seed."""
    prefix_bits = min(seed_count.bit_length() + EXTRA_PREFILTER_BITS, MAX_SCREEN_BITS)
    cells = (
        item_seeds.select(shiftrightunsigned("seed", 64 - prefix_bits).alias("slot"))
        .groupBy(shiftright("slot", 6).cast("int").alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (prefix_bits - 6), "<i8")
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _max_window_matches(left: Column, right: Column, seeds: SpacedSeeds) -> Column:
    """Return the maximum number of matching words in any window of two aligned sequences."""
    match_masks = aggregate(
        zip_with(left, right, lambda x, y: (x == y) & (x != 0)),
        lit(0).cast("long"),
        lambda acc, is_match: acc * 2 + is_match.cast("long"),
        lambda bits: array(
            *(
                bits.bitwiseAND((2**seeds.window - 1) << shift)
                for shift in range(seeds.lead + 1)
            )
        ),
    )
    return array_max(transform(match_masks, bit_count))
