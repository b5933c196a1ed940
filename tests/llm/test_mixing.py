"""Test source mixing against a reference allocation, and verify the shard layout."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from gondola.llm.mixing import (
    MixConfig,
    round_robin_weights,
    mix_documents,
    permute,
    plan_mix,
)
from gondola.session import small_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)

SMALL_BLOCKS = MixConfig(block_words=16, shard_blocks=50)


def sourced_frame(spark, rows):
    return small_frame(spark, rows, "doc_id long, text string, source string")


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_source_allocation(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = [
            source for source in uncapped if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: 3 * sizes[source] for source in over_cap}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = rng.choices(
        ["B", "a", "b", "é", "😀", None], [2, 50, 10, 7, 3, 10], k=300
    )
    docs = [
        (n, random_text(rng.randrange(1, 90), n), source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [(1000 + n, text, "b") for n, text in enumerate(EDGE_CASE_TEXTS[:-1])]
    return (
        docs
        + edge_cases
        + [
            docs[0],
            docs[0],
            (None, random_text(3000, 0), "a"),
            (2000, None, "wordless"),
        ]
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs = with_conflicting_columns(
        sourced_frame(spark, rows), "size", "key", "taken", "weight"
    )
    return plan_mix(docs, round_robin_weights([5, 2, 1]), SMALL_BLOCKS)


def test_source_targets_match_reference_allocation(rows, mix):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    targets = expected_source_allocation(sizes)
    documents = mix.documents.collect()
    assert sum(targets[source] == 3 * size > 0 for source, size in sizes.items()) >= 2
    assert Counter((row.doc_id, row.size) for row in documents) == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in rows
    )
    for row in documents:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert not uses_python_udf(mix.documents)


def test_shards_are_packed_with_full_blocks_from_mixed_sources(rows, mix):
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    block_sizes, shard_sources = Counter(), {}
    for chunk in mix.pieces.orderBy("shard", "slot", "offset").collect():
        assert chunk.offset == block_sizes[chunk.shard, chunk.slot]
        block_sizes[chunk.shard, chunk.slot] += chunk.n_words
        shard_sources.setdefault(chunk.shard, Counter())[
            source_by_doc_id[chunk.doc_id]
        ] += (chunk.offset == 0)
    assert sorted(block_sizes) == [divmod(i, 50) for i in range(len(block_sizes))]
    assert max(block_sizes.values()) == 16
    assert sum(length < 16 for length in block_sizes.values()) <= 3 * 6
    full_shards = list(shard_sources.values())[:-1]
    assert all(len(counts) >= 4 for counts in full_shards)
    assert len({counts["a"] for counts in full_shards}) > 3


def test_mix_documents_is_deterministic_and_matches_plan(spark, rows, mix):
    docs = with_conflicting_columns(
        sourced_frame(spark, rows[::-1]).repartition(3), "copies", "row", "copy_no"
    )
    mixed_df = mix_documents(docs, round_robin_weights([5, 2, 1]), SMALL_BLOCKS)
    planned_copies = Counter()
    for row in mix.documents.collect():
        planned_copies[row.doc_id] += row.copies
    actual = mixed_df.collect()
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in actual) == +planned_copies
    assert {row[:3] for row in actual} < set(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_documents(sourced_frame(spark, []), round_robin_weights([1])).count() == 0
    )


def test_permutations_are_one_to_one_and_differ_by_key(spark):
    positions = [
        (count, key, pos)
        for count in (1, 2, 97)
        for key in (0, 1)
        for pos in range(count)
    ]
    df = small_frame(spark, positions, "count long, key long, place long")
    permutations = {}
    permuted = permute(col("place"), col("count"), col("key"))
    for count, key, new_pos in df.select("count", "key", permuted).collect():
        permutations.setdefault((count, key), []).append(new_pos)
    assert all(
        sorted(perm) == list(range(count)) for (count, _), perm in permutations.items()
    )
    assert sum(a == b for a, b in zip(permutations[97, 0], permutations[97, 1])) < 8
