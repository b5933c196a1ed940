"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations, product
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from gondola.llm.components import find_connected_components
from gondola.llm.jaccard_join import drop_near_duplicates, jaccard_join
from gondola.llm.segments import PigeonholeScheme, allocate_probe_units
from gondola.session import small_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    texts_frame,
    with_conflicting_columns,
    random_words,
)


def shingles(text, width):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(rows, width, percent):
    shingle_sets = [shingles(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    valid_indices = [i for i, (doc_id, _) in enumerate(rows) if doc_id is not None]
    for left, right in combinations(valid_indices, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            degrees[left] += 1
            degrees[right] += 1
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    return [
        (
            doc_id,
            len(shingle_sets[i]),
            min(rows[member][0] for member in clusters[i]),
            degrees[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicate_corpus():
    """Build clusters and chains of near-duplicates of varied lengths, many sharing a passage."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate([2, 6, 11, 12, 20, 31, 47, 60, 95, 140, 400]):
        base = random_words(length, seed) + random_words(15, 99) * (seed % 2)
        for variant in range(45 if length == 60 else 9):
            words = list(base)
            for _ in range(rng.randrange(2 + length // 40)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randrange(2)] = random_words(
                    rng.randrange(3), 1000 + variant
                )
            texts.append(" ".join(words))
            base = words if seed % 3 == 0 else base
    texts += [random_text(length, 50) for length in range(8, 70)]
    texts += [*EDGE_CASE_TEXTS, "ONE", "É x", "é x", "a b\u00a0😀 İ", None, ""]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return rows + [
        rows[0],
        rows[1],
        (rows[2][0], random_text(71, 50)),
        (None, random_text(30, 50)),
    ]


@pytest.mark.parametrize(
    "width, percent, block_sets", [(3, 90, 1000), (5, 80, 7), (1, 50, 20)]
)
def test_components_and_degrees_match_brute_force(spark, width, percent, block_sets):
    rows = make_near_duplicate_corpus()
    docs = with_conflicting_columns(
        texts_frame(spark, rows), "size", "band", "component_id", "fingerprint"
    )
    actual = jaccard_join(docs, width, percent / 100, block_sets).collect()
    expected = brute_force_clusters(rows, width, percent)
    assert sum(degree for *_, degree in expected) > 500
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    long_text = random_text(200, 1)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (3, long_text + " more"),
        (4, random_text(200, 2)),
    ]
    rows += [(6, None), (7, None), (None, long_text)]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(texts_frame(spark, rows), "kept", "rows")
    )
    assert deduped_df.columns == ["doc_id", "text", "kept", "rows"]
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        3,
        4,
        6,
        7,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(texts_frame(spark, [])).count() == 0


def test_probe_allocation_is_within_one_unit_of_optimal():
    rng = np.random.default_rng(0)

    def total_cost(costs, allocation):
        return sum(cost[:units].sum() for cost, units in zip(costs, allocation))

    for _ in range(50):
        costs, units = rng.integers(0, 4, (5, 2)) ** 3, rng.integers(1, 10)
        candidates = [c for c in product(range(3), repeat=5) if sum(c) == units]
        allocation = allocate_probe_units(costs, units)
        assert allocation.sum() == units
        assert (
            total_cost(costs, allocation)
            <= min(total_cost(costs, c) for c in candidates) + costs.max()
        )
    assert allocate_probe_units(np.array([[900, 0], [0, 0], [1, 0]]), 3).tolist() == [
        0,
        2,
        1,
    ]


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.9, 1.0])
def test_set_probes_size_band_of_every_smaller_candidate(similarity):
    scheme = PigeonholeScheme.of(similarity)
    for smaller, larger in combinations(range(1, 200), 2):
        if scheme.are_similar(smaller, smaller + larger):
            assert scheme.bands(smaller)[0] in scheme.bands(larger)


def test_long_shuffled_path_resolves_to_single_root(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(71, 70)]
    roots = find_connected_components(
        small_frame(spark, edges, "node long, parent long")
    )
    assert sorted(map(tuple, roots.collect())) == [
        (node, 0) for node in range(1, 60)
    ] + [(71, 70)]
