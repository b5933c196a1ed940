"""Test benchmark overlap detection against a brute-force comparison of all alignments."""

import random
from itertools import combinations, product

import pytest

from gondola.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from gondola.session import small_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    texts_frame,
    with_conflicting_columns,
    random_words,
)


def items_frame(spark, texts):
    return small_frame(spark, enumerate(texts), "item_id long, text string")


def best_window(doc_words, item_words):
    pairs = product(enumerate(doc_words), enumerate(item_words))
    shifts = {i - j for (i, doc_word), (j, item_word) in pairs if doc_word == item_word}
    max_matches = 0
    for shift in shifts:
        matches = [
            0 <= i < len(doc_words) and doc_words[i] == word
            for i, word in enumerate(item_words, shift)
        ]
        max_matches = max(
            max_matches,
            *(sum(matches[start : start + 13]) for start in range(len(item_words))),
        )
    return max_matches


def test_overlaps_match_brute_force(spark, monkeypatch):
    # Simulate a benchmark that is too large to broadcast and fills much of the prefilter.
    monkeypatch.setattr("gondola.llm.decontamination.BROADCAST_SEEDS", 0)
    monkeypatch.setattr("gondola.llm.decontamination.MAX_SCREEN_BITS", 9)
    rng = random.Random(3)
    items = [random_words(length, length) for length in (9, 10, 13, 25, 40)]
    texts = [
        [
            "other" if pos in edited_positions else word
            for pos, word in enumerate(items[2])
        ]
        for num_edits in (3, 4)
        for edited_positions in combinations(range(13), num_edits)
    ]
    for seed in range(100, 400):
        item = rng.choice(items)[rng.randrange(3) :]
        passage = [word if rng.random() < 0.75 else "other" for word in item]
        prefix, suffix = (
            random_words(rng.randrange(4), seed + offset) for offset in (0, 1000)
        )
        texts.append(prefix + passage + suffix)
    docs = texts_frame(spark, enumerate(map(" ".join, texts)))
    actual = find_benchmark_overlaps(
        docs, items_frame(spark, map(" ".join, items))
    ).collect()
    expected = {
        (doc_id, item_id, max_matches)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (max_matches := best_window(text, item)) >= 10
    }
    assert len(expected) > 300
    assert {row[:3] for row in actual} == expected


def test_handles_edge_cases_and_reformatted_passages(spark):
    item = random_words(20, 1)
    reformatted = f"{random_text(50_000, 2)} “" + ",\n".join(item).upper() + "”"
    fragments = [(20, " ".join(item[:9])), (21, " ".join(item[9:18]))]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *fragments,
        *[(30, reformatted)] * 2,
        (None, " ".join(item)),
    ]
    docs = with_conflicting_columns(
        texts_frame(spark, rows), "contaminated", "seed", "key", "item_id"
    )
    benchmark = items_frame(spark, [None, "", "one", " ".join(item), " ".join(item)])
    flagged = flag_contaminated(docs, benchmark).collect()
    assert len(flagged) == len(rows)
    contaminated = sorted((tuple(row) for row in flagged if row.contaminated), key=str)
    assert contaminated == [(30, True, 2, 13), (30, True, 2, 13), (None, True, 2, 13)]
    clean_df = drop_contaminated(docs, benchmark)
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(rows) - 3)


def test_handles_empty_inputs(spark):
    docs = texts_frame(spark, [(1, random_text(30, 1))])
    assert drop_contaminated(docs, items_frame(spark, [])).count() == 1
    assert (
        flag_contaminated(
            docs.limit(0), items_frame(spark, [random_text(30, 1)])
        ).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        SpacedSeeds(masks=("111111",))
