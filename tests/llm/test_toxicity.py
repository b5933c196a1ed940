"""Test the CRF against brute force and toxicity scoring on held-out data. Insults are synthetic."""

from itertools import product

import numpy as np
import pytest

from gondola.llm import jobs
from gondola.llm.crf import FEATURE_BITS, FeatureSequences, Crf, hash_word_features
from gondola.llm.toxicity import SPANS_SCHEMA, fit_toxicity, score_toxicity
from gondola.llm.words import fold_plain, split_words
from gondola.session import small_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    texts_frame,
    with_conflicting_columns,
)
from tests.support import data_folder

LABELLED_SCHEMA = "doc_id long, text string, toxic int"


@pytest.mark.parametrize("coupling", [-3.0, 4.0])
def test_marginals_match_brute_force_enumeration(coupling):
    words = split_words(["a b c a d e f g b", "", "h", "c i j k l m"], fold_plain)
    sequences = FeatureSequences.of(
        words.offsets, words.codes, hash_word_features(words)
    )
    crf = Crf(np.random.default_rng(11).normal(size=1 << FEATURE_BITS), -2.0, coupling)
    expected = []
    for scores in np.split(
        sequences.word_scores(crf.weights) + crf.bias, words.offsets[1:-1]
    ):
        tags = np.array(list(product((0, 1), repeat=len(scores))))
        potentials = np.exp(
            tags @ scores + coupling * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        )
        expected += list(potentials @ tags / potentials.sum())
    assert crf.marginals(sequences) == pytest.approx(expected)


def test_f1_score_on_held_out_documents(spark):
    data_dir = data_folder("sf0.01")
    scored = jobs.toxicity(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    toxic, predicted = np.transpose(
        scored.filter("held_out").select("toxic", "predicted").collect()
    )
    assert toxic.sum() >= 10
    assert 2 * (toxic @ predicted) / (toxic.sum() + predicted.sum()) >= 0.8


def test_detects_annotated_phrases_at_correct_offsets(spark):
    rows = [(None, None, 0, None), (-1, "rotten turnip", None, None)]
    for n in range(60):
        prefix = random_text(5, n)
        span = {"start": len(prefix) + 1, "end": len(prefix) + 14}
        rows.append((n, f"{prefix} rotten turnip {random_text(5, n + 100)}", 1, [span]))
        non_toxic_text = f"{prefix} rotten {random_text(3, n + 200)} turnip {random_text(2, n + 300)}"
        rows.append((n + 100, non_toxic_text, 0, []))
    model = fit_toxicity(
        small_frame(
            spark, rows + rows[:5], f"{LABELLED_SCHEMA}, toxic_spans {SPANS_SCHEMA}"
        )
    )
    long_prefix = random_text(60_000, 999)
    expected = dict.fromkeys(
        [*EDGE_CASE_TEXTS, "a rotten plank and a turnip field"], []
    )
    expected |= {
        "😀 you Rotten, turnip! go": [(6, 20)],
        f"{long_prefix} rotten turnip now": [
            (len(long_prefix) + 1, len(long_prefix) + 14)
        ],
    }
    docs = texts_frame(spark, [(None, text) for text in expected] * 2)
    docs = with_conflicting_columns(docs, "score", "spans")
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == 2 * len(expected)
    for row in scored:
        assert list(map(tuple, row.spans)) == expected[row.text]
        assert 0 <= row.score <= 1 and (row.score >= 0.3) == bool(row.spans)


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark):
    duplicated_text = random_text(20, 500)
    rows = [(n, f"{duplicated_text} turnip", 1) for n in range(12)]
    rows += [
        (n, f"{random_text(9, n)} turnip {random_text(9, n + 500)}", 1)
        for n in range(100, 120)
    ]
    rows += [(n, random_text(20, n), 0) for n in range(200, 300)]
    rows += [
        (n + 300, f"{random_text(9, n)} {word}", 0)
        for n, word in enumerate(duplicated_text.split() * 2)
    ]
    model = fit_toxicity(small_frame(spark, rows, LABELLED_SCHEMA))
    docs = texts_frame(spark, [(0, duplicated_text), (1, "such a turnip")])
    non_toxic_row, toxic_row = sorted(score_toxicity(docs, model).collect())
    assert non_toxic_row.score < 0.3 <= toxic_row.score


def test_handles_empty_inputs(spark):
    model = fit_toxicity(small_frame(spark, [], LABELLED_SCHEMA))
    docs = texts_frame(spark, [(1, "a b c")])
    assert score_toxicity(docs, model).first().score < 0.3
    assert score_toxicity(docs.limit(0), model).count() == 0
