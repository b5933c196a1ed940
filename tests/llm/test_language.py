"""Test language identification on held-out documents and edge cases."""

import numpy as np
import pytest

from gondola.llm import jobs
from gondola.llm.language import (
    NgramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from gondola.session import small_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, texts_frame, with_conflicting_columns
from tests.support import data_folder


def labelled_frame(spark, rows):
    return small_frame(spark, rows, "lang string, text string")


def test_identifies_language_of_held_out_documents(spark):
    data_dir = data_folder("sf0.01")
    docs = jobs.read_table(spark, data_dir, "documents")
    predictions = jobs.language_id(spark, data_dir).join(docs, "doc_id")
    held_out = predictions.filter("held_out").select("lang", "lang_pred").collect()
    assert len(held_out) > 200
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.97


def test_handles_edge_cases_ties_and_filtering(spark):
    training = [("en", "one long road"), ("ru", "одна дорога"), ("uk", "одна дорога")]
    model = fit_language_model(
        labelled_frame(spark, [*training, (None, "one"), ("xx", None)])
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, "ДОРОГА"), (20, "ДОРОГА"), (None, "road")]
    docs = with_conflicting_columns(
        texts_frame(spark, rows), "score", "lang_pred", "lang"
    )
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred == "und") == (row.score == 0) == (not has_letter)
        if row.doc_id == 20:
            assert (row.lang_pred, row.score) == ("ru", pytest.approx(0.5))
    filtered_df = filter_by_language(docs.filter("doc_id is distinct from 6"), model)
    assert filtered_df.columns == docs.columns
    assert set(filtered_df.select("doc_id", "score").collect()) == {
        (n, "extra") for n in (3, 7, None)
    }


def test_ngrams_are_independent_of_other_texts_in_batch():
    texts = ["", "Ab, c", "?", "d", "efghi jk", ""]
    batch_features, offsets = NgramHasher().sparse_rows(texts)
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert np.array_equal(
            batch_features[:, start:stop], NgramHasher().sparse_rows([text])[0]
        )


def test_handles_empty_inputs(spark):
    model = fit_language_model(labelled_frame(spark, []))
    docs = texts_frame(spark, [(1, "one")])
    assert identify_languages(docs, model).first()[2:] == ("und", 0)
    assert filter_by_language(docs.limit(0), model).count() == 0
