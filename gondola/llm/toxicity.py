"""Toxicity scoring and toxic span detection with a word-level conditional random field.

Forward-backward gives each word's marginal probability of being in a toxic span. Consecutive
high-probability words form the spans, and logistic regression on the top marginals scores the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, percent_rank

from gondola.llm.batches import decode_strings, iter_byte_slices, apply_text_udf
from gondola.llm.crf import (
    FeatureSequences,
    Crf,
    fit_crf,
    minimise_lbfgs,
    hash_word_features,
)
from gondola.llm.frames import sample_by_id, with_struct_fields
from gondola.llm.toxic_cues import tag_cues
from gondola.llm.words import (
    TokenizedTexts,
    fold_plain,
    lengths_to_offsets,
    split_words,
)
from gondola.session import checkpoint_frame

SPANS_SCHEMA = "array<struct<start int, end int>>"
TOP_WORDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """The word tagger and the logistic weights for pooled marginals (see `_pool_marginals`)."""

    tagger: Crf
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame, sample_docs: int = 2400, sample_bytes: int = 8_000_000
) -> ToxicityModel:
    """Fit a model on rows of doc_id, text and `toxic` (0 or 1), ignoring rows with a null label.

    Word labels come from the optional `toxic_spans` column, an array of structs of start and end
    in code points. Without it, they are inferred from cues that distinguish the toxic texts.

    Training uses a stratified sample of whole texts: at most `sample_docs` documents, a third of
    them toxic, and at most `sample_bytes` bytes. A duplicate doc_id counts once. Scores are
    calibrated to the toxic rate of all labelled rows. With no toxic examples, every score is low.
    """
    has_spans = "toxic_spans" in docs.columns
    spans = col("toxic_spans") if has_spans else lit(None).cast(SPANS_SCHEMA)
    labelled_df = docs.filter("toxic is not null").select(
        "doc_id", "text", (col("toxic") == 1).alias("toxic"), spans.alias("toxic_spans")
    )
    class_counts = dict(labelled_df.groupBy("toxic").count().collect())
    sample = _collect_sample(labelled_df, sample_docs, sample_bytes)
    is_toxic = np.array(sample["toxic"].to_pylist(), bool)
    offsets, codes, features, in_span = _featurise_sample(sample)
    word_labels = in_span if has_spans else tag_cues(offsets, codes, features, is_toxic)
    sequences = FeatureSequences.of(offsets, codes, features)
    tagger = fit_crf(sequences, word_labels)
    sample_counts = np.bincount(is_toxic, minlength=2)
    sample_weights = np.array(
        [class_counts[label] / sample_counts[int(label)] for label in is_toxic.tolist()]
    )
    pooled = _pool_marginals(tagger.marginals(sequences), offsets)
    return ToxicityModel(tagger, _fit_logistic(pooled, is_toxic, sample_weights))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, span_threshold: float = 0.5
) -> DataFrame:
    """Add `score` (0 to 1) and `spans` columns, scoring each full `text` independently.

    A span is a run of words with probability at least `span_threshold`, given as start and
    exclusive end in code points. There is no shuffle, all rows are kept, and existing `score` and
    `spans` columns are replaced. A null text or one with no words gets no spans and the baseline
    non-toxic score. Empty input gives empty output.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.tagger.weights)
    bias = model.tagger.bias
    coupling = model.tagger.coupling
    calibration = model.calibration

    def score_batch(texts: list[str]) -> dict:
        words = split_words(texts, fold_plain)
        sequences = FeatureSequences.of(
            words.offsets, words.codes, hash_word_features(words)
        )
        marginals = Crf(weights_bc.value, bias, coupling).marginals(sequences)
        return {
            "score": _sigmoid(_pool_marginals(marginals, words.offsets) @ calibration),
            "spans": _build_spans(
                words, marginals >= span_threshold, sequences.continues()
            ),
        }

    return with_struct_fields(
        docs,
        apply_text_udf(score_batch, f"score double, spans {SPANS_SCHEMA}", col("text")),
    )


def _collect_sample(df: DataFrame, sample_docs: int, sample_bytes: int) -> pa.Table:
    """Collect a stratified sample sorted by `draw`, applying the byte limit before collecting."""
    toxic_df = sample_by_id(df.filter("toxic"), sample_docs // 3)
    clean_df = sample_by_id(df.filter("not toxic"), sample_docs - sample_docs // 3)
    sampled_df = checkpoint_frame(toxic_df.union(clean_df))
    size = coalesce(octet_length("text"), lit(0))
    sizes = sampled_df.select("draw", "toxic", size.alias("size")).filter(
        col("size") <= sample_bytes
    )
    rank_in_class = percent_rank().over(Window.partitionBy("toxic").orderBy("draw"))
    cumulative_bytes = F.sum("size").over(Window.orderBy("turn", "toxic"))
    cumulative_df = sizes.withColumn("turn", rank_in_class).withColumn(
        "used", cumulative_bytes
    )
    within_limit_df = cumulative_df.filter(col("used") <= sample_bytes)
    sample = sampled_df.join(within_limit_df, ["draw", "toxic"], "left_semi").toArrow()
    return sample.sort_by([("draw", "ascending"), ("toxic", "ascending")])


def _featurise_sample(
    sample: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sample's word offsets, codes, feature hashes and annotated-span mask."""
    lengths = []
    hashes = []
    features = []
    in_span = []
    for row_slice in [slice(0), *iter_byte_slices(sample["text"])]:
        words = split_words(decode_strings(sample["text"][row_slice]), fold_plain)
        lengths.append(np.diff(words.offsets))
        features.append(hash_word_features(words))
        hashes.append(features[-1][0].take(words.codes))
        in_span.append(np.zeros(len(words.codes), bool))
        annotations = sample["toxic_spans"][row_slice].to_pylist()
        for spans, (first, stop) in zip(annotations, pairwise(words.offsets)):
            starts = words.starts[first:stop]
            ends = words.ends[first:stop]
            for span in spans or ():
                in_span[-1][first:stop] |= (starts < span["end"]) & (
                    ends > span["start"]
                )
    features = np.concatenate(features, axis=1)
    vocabulary, first_indices = np.unique(features[0], return_index=True)
    codes = vocabulary.searchsorted(np.concatenate(hashes))
    return (
        lengths_to_offsets(np.concatenate(lengths)),
        codes,
        features[:, first_indices],
        np.concatenate(in_span),
    )


def _pool_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an intercept and the top marginals per text; a sum would grow with text length."""
    pooled = np.zeros((len(offsets) - 1, 1 + TOP_WORDS))
    pooled[:, 0] = 1
    for row, (first, stop) in zip(pooled, pairwise(offsets.tolist())):
        top = np.sort(marginals[first:stop])[::-1][:TOP_WORDS]
        row[1 : 1 + len(top)] = top
    return pooled


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression, L2-regularised towards a prior.

    Under the prior, one high-probability word is enough to classify a text as toxic.
    """
    prior = np.array([-4.0, 6.0] + [3.0] * (TOP_WORDS - 1))

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        delta = coefficients - prior
        loss = sample_weights @ (np.logaddexp(0, log_odds) - log_odds * is_toxic)
        residuals = sample_weights * (_sigmoid(log_odds) - is_toxic)
        return loss + delta @ delta / 2, residuals @ features + delta

    return minimise_lbfgs(loss_and_gradient, prior, rounds=100)


def _build_spans(
    words: TokenizedTexts, in_span: np.ndarray, continues_text: np.ndarray
) -> pa.ListArray:
    continues_span = continues_text.copy()
    continues_span[1:-1] &= in_span[:-1] & in_span[1:]
    first_words = np.flatnonzero(in_span & ~continues_span[:-1])
    last_words = np.flatnonzero(in_span & ~continues_span[1:])
    bounds = [
        words.starts[first_words].astype(np.int32),
        words.ends[last_words].astype(np.int32),
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.ListArray.from_arrays(
        first_words.searchsorted(words.offsets).astype(np.int32), spans
    )
