"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gondola.llm.batches import decode_strings, iter_byte_slices, apply_text_udf
from gondola.llm.frames import temp_column_name, with_struct_fields
from gondola.llm.words import GOLDEN_GAMMA, SPACE, to_code_points

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to `longest` into 2 ** `bits` buckets.

    Letters are lower-cased and consecutive non-letters collapse to a single space. N-grams that
    would cross the end of a text go to bucket 0, which has zero weight.
    """

    longest: int = 4
    bits: int = 16

    def sparse_rows(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram buckets, indexed by length and position, and the text offsets."""
        code_points, offsets = to_code_points(texts, _normalise_letter)
        keep_mask = code_points != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = True
        indices = np.flatnonzero(keep_mask)
        code_points = code_points.take(indices)
        offsets = np.searchsorted(indices, offsets)
        buckets = np.empty((self.longest, len(code_points)), np.intp)
        hashes = np.zeros(len(code_points), np.uint64)
        for shift, row in enumerate(buckets):
            hashes += np.roll(code_points, -shift)
            hashes *= GOLDEN_GAMMA
            np.right_shift(hashes, np.uint64(64 - self.bits), out=row.view(np.uint64))
            for distance_to_end in range(1, shift + 1):
                row[np.maximum(offsets[1:] - distance_to_end, 0)] = 0
        return buckets, offsets


def _normalise_letter(character: str) -> str:
    return character.lower()[0] if character.isalpha() else " "


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of bucket log probabilities per language."""

    ngrams: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    labelled: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.01
) -> LanguageModel:
    """Fit the model on rows with non-null `text` and `lang`, without deduplicating them.

    Each language is interpolated with the uniform distribution at weight `smoothing`, so an unseen
    n-gram penalises all languages equally, regardless of their training size. Counts are aggregated
    per partition before the shuffle, and only the count matrix is collected, after a size check.
    """
    labelled = labelled.select("lang", "text").dropna()
    n_buckets = 1 << hasher.bits
    max_languages = MAX_MODEL_BYTES // (8 * n_buckets)
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {hasher.bits} hash bits"
        )
    languages = sorted(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_byte_slices(texts):
                    buckets, _ = hasher.sparse_rows(decode_strings(texts[chunk]))
                    counts_by_language[language.as_py()] += np.bincount(
                        buckets.ravel(), minlength=n_buckets
                    )
        for language, bucket_counts in counts_by_language.items():
            nonzero_buckets = np.flatnonzero(bucket_counts[1:]) + 1
            flat_indices = languages.index(language) * n_buckets + nonzero_buckets
            yield pa.record_batch(
                {"cell": flat_indices, "n": bucket_counts[nonzero_buckets]}
            )

    partial_counts = labelled.mapInArrow(count_ngrams, "cell long, n long")
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), n_buckets))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log((1 - smoothing) * frequencies + smoothing / n_buckets)
    log_probabilities[:, 0] = 0
    class_counts = np.array(
        [doc_counts[language] for language in languages], np.float64
    )
    return LanguageModel(
        hasher, languages, np.log(class_counts / class_counts.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full `text` independently, adding `lang_pred` and its posterior as `score`.

    Preserves all rows, needs no shuffle, and overwrites existing columns with those names. A text
    that is null or has no letters gets "und" and 0, as does every text if the model has no
    languages. Ties go to the language that sorts first. Empty input returns no rows.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all known) with score >= `min_score`."""
    prediction_col = temp_column_name()
    language = col(prediction_col)["lang_pred"]
    score = col(prediction_col)["score"]
    is_allowed = language.isin(*(model.languages if languages is None else languages))
    predictions = docs.withColumn(prediction_col, _predict_language(docs, model))
    return predictions.filter(is_allowed & (score >= min_score)).drop(prediction_col)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    hasher = model.ngrams
    languages = np.array(model.languages)
    log_priors = model.log_priors

    def classify(texts: list[str]) -> dict:
        if not len(languages):
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        buckets, offsets = hasher.sparse_rows(texts)
        # Each character is counted once per n-gram length, so average over the lengths.
        log_likelihoods = [
            np.mean(
                [np.add.reduceat(weights.take(row), offsets[:-1]) for row in buckets],
                axis=0,
            )
            for weights in broadcast_weights.value
        ]
        log_joint = np.transpose(log_likelihoods) + log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.diff(offsets) > 1
        return {
            "lang_pred": np.where(
                has_letter, languages[log_joint.argmax(axis=1)], UNDETERMINED
            ),
            "score": np.where(has_letter, posterior, 0.0),
        }

    return apply_text_udf(classify, "lang_pred string, score double", col("text"))
