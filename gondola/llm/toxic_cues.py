"""Infer word-level labels from document labels, for corpora without toxic span annotations.

A cue is a word, prefix or suffix that occurs in toxic documents far more often than expected by
chance. Cues are selected greedily by the toxic documents they explain. An occurrence counts as
evidence only in a novel context, so benign words in heavily duplicated toxic text don't become cues.
"""

from __future__ import annotations

import numpy as np

# Minimum ratio of a cue's per-word frequency in toxic texts to its frequency in non-toxic texts.
MIN_ENRICHMENT = 8.0
# Decay factor applied to a toxic text's weight each time a cue is found in it.
EXPLAINED_WEIGHT = 0.85
MIN_EVIDENCE = 6.0


def tag_cues(
    offsets: np.ndarray, codes: np.ndarray, features: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that are in a toxic text and match a cue.

    `features` holds the candidate cues of each vocabulary entry, one feature type per row. A word
    repeated within a text counts as one occurrence.
    """
    n_texts = len(is_toxic)
    vocab_size = max(features.shape[1], 1)
    word_to_text = np.repeat(np.arange(n_texts), np.diff(offsets))
    occurrences, word_to_occurrence = np.unique(
        word_to_text * vocab_size + codes, return_inverse=True
    )
    text_ids, vocab_ids = np.divmod(occurrences, vocab_size)
    in_toxic = is_toxic[text_ids]
    is_tagged = np.zeros(len(occurrences), bool)
    if in_toxic.all() or not in_toxic.any():
        return is_tagged[word_to_occurrence]
    word_in_toxic = is_toxic[word_to_text]
    is_evidence = np.zeros(len(occurrences), bool)
    is_evidence[
        word_to_occurrence[word_in_toxic][_find_novel_contexts(codes[word_in_toxic])]
    ] = True
    occurrence_ids, cue_ids, cue_scores = _find_candidate_cues(
        vocab_ids, features, in_toxic, is_evidence
    )
    weights = np.ones(n_texts)
    while len(occurrence_ids):
        is_unexplained = is_evidence[occurrence_ids] & ~is_tagged[occurrence_ids]
        evidence = cue_scores * np.bincount(
            cue_ids, weights[text_ids[occurrence_ids]] * is_unexplained
        )
        if evidence.max() < MIN_EVIDENCE:
            break
        matches = occurrence_ids[
            (cue_ids == evidence.argmax()) & ~is_tagged[occurrence_ids]
        ]
        is_tagged[matches] = True
        np.multiply.at(weights, text_ids[matches], EXPLAINED_WEIGHT)
    return is_tagged[word_to_occurrence]


def _find_novel_contexts(codes: np.ndarray) -> np.ndarray:
    """Return the positions where a word's left and right bigrams both occur for the first time."""
    bigrams = (
        (codes.astype(np.int64) << 32) | np.roll(codes, shift) for shift in (1, -1)
    )
    first_indices = (np.unique(keys, return_index=True)[1] for keys in bigrams)
    return np.intersect1d(*first_indices, assume_unique=True)


def _find_candidate_cues(
    vocab_ids: np.ndarray,
    features: np.ndarray,
    in_toxic: np.ndarray,
    is_evidence: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (occurrence, enriched cue) pairs in toxic texts and each cue's evidence per occurrence.

    The evidence is the binomial log-likelihood ratio of the cue's toxic rate against the base rate
    over all words.
    """
    base_rate = in_toxic.mean()
    occurrence_ids, cue_ids, evidence = [], [], []
    for hashes in features:
        unique_hashes, vocab_to_feature = np.unique(hashes, return_inverse=True)
        feature_ids = vocab_to_feature[vocab_ids]
        n_toxic, n_clean = (
            np.bincount(feature_ids, mask, len(unique_hashes))
            for mask in (is_evidence, ~in_toxic)
        )
        is_enriched = n_toxic / base_rate >= MIN_ENRICHMENT * (n_clean + 1) / (
            1 - base_rate
        )
        occurrence_ids.append(np.flatnonzero(is_enriched[feature_ids] & in_toxic))
        cue_ids.append(
            sum(map(len, evidence))
            + np.cumsum(is_enriched)[feature_ids[occurrence_ids[-1]]]
            - 1
        )
        n_toxic = n_toxic[is_enriched]
        n_clean = n_clean[is_enriched]
        toxic_rate = (n_toxic + base_rate) / (n_toxic + n_clean + 1)
        evidence.append(
            np.log(toxic_rate / base_rate)
            + n_clean / n_toxic * np.log((1 - toxic_rate) / (1 - base_rate))
        )
    return (
        np.concatenate(occurrence_ids),
        np.concatenate(cue_ids),
        np.concatenate(evidence),
    )
