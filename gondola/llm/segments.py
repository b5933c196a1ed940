"""Shingling, set partitioning and pigeonhole bounds for the Jaccard similarity join.

Two sets that meet the similarity threshold differ in at most `max_difference` elements. Partition
the universe into segments and allocate 0, 1 or 2 units to each, with a total above that difference.
Then in some segment the sets differ in fewer elements than it has units: their subsets are either
equal or one deletion apart (Deng, Li, Wen and Feng, 2015).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from itertools import pairwise

import numpy as np

from gondola.llm.words import fold_ascii, hash_windows, mix64, split_words

# Segments added beyond the pigeonhole minimum, to tolerate empty and high-frequency segments.
EXTRA_SEGMENTS = 2
EXTRA_SEGMENT_RATIO = 0.02


def iter_shingle_sets(texts: Sequence[str], width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    A text with fewer words has a single shingle, and a text with no words has none.
    """
    words = split_words(texts, fold_ascii)
    hashes = words.hashes()
    shingles = mix64(hash_windows(hashes, range(width)))
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            is_first = np.ones(len(sorted_shingles), bool)
            np.not_equal(sorted_shingles[1:], sorted_shingles[:-1], out=is_first[1:])
            yield sorted_shingles[is_first]
        else:
            yield mix64(hash_windows(hashes[start:stop], range(max(stop - start, 1))))


def fingerprint(shingles: np.ndarray) -> bytes:
    return sha256(shingles).digest()[:16]


@dataclass(frozen=True)
class PigeonholeScheme:
    """Size bands and segments for a Jaccard similarity of at least `numerator / denominator`.

    A band is identified by its maximum set size. Each set is assigned to the band containing its
    size (its primary band), and also to the band below if a set there could meet the threshold.
    """

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> PigeonholeScheme:
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def are_similar(self, overlap, size_sum):
        return self.denominator * overlap >= self.numerator * (size_sum - overlap)

    def max_difference(self, size: int, other_size: int) -> int:
        """Return the maximum symmetric difference with a similar set of size up to `other_size`."""
        distance_numerator = self.denominator - self.numerator
        return (
            (size + other_size)
            * distance_numerator
            // (self.denominator + self.numerator)
        )

    def max_difference_in(self, size: int, band: int) -> int:
        """Return `max_difference` over pairs whose smaller set has `band` as its primary band."""
        max_size = size * self.denominator // self.numerator if size <= band else band
        return self.max_difference(size, max_size)

    def segments(self, band: int) -> int:
        min_segments = self.max_difference_in(band, band) + 1
        return min_segments + EXTRA_SEGMENTS + int(EXTRA_SEGMENT_RATIO * min_segments)

    def bands(self, size: int) -> list[int]:
        """Return the bands assigned to a set of `size`. Band limits grow by at least 1.5x."""
        lower, upper = 0, 0
        while upper < size:
            lower = upper
            upper = max(3 * upper // 2, upper * self.denominator // self.numerator) + 1
        include_lower = self.denominator * lower >= self.numerator * size
        return [] if size == 0 else [upper, lower] if include_lower else [upper]

    def signatures(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the subset hash for each segment of the band, and each shingle's segment id.

        The hash is additive, so subtracting a shingle gives the hash of the subset without it.
        """
        count = self.segments(band)
        segment_ids = (
            ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        ).view(np.int64)
        subset_hashes = mix64(np.arange(band << 32, (band << 32) + count))
        np.add.at(subset_hashes, segment_ids, shingles)
        return subset_hashes, segment_ids


def allocate_probe_units(costs: np.ndarray, units: int) -> np.ndarray:
    """Greedily allocate 0, 1 or 2 of `units` to each segment to reduce index reads.

    `costs[segment]` holds the index entries added by its first and second unit. Units are selected
    in ascending cost order. A second unit requires the first, so their costs are averaged when the
    second is cheaper. The result is optimal, or exceeds the optimum by less than one unit's cost.
    """
    adjusted_costs = np.where(
        costs[:, 1:] < costs[:, :1], costs.mean(axis=1, keepdims=True), costs
    )
    selected = np.argsort(adjusted_costs.ravel(), kind="stable")[:units]
    return np.bincount(selected // 2, minlength=len(costs))
