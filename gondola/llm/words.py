"""The characters and words of a batch of texts as flat numpy arrays, for use inside tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CharNormaliser = Callable[[str], str]

SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one to one onto ones that look independent."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_windows(values: np.ndarray, picks: Sequence[int]) -> np.ndarray:
    """For each position, a hash of the values that lie `picks` (ascending) places further on."""
    hashes = np.zeros(max(len(values) - picks[-1], 0), np.uint64)
    for pick in picks:
        hashes += values[pick : pick + len(hashes)]
        hashes *= GOLDEN_GAMMA
    return hashes


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def fold_ascii(character: str) -> str:
    """Lower-case A to Z and let only ASCII white space separate words."""
    if character in "\t\n\v\f\r":
        return " "
    return character.lower() if character.isascii() else character


def fold_plain(character: str) -> str:
    """Lower-case letters of any script, keep digits and accents, and let the rest part words."""
    in_word = unicodedata.category(character)[0] in "LNM"
    return character.lower()[0] if in_word else " "


def to_code_points(
    texts: Sequence[str], fold: CharNormaliser
) -> tuple[np.ndarray, np.ndarray]:
    """The folded characters of all texts, each between two spaces, and the offsets of the texts."""
    joined = "".join([f" {text} " for text in texts])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    occurrences = np.bincount(points)
    present = np.flatnonzero(occurrences)
    folded = np.zeros(len(occurrences), np.uint32)
    folded[present] = [ord(fold(chr(point))) for point in present]
    return folded.take(points), lengths_to_offsets([len(text) + 2 for text in texts])


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts in reading order, as references into their vocabulary.

    Text t holds the words `offsets[t]:offsets[t + 1]`. Word w covers the code points
    `starts[w]:ends[w]` of its text and is entry `codes[w]` of the vocabulary, whose entry v is
    spelled `letters[bounds[v]:bounds[v + 1]]`.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary entry that is the same in every batch."""
        firsts = self.bounds[:-1]
        places = np.arange(len(self.letters)) - np.repeat(firsts, np.diff(self.bounds))
        return np.add.reduceat(mix64((places << 32) | self.letters), firsts)

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes().take(self.codes)

    def text_numbers(self) -> np.ndarray:
        """For each word, the text that holds it."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: Sequence[str], fold: CharNormaliser) -> TokenizedTexts:
    """Fold the texts character by character and cut them at spaces."""
    points, text_offsets = to_code_points(texts, fold)
    in_word = points != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
        pa.py_buffer(points[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    _, byte_bounds, letters = encoded.dictionary.buffers()
    bounds = np.frombuffer(byte_bounds, np.int64, len(encoded.dictionary) + 1) // 4
    offsets = np.searchsorted(starts, text_offsets)
    origins = np.repeat(text_offsets[:-1], np.diff(offsets))
    return TokenizedTexts(
        offsets=offsets,
        starts=starts - origins,
        ends=ends - origins,
        codes=encoded.indices.to_numpy(),
        letters=np.frombuffer(letters, np.uint32, bounds[-1]),
        bounds=bounds,
    )
