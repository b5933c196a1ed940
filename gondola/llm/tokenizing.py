"""Text encoding with a `tokenizers` vocabulary and a cache to avoid re-encoding repeated words."""

from __future__ import annotations

from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gondola.llm.batches import decode_strings, iter_byte_slices
from gondola.llm.words import lengths_to_offsets

WHITESPACE_CHARS = " \n"
PUNCTUATION_CHARS = ".,;:!?"
IS_BLANK, IS_STOP, IS_LETTER = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (WHITESPACE_CHARS, PUNCTUATION_CHARS, ascii_letters)
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
MEMO_BYTES = 32 * 1024 * 1024
PIECES_PER_STRING = 50


class CachingEncoder:
    """A caching encoder that matches the tokenizer's output for whole texts, minus special tokens.

    A byte-level tokenizer always starts a new token at whitespace followed by a visible character,
    and at punctuation that ends a word. Texts are split at these boundaries, and only uncached
    pieces are sent to the tokenizer. Other kinds of tokenizers receive the texts unsplit.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._starts_piece = _build_split_byte_mask(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, eos_id: int) -> pa.ListArray:
        """Return each text's token ids followed by `eos_id`. Nulls are treated as empty text."""
        while self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Frequent pieces tend to be cached first, so evict the newer half.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        pieces, piece_offsets = self._cut(texts.cast(pa.large_binary()).fill_null(b""))
        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        self._pieces = dict_encoded.dictionary
        misses = self._pieces[n_cached:]
        new_ids = (
            self._ask_library(misses[row_slice])
            for row_slice in iter_byte_slices(misses)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        ids_by_piece = self._ids.take(dict_encoded.indices[n_cached:])
        offsets = ids_by_piece.offsets.to_numpy()[piece_offsets]
        ids = np.insert(ids_by_piece.values.to_numpy(), offsets[1:], eos_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), ids
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts, returning all pieces in order and each text's offset into them."""
        content, offsets = _unpack_binary_array(texts)
        is_split = np.zeros(len(content) + 1, bool)
        space_pos = np.flatnonzero(content[:-1] <= ord(" "))
        is_split[space_pos] = self._may_cut(content, space_pos)
        is_split[offsets - 1] = False
        prev_pos = space_pos[is_split[space_pos] & (space_pos > 1)] - 1
        is_split[
            prev_pos[IS_STOP[content[prev_pos]] & IS_LETTER[content[prev_pos - 1]]]
        ] = True
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        return _build_binary_array(content, split_offsets), split_offsets.searchsorted(
            offsets
        )

    def _may_cut(self, content: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            IS_BLANK[content[positions]]
            & self._starts_piece[content.take(positions + 1, mode="clip")]
        )

    def _ask_library(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, concatenating them where safe because one call per piece is slow.

        The ids are split back by length, since a byte-level token has one character per byte.
        """
        if not self._starts_piece.any():
            return pa.array(self._encode_each(pieces), self._ids.type)
        content, offsets = _unpack_binary_array(pieces)
        can_concat = self._may_cut(content, offsets[:-1]) & (np.diff(offsets) > 1)
        can_concat[::PIECES_PER_STRING] = False
        strings = _build_binary_array(content, offsets[np.append(~can_concat, True)])
        ids = np.fromiter(chain.from_iterable(self._encode_each(strings)), np.int32)
        token_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_each(self, strings: pa.Array) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            decode_strings(strings), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


def _unpack_binary_array(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _build_binary_array(
    content: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _build_split_byte_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte values that allow a split before the whitespace preceding them."""
    mask = np.zeros(256, bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(token.content.isascii() for token in added_tokens)
        and all(
            set(token.content).isdisjoint(WHITESPACE_CHARS + PUNCTUATION_CHARS)
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    ):
        mask[ord("!") :] = True
        mask[
            UNICODE_SPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens]
        ] = False
    return mask
