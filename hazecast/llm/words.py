"""Splitting a batch of texts into words, and hashing words and word n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hazecast.functions.hashing import GOLDEN_GAMMA, MIX_MULTIPLIERS, mix64
from hazecast.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_string_array,
    to_utf8_buffers,
)

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class HashedWords:
    """The 64-bit word hashes for a batch of texts, with each text's offsets into them."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> HashedWords:
        """Split texts on ASCII whitespace and hash the words without normalizing them."""
        return TextLayout.of(texts).words()

    @cached_property
    def sizes(self) -> np.ndarray:
        """Word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return offsets_to_parent_indices(self.bounds)

    @cached_property
    def places(self) -> np.ndarray:
        """Zero-based position of each word within its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.bounds[:-1], self.sizes)

    def starts_gram(self, n: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram within their text."""
        return self.places + n <= np.repeat(self.sizes, self.sizes)

    def grams(self, n: int, family: int = 0) -> np.ndarray:
        """Hash the n-gram starting at each word. Valid only where :meth:`starts_gram` is true. ``family`` is 0 or 1."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, n):
            ngram_hashes *= MIX_MULTIPLIERS[family]
            ngram_hashes[:-shift] += self.hashes[shift:]
        return ngram_hashes

    def padded(
        self, pad_value: int, before: int = 0, after: int | np.ndarray = 0
    ) -> HashedWords:
        """Pad each text with ``before`` leading and ``after`` trailing copies of ``pad_value``."""
        pad_sizes = before + np.broadcast_to(after, self.sizes.shape)
        offsets = sizes_to_offsets(self.sizes + pad_sizes)
        hashes = np.full(offsets[-1], pad_value, np.uint64)
        hashes[self.places + np.repeat(offsets[:-1] + before, self.sizes)] = self.hashes
        return HashedWords(hashes, offsets)


@dataclass(frozen=True)
class TextLayout:
    """A batch's UTF-8 buffer, with the byte offsets of its texts and words."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TextLayout:
        data, offsets = to_utf8_buffers(texts)
        in_word = ~is_whitespace(data)
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[offsets] = False
        return cls(
            data,
            offsets,
            np.flatnonzero(in_word & ~mid_word[:-1]),
            np.flatnonzero(in_word & ~mid_word[1:]) + 1,
        )

    def words(self) -> HashedWords:
        """Hash words in vectorized eight-byte chunks; only the rare long words are hashed individually."""
        padded_data = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded_data, strides=(1,))
        lengths = self.stops - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            chunk = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = np.flatnonzero(lengths > offset + 8)
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.stops[index]]
            )
        return HashedWords(hashes, np.searchsorted(self.starts, self.offsets))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace every character that is not a letter, mark or digit with a space."""
    data, offsets = to_utf8_buffers(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    return to_string_array(_PUNCTUATION_TO_SPACE[data], offsets)
