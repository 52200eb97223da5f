"""Batch text encoding with a public tokenizer, including the offsets where encodings can be safely spliced."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from hazecast.llm.arrays import (
    sizes_to_offsets,
    flatten_list_array,
    to_list_array,
    to_string_array,
    to_utf8_buffers,
)
from hazecast.llm.words import is_whitespace

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_CACHED_SEGMENTS = 1_000_000

_SEGMENT_BATCH_SIZE = 128
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]


@dataclass(frozen=True)
class EncodedBatch:
    """Concatenated token ``ids`` for a batch of texts, split into segments at stable boundaries.

    ``byte_bounds`` and ``token_bounds`` are the segment offsets into the batch's bytes and token ids.
    ``text_bounds`` holds the text offsets into the segments.
    """

    ids: np.ndarray
    byte_bounds: np.ndarray
    token_bounds: np.ndarray
    text_bounds: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Text offsets into ``ids``."""
        return self.token_bounds[self.text_bounds]

    def ended_with(self, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and text offsets with ``eos_id`` appended to each text."""
        offsets = self.bounds
        return np.insert(self.ids, offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the Spark tasks that use it.

    Encoding uses the tokenizer library's defaults, without added special tokens, truncation or padding.
    """

    content: bytes
    is_sentencepiece: bool = False

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a ``tokenizers`` .json or SentencePiece .model file. Defaults to byte-level BPE in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
        return cls(path.read_bytes(), path.suffix == ".model")

    @property
    def size(self) -> int:
        return _get_encoder(self).size

    def encode(self, texts: pa.Array) -> EncodedBatch:
        return _get_encoder(self).encode(texts)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _WholeTextEncoder | _CachedSegmentEncoder:
    """Return the encoder, reused within each worker process so that tasks share its segment cache."""
    if vocabulary.is_sentencepiece:
        return _WholeTextEncoder(SentencePieceProcessor(model_proto=vocabulary.content))
    # Spark allocates only one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachedSegmentEncoder(tokenizer)
        if _has_stable_boundaries(tokenizer)
        else _WholeTextEncoder(tokenizer)
    )


def _has_stable_boundaries(tokenizer: Tokenizer) -> bool:
    """Check that :func:`find_stable_boundaries` applies and that every token maps exactly to its source bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or any(map(str.isspace, token.content))
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def find_stable_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)``, true where ASCII whitespace follows non-whitespace.

    Byte-level BPE merges only within matches of its pre-tokenizer regex. The regex never matches whitespace
    after non-whitespace, has no lookbehind, and uses lookahead only after whitespace. A match therefore
    ends at these offsets regardless of context, so splitting the text there does not change its tokens.
    """
    is_stable = np.zeros(len(data) + 1, bool)
    is_stable[1:-1] = is_whitespace(data[1:]) & (data[:-1] > 32)
    after_multibyte = np.flatnonzero(is_stable[2:-1] & (data[1:-1] > 127)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_stable[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    return is_stable


def _encode_text(tokenizer: Tokenizer | SentencePieceProcessor, text: str) -> list[int]:
    if isinstance(tokenizer, Tokenizer):
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    return tokenizer.encode(text)


class _WholeTextEncoder:
    """Encodes each text as a single segment, for tokenizers with no known stable boundaries."""

    def __init__(self, tokenizer: Tokenizer | SentencePieceProcessor) -> None:
        self._tokenizer = tokenizer
        self.size = (
            max(tokenizer.get_vocab().values()) + 1
            if isinstance(tokenizer, Tokenizer)
            else len(tokenizer)
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        ids = [_encode_text(self._tokenizer, text) for text in texts.to_pylist()]
        flat_ids, token_offsets = flatten_list_array(
            pa.array(ids, pa.large_list(pa.uint32()))
        )
        return EncodedBatch(
            flat_ids,
            to_utf8_buffers(texts)[1],
            token_offsets,
            np.arange(len(texts) + 1),
        )


class _CachedSegmentEncoder:
    """Splits texts at every stable boundary and tokenizes only the segments missing from its cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        lengths = {index: len(token) for token, index in tokenizer.get_vocab().items()}
        lengths |= {
            index: len(token.content.encode())
            for index, token in tokenizer.get_added_tokens_decoder().items()
        }
        self.size = max(lengths) + 1
        self._token_bytes = np.array(
            [lengths.get(index, 0) for index in range(self.size)]
        )
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> EncodedBatch:
        data, offsets = to_utf8_buffers(texts)
        is_boundary = find_stable_boundaries(data)
        is_boundary[offsets] = True
        byte_offsets = np.flatnonzero(is_boundary)
        segments = to_string_array(data, byte_offsets).dictionary_encode()
        ids, token_offsets = flatten_list_array(
            self._recall(segments.dictionary).take(segments.indices)
        )
        return EncodedBatch(
            ids, byte_offsets, token_offsets, np.searchsorted(byte_offsets, offsets)
        )

    def _recall(self, unique_segments: pa.Array) -> pa.ListArray:
        # Look up cached segments in the batch's segments so the hash table is built on the smaller side.
        batch_indices = np.asarray(
            pc.index_in(self._known, unique_segments).fill_null(-1)
        )
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._known) + np.arange(len(miss_indices))
        new_segments = unique_segments.take(miss_indices)
        cached_ids = pa.concat_arrays([self._known_ids, self._encode_new(new_segments)])
        ids = cached_ids.take(cache_indices)
        if len(cached_ids) > MAX_CACHED_SEGMENTS:
            self._known, self._known_ids = unique_segments, ids
        else:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_segments]),
                cached_ids,
            )
        return ids

    def _encode_new(self, segments: pa.Array) -> pa.ListArray:
        """Encode segments in chunks concatenated at stable boundaries, then split the ids using token byte lengths."""
        data, offsets = to_utf8_buffers(segments)
        is_chunk_boundary = ~find_stable_boundaries(data)[offsets]
        is_chunk_boundary[::_SEGMENT_BATCH_SIZE] = True
        chunks = to_string_array(data, offsets[is_chunk_boundary]).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(_encode_text(self._tokenizer, text) for text in chunks),
            np.uint32,
        )
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )
