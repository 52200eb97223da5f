"""Text features for the quality classifier: hashed term frequencies and structural statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.arrays import (
    to_list_array,
    offsets_to_parent_indices,
    find_run_offsets,
    to_utf8_buffers,
)
from hazecast.llm.words import TextLayout

STATISTICS = (
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "line_breaks",
    "word_length",
    "short_words",
    "repeated_words",
    "stutter",
    "top_word",
    "length",
)
FEATURES_SCHEMA = "slots array<int>, values array<float>, statistics array<double>"

# Non-ASCII bytes count as lowercase letters. Any byte not listed here counts as a symbol.
_BYTE_CLASSES = {
    "small": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "mark": b".,;:?'\"()-",
    "line": b"\n",
    "space": b" \t\r",
}
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES.values())
                if byte in members
            ),
            6,
        )
        for byte in range(256)
    ]
)


def describe(texts: pa.Array, n_slots: int) -> dict:
    """Compute the :data:`FEATURES_SCHEMA` columns for a batch of texts.

    Lowercased words are hashed into ``n_slots`` slots. Each value is the square root of the slot's relative
    frequency, so the vector has unit L2 norm regardless of text length. All statistics are 0 for an empty text.
    """
    layout = TextLayout.of(pc.utf8_lower(texts))
    n_texts = len(texts)
    words = layout.words()
    word_lengths = layout.stops - layout.starts
    n_words = np.maximum(words.sizes, 1)

    keys = np.sort(words.owners * n_slots + (words.hashes % n_slots).view(np.int64))
    run_offsets = find_run_offsets(keys)
    doc_indices, slots = np.divmod(keys[run_offsets[:-1]], n_slots)
    doc_offsets = np.searchsorted(doc_indices, np.arange(n_texts + 1))
    frequencies = np.diff(run_offsets) / n_words[doc_indices]
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, doc_indices, np.diff(run_offsets) - 1)

    data, byte_offsets = to_utf8_buffers(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        offsets_to_parent_indices(byte_offsets) * n_classes + _BYTE_TO_CLASS[data],
        minlength=n_texts * n_classes,
    )
    n_lower, n_upper, n_digits, n_punctuation, n_newlines, _, n_symbols = (
        class_counts.reshape(n_texts, n_classes).T
    )
    n_visible = np.maximum(n_lower + n_upper + n_digits + n_punctuation + n_symbols, 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, n_texts) / n_words

    statistics = {
        "capitals": n_upper / n_visible,
        "digits": n_digits / n_visible,
        "symbols": n_symbols / n_visible,
        "sentence_marks": np.minimum(n_punctuation / n_words, 1),
        "line_breaks": np.minimum(n_newlines / n_words, 1),
        "word_length": np.log1p(mean_per_word(word_lengths)),
        "short_words": mean_per_word(word_lengths <= 3),
        "repeated_words": (words.sizes - np.diff(doc_offsets)) / n_words,
        "stutter": mean_per_word(
            (words.hashes == np.roll(words.hashes, 1)) & (words.places > 0)
        ),
        "top_word": max_repeats / n_words,
        "length": np.log1p(words.sizes),
    }
    stats_matrix = np.column_stack([statistics[name] for name in STATISTICS])
    return {
        "slots": to_list_array(slots.astype(np.int32), doc_offsets),
        "values": to_list_array(np.sqrt(frequencies).astype(np.float32), doc_offsets),
        "statistics": to_list_array(
            stats_matrix.ravel(), np.arange(n_texts + 1) * len(STATISTICS)
        ),
    }
