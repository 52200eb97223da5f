"""Exact substring deduplication across documents using difference-cover anchors.

A difference cover modulo a period contains a pair of members at every distance. For any two identical
windows, there is therefore an offset smaller than the period at which both are at a covered position.
It is enough to hash the n-grams of ``window - period + 1`` words at covered positions, called anchors:
identical windows always share an anchor, so full windows are compared only around shared anchors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    isnull,
    transform,
    when,
)

from hazecast.functions.hashing import GOLDEN_GAMMA, mix64
from hazecast.llm.arrays import (
    sizes_to_offsets,
    ranges_to_mask,
    flatten_list_array,
    to_list_array,
    find_run_offsets,
    to_string_array,
)
from hazecast.llm.frames import checkpointed, map_text_slices, select_texts
from hazecast.llm.words import TextLayout, HashedWords

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Duplicates within a slice are resolved locally, so larger slices than usual reduce the shuffle.
_SLICE_BYTES = 4 * 2**20


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against
    the original input. Repeats within a single document and texts shorter than a window are kept. Each
    word is removed with its trailing whitespace. See :mod:`hazecast.llm.frames` for other edge cases.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, and the ``removed`` word ranges
    as ``start`` and exclusive ``stop``. Windows are compared by 128-bit hashes. Each input slice emits
    one row per distinct hash, regardless of how often a passage occurs.
    """
    period = max(period for period in DIFFERENCE_COVERS if 2 * period <= window + 1)
    docs = select_texts(docs)
    span_schema = "doc_id long, start int, stop int"

    anchors = _map_sorted_slices(
        docs,
        lambda batch: _find_anchors(batch, window, period),
        f"key long, {span_schema}",
    )
    anchor_spans = _collect_spans(
        anchors, count("*").over(Window.partitionBy("key")) > 1
    )

    candidate_docs = docs.join(anchor_spans, "doc_id")
    schema = f"key long, check long, {span_schema}"
    windows = _map_sorted_slices(
        candidate_docs, lambda batch: _extend_matches(batch, window, period), schema
    )
    duplicate_spans = _collect_spans(
        windows,
        col("doc_id") > F.min("doc_id").over(Window.partitionBy("key", "check")),
    )

    schema = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"
    return map_text_slices(
        docs.join(duplicate_spans, "doc_id", "left"),
        lambda batch: _remove_spans(batch, window),
        schema,
    )


def _map_sorted_slices(
    docs: DataFrame, map_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Sort each partition by ``doc_id`` and apply ``map_fn`` to its slices.

    A task's output depends on its slice boundaries, so a retried task must produce the same slices.
    """
    return map_text_slices(
        docs.sortWithinPartitions("doc_id"), map_fn, schema, _SLICE_BYTES
    )


def _collect_spans(candidates: DataFrame, is_match: Column) -> DataFrame:
    """Collect each document's ``starts`` and ``stops`` for spans matched locally or, per ``is_match``, across slices."""
    matches = candidates.withColumn("matched", is_match).where(
        "stop IS NOT NULL OR matched"
    )
    # A document's matches are spread across all partitions, so map-side aggregation would not help.
    by_document = (
        matches.select("doc_id", "start", "stop")
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    doc_spans = by_document.agg(
        collect_list(when(isnull("stop"), col("start"))).alias("places"),
        collect_list(when(isnotnull("stop"), col("start"))).alias("starts"),
        collect_list("stop").alias("stops"),
    )
    # Merge adjacent positions so that a long passage is stored as one range.
    next_positions = transform("places", lambda position: position + 1)
    starts = array_except("places", next_positions)
    stops = array_except(next_positions, "places")
    merged_columns = {
        "starts": concat("starts", starts),
        "stops": concat("stops", stops),
    }
    return checkpointed(doc_spans.withColumns(merged_columns).drop("places"))


def _find_anchors(batch: pa.RecordBatch, window: int, period: int) -> dict:
    words = HashedWords.of(batch["text"])
    anchor_length = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    indices = np.flatnonzero(
        in_cover[words.places % period] & words.starts_gram(anchor_length)
    )
    keys = words.grams(anchor_length)
    indices = indices[np.argsort(keys[indices])]
    run_offsets = find_run_offsets(keys[indices])
    run_lengths = np.diff(run_offsets)
    return _rows(
        batch,
        words,
        {"key": keys},
        indices[run_offsets[:-1]],
        indices[np.repeat(run_lengths > 1, run_lengths)],
        period,
    )


def _extend_matches(batch: pa.RecordBatch, window: int, period: int) -> dict:
    words = HashedWords.of(batch["text"])
    indices = np.flatnonzero(
        _build_span_mask(batch, words, reach_back=period - 1)
        & words.starts_gram(window)
    )
    keys = {"key": words.grams(window), "check": words.grams(window, family=1)}
    indices = indices[np.argsort(keys["key"][indices])]
    run_offsets = find_run_offsets(keys["key"][indices], keys["check"][indices])
    doc_ids = np.asarray(batch["doc_id"])[words.owners[indices]]
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, run_offsets[:-1]), np.diff(run_offsets)
    )
    return _rows(
        batch,
        words,
        keys,
        np.maximum.reduceat(np.where(is_duplicate, -1, indices), run_offsets[:-1]),
        indices[is_duplicate],
        1,
    )


def _rows(
    batch: pa.RecordBatch,
    words: HashedWords,
    keys: dict[str, np.ndarray],
    candidates: np.ndarray,
    local_matches: np.ndarray,
    max_gap: int,
) -> dict:
    """Emit a hash-keyed row per word index in ``candidates`` and a row with a salted key per range of ``local_matches``."""
    range_starts, stops = _merge_into_ranges(words, np.sort(local_matches), max_gap)
    indices = np.concatenate([np.sort(candidates), range_starts])
    doc_ids = np.asarray(batch["doc_id"])[words.owners[indices]]
    starts = words.places[indices]
    is_candidate = np.arange(len(indices)) < len(candidates)
    salt = mix64(doc_ids.view(np.uint64) * GOLDEN_GAMMA + starts.view(np.uint64))
    stops = starts + np.concatenate([np.zeros_like(candidates), stops - range_starts])
    return {
        **{
            name: np.where(is_candidate, hashes[indices], salt).view(np.int64)
            for name, hashes in keys.items()
        },
        "doc_id": doc_ids,
        "start": starts.astype(np.int32),
        "stop": pa.array(stops.astype(np.int32), mask=is_candidate),
    }


def _merge_into_ranges(
    words: HashedWords, indices: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted word indices into ranges when they are in the same document and at most ``max_gap`` apart."""
    run_offsets = find_run_offsets(
        words.owners[indices], np.cumsum(np.diff(indices, prepend=0) > max_gap)
    )
    return indices[run_offsets[:-1]], indices[run_offsets[1:] - 1] + 1


def _build_span_mask(
    batch: pa.RecordBatch, words: HashedWords, reach_back: int = 0
) -> np.ndarray:
    """Return a mask of the words inside the batch's spans or up to ``reach_back`` words before one."""
    (starts, doc_offsets), (stops, _) = flatten_list_array(
        batch["starts"]
    ), flatten_list_array(batch["stops"])
    base_offsets = np.repeat(words.bounds[:-1], np.diff(doc_offsets))
    return ranges_to_mask(
        len(words.hashes),
        base_offsets + np.maximum(starts - reach_back, 0),
        base_offsets + stops,
    )


def _remove_spans(batch: pa.RecordBatch, window: int) -> dict:
    layout = TextLayout.of(batch["text"])
    words = layout.words()
    # One candidate represented all identical windows in its document, so apply its result to all of them.
    keys = words.grams(window) + words.owners.view(np.uint64) * GOLDEN_GAMMA
    is_duplicate = np.asarray(
        pc.is_in(keys, pa.array(keys[_build_span_mask(batch, words)]))
    )
    window_starts = np.flatnonzero(is_duplicate & words.starts_gram(window))
    span_starts, span_stops = _merge_into_ranges(
        words,
        np.flatnonzero(
            ranges_to_mask(len(keys), window_starts, window_starts + window)
        ),
        1,
    )

    doc_indices = words.owners[span_starts]
    byte_starts = layout.starts[span_starts]
    byte_stops = np.minimum(
        np.append(layout.starts, len(layout.data))[span_stops],
        layout.offsets[doc_indices + 1],
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(),
        prepend=0,
        append=len(layout.data),
    )
    retained_bytes = layout.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    doc_offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
    positions = words.places[span_starts]
    return {
        "doc_id": batch["doc_id"],
        "text": to_string_array(
            retained_bytes,
            layout.offsets - sizes_to_offsets(byte_stops - byte_starts)[doc_offsets],
        ),
        "n_words": words.sizes,
        "n_removed": np.diff(sizes_to_offsets(span_stops - span_starts)[doc_offsets]),
        "removed": to_list_array(
            pa.StructArray.from_arrays(
                [positions, positions + span_stops - span_starts], ["start", "stop"]
            ),
            doc_offsets,
        ),
    }
