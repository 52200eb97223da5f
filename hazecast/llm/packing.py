"""Pack tokenized documents into fixed-capacity sequences using sum-of-squares bin packing."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, pmod, sort_array, struct, xxhash64

from hazecast.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from hazecast.llm.frames import checkpointed, map_text_slices, select_texts
from hazecast.llm.tokenizing import Vocabulary
from hazecast.session import ship_package

MAX_SEQUENCE_LENGTH = 1024


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into chunks if it exceeds ``capacity``.

    Only the first chunk can be shorter than ``capacity``. Returns ``doc_id``, the zero-based chunk index
    ``piece``, the chunk's ``start`` offset in the document, its ``length``, and its ``token_ids`` as
    little-endian uint32. A null or empty text yields one chunk containing only ``eos_token_id``.
    See :mod:`hazecast.llm.frames` for other edge cases.
    """

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        token_ids, token_offsets = vocabulary.encode(batch["text"]).ended_with(
            eos_token_id
        )
        n_full_chunks, first_chunk_last_index = np.divmod(
            np.diff(token_offsets) - 1, capacity
        )
        doc_offsets = sizes_to_offsets(n_full_chunks + 1)
        doc_indices = offsets_to_parent_indices(doc_offsets)
        chunk_indices = np.arange(len(doc_indices)) - doc_offsets[doc_indices]
        stops = first_chunk_last_index[doc_indices] + 1 + chunk_indices * capacity
        lengths = np.minimum(stops, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": stops - lengths,
            "length": lengths,
            "token_ids": to_binary_array(
                token_ids.astype("<u4", copy=False), sizes_to_offsets(lengths)
            ),
        }

    return map_text_slices(
        select_texts(docs),
        chunk_batch,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, group_pieces: int = 50_000
) -> DataFrame:
    """Assign each chunk from :func:`chunk_documents` a ``sequence_id`` and an ``offset`` in that sequence.

    Chunks in a sequence are contiguous from offset 0. They are hash-partitioned into groups of about
    ``group_pieces``, each packed by one task, which costs about one extra sequence per group compared
    with packing globally. Equal-length chunks are ordered by id, so the result is independent of input
    order and partitioning. Other columns are preserved.
    """
    ship_package(chunks.sparkSession)
    chunks = checkpointed(chunks.drop("sequence_id", "offset"))
    n_groups = max(1, math.ceil(chunks.count() / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_ids, offsets = pack_by_sum_of_squares(
            np.asarray(group["length"]), capacity
        )
        assignments = {
            "sequence_id": sequence_ids * n_groups + np.asarray(group["group"]),
            "offset": offsets,
        }
        return pa.table(
            {"doc_id": group["doc_id"], "piece": group["piece"], **assignments}
        )

    group_key = pmod(xxhash64("doc_id", "piece"), lit(n_groups)).alias("group")
    groups = chunks.select("doc_id", "piece", "length", group_key).groupBy("group")
    assignments = groups.applyInArrow(
        pack_group, "doc_id long, piece int, sequence_id long, offset long"
    )
    return chunks.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id`` with its ``doc_ids``, their ``offsets``, and unpadded ``token_ids``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    concat_tokens_expr = "aggregate(parts.token_ids, X'', (before, ids) -> concat(before, ids)) AS token_ids"
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        concat_tokens_expr,
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return their sequence ids and offsets (Csirik et al., 2006).

    Let ``n[g]`` be the number of open sequences with ``g`` free tokens. Each chunk is placed to minimise
    the sum of ``n[g] ** 2``, which keeps gaps of every size available. Ties go to the smallest gap. A new
    sequence is opened only if none has room: with the longest chunks first, opening one early only wastes space.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    gap_counts = np.zeros(capacity, np.int64)
    sequences_by_gap = [[] for _ in range(capacity)]
    n_sequences = 0
    for index, length in enumerate(lengths.tolist()):
        remaining_gaps = np.flatnonzero(gap_counts[length:])
        if len(remaining_gaps):
            # A full sequence is no longer open, so a remaining gap of 0 adds no cost.
            cost_deltas = (
                1
                - 2 * gap_counts[remaining_gaps + length]
                + (2 * gap_counts[remaining_gaps] + 1) * (remaining_gaps > 0)
            )
            gap = int(remaining_gaps[cost_deltas.argmin()]) + length
            gap_counts[gap] -= 1
            sequence_id = sequences_by_gap[gap].pop()
        else:
            gap = capacity
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        sequence_ids[index], offsets[index] = sequence_id, capacity - gap
        if gap > length:
            gap_counts[gap - length] += 1
            sequences_by_gap[gap - length].append(sequence_id)
    return sequence_ids, offsets
