"""Compute exact token counts, distributing very large documents across tasks as overlapping chunks.

Chunks are split at fixed byte offsets, so their first and last tokens may differ from those of the full
text. The tokenizations of adjacent chunks converge inside the overlap, however. Both chunks report the
stable boundaries there with the token count before each, and are merged at the first shared boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    length,
    lit,
    map_keys,
    octet_length,
    sequence,
    substring,
)

from hazecast.llm.frames import checkpointed, map_text_slices, select_texts
from hazecast.llm.tokenizing import Vocabulary
from hazecast.operators.skew import LookupTable

_OVERLAP_GROWTH_FACTOR = 8
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = 2**15,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Count tokens per document, returning ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks``.

    The count always matches tokenizing the full text. If two adjacent chunks share no stable boundary,
    the document is retried with eight times the overlap, until at worst it is a single chunk. Null and
    empty texts have no tokens. See :mod:`hazecast.llm.frames` for other edge cases.
    """

    def count_batch(batch: pa.RecordBatch) -> dict:
        n_tokens = np.diff(vocabulary.encode(batch["text"]).bounds)
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": n_tokens,
        }

    if min(chunk_bytes, overlap_bytes) < 1:
        raise ValueError("Chunks and their overlap must have at least one byte.")
    docs = select_texts(docs).withColumn("n_bytes", octet_length("text").cast("long"))
    is_long = col("n_bytes") > chunk_bytes + overlap_bytes
    counts = map_text_slices(
        docs.where(~is_long), count_batch, "doc_id long, n_bytes long, n_tokens long"
    )
    counts = counts.withColumn("n_chunks", lit(1).cast("long"))
    pending_docs = docs.where(is_long)
    while True:
        stride = max(chunk_bytes, 4 * overlap_bytes)
        merged_counts = checkpointed(
            _merge_chunk_counts(
                _encode_chunks(pending_docs, vocabulary, stride, overlap_bytes)
            )
        )
        counts = counts.unionByName(merged_counts.where("aligned").drop("aligned"))
        unaligned_ids = LookupTable(merged_counts.where("NOT aligned").select("doc_id"))
        if unaligned_ids.is_empty:
            return counts
        pending_docs = docs.where(is_long).join(unaligned_ids.hinted, "doc_id", "semi")
        overlap_bytes = overlap_bytes * _OVERLAP_GROWTH_FACTOR


def _encode_chunks(
    docs: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    """Split documents into overlapping chunks and tokenize them, returning one row per chunk.

    ``head`` and ``tail`` map each stable byte offset in the leading and trailing overlap to the number of
    tokens before it in the chunk.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        # A split may fall inside a multi-byte character. Drop the partial bytes; the adjacent chunk has all of them.
        raw_chunks = batch["text"].to_pylist()
        trimmed_chunks = [chunk.lstrip(_CONTINUATION_BYTES) for chunk in raw_chunks]
        encoded = vocabulary.encode(
            pa.array(
                [chunk.decode(errors="ignore") for chunk in trimmed_chunks], pa.string()
            )
        )
        heads, tails = [], []
        for row, start in enumerate(batch["start"].to_pylist()):
            first, stop = encoded.text_bounds[row : row + 2]
            shift = (
                start
                + len(raw_chunks[row])
                - len(trimmed_chunks[row])
                - encoded.byte_bounds[first]
            )
            offsets = encoded.byte_bounds[first + 1 : stop] + shift
            tokens_before = (
                encoded.token_bounds[first + 1 : stop] - encoded.token_bounds[first]
            )
            for boundary_maps, in_overlap in (
                (heads, offsets < start + overlap),
                (tails, offsets >= start + stride),
            ):
                boundary_maps.append(
                    list(
                        zip(
                            offsets[in_overlap].tolist(),
                            tokens_before[in_overlap].tolist(),
                            strict=True,
                        )
                    )
                )
        boundary_map_type = pa.map_(pa.int64(), pa.int64())
        return {
            **{name: batch[name] for name in ("doc_id", "n_bytes", "start")},
            "n_tokens": np.diff(encoded.bounds),
            "head": pa.array(heads, boundary_map_type),
            "tail": pa.array(tails, boundary_map_type),
        }

    starts = sequence(
        lit(0), greatest(length("text") - overlap - 1, lit(0)), lit(stride)
    )
    chunks = (
        docs.withColumn("text", col("text").cast("binary"))
        .withColumn("start", explode(starts))
        .withColumn("text", substring("text", col("start") + 1, stride + overlap))
        .repartition("doc_id", "start")
    )
    schema = "doc_id long, n_bytes long, start int, n_tokens long, head map<long, long>, tail map<long, long>"
    return map_text_slices(chunks, encode_batch, schema)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document, splitting each overlap at a shared boundary to avoid double counting."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    chunk_pairs = chunks.withColumn("next_head", lead("head").over(doc_window))
    chunk_pairs = chunk_pairs.withColumn(
        "splice", array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    )
    return chunk_pairs.groupBy("doc_id", "n_bytes").agg(
        expr(
            "sum(if(next_head IS NULL, n_tokens, tail[splice] - next_head[splice]))"
        ).alias("n_tokens"),
        count("*").alias("n_chunks"),
        expr("bool_and(next_head IS NULL OR splice IS NOT NULL)").alias("aligned"),
    )
