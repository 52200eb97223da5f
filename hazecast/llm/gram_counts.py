"""Training-set counts for every n-gram of every text, for corpora whose counts don't fit on one machine.

Texts are stored in blocks. Each block sends its distinct n-grams and their local counts to
hash-partitioned shards. Each shard sums the counts and returns the totals in request order, so
responses need no keys. Pre-aggregation limits skew: a shard receives an n-gram at most once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazecast.llm.arrays import (
    to_binary_array,
    flatten_list_array,
    to_list_array,
    find_run_offsets,
    to_utf8_buffers,
)
from hazecast.llm.frames import checkpointed, map_text_slices
from hazecast.llm.words import TextLayout, HashedWords

BLOCK_BYTES = 4 * 2**20
SHARD_TOKENS = 2**20

# Arbitrary hashes for the begin-of-text and end-of-text markers.
_BEGIN = 0x243F6A8885A308D3
_END = 0x13198A2E03707345
_OVERFLOW_MARKER = 255
_COUNTS_SCHEMA = "small binary, large array<long>"


@dataclass(frozen=True)
class NgramBlock:
    """A block's ``docs`` and ``tokens``, with the hash and count of the n-gram ending at each token, per order."""

    docs: pa.RecordBatch
    tokens: HashedWords
    grams: list[np.ndarray]
    counts: list[np.ndarray]


class NgramCounts:
    """N-gram counts for all orders up to ``order``, over the ``docs`` where ``training`` is true.

    Tokens are ASCII-lowercased words followed by one end marker. N-grams are left-padded with
    begin markers and identified by 63-bit hashes. Documents where ``tuning`` is true are stored in
    separate blocks, so they can be processed without reading the rest.
    """

    def __init__(self, docs: DataFrame, order: int) -> None:
        schema = "block long, tuning boolean, n_tokens long, n_training long, n_texts long, content binary"
        splits = (
            map_text_slices(docs.where(cond), _serialize_block, schema, BLOCK_BYTES)
            for cond in ("tuning", "NOT tuning")
        )
        self._blocks = checkpointed(reduce(DataFrame.union, splits))
        totals = self._blocks.agg(
            *map(F.sum, ("n_tokens", "n_training", "n_texts"))
        ).first()
        n_all_tokens, self.n_tokens, self.n_texts = (total or 0 for total in totals)
        n_shards = max(
            math.ceil(n_all_tokens / SHARD_TOKENS),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        # Process orders sequentially, so that only one order's lookup requests are on disk at a time.
        self._answers = [
            _lookup_ngram_counts(self._blocks, n, n_shards) for n in range(1, order + 1)
        ]
        self.n_types = self._answers[0].agg(F.sum("n_types")).first()[0] or 0

    def map_blocks(
        self, func: Callable[[NgramBlock], dict], schema: str, only_tuning: bool = False
    ) -> DataFrame:
        """Apply ``func``, which returns arrays by column name, to each block with its counts."""
        order = len(self._answers)
        cond = col("tuning") if only_tuning else lit(True)

        def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            docs, tokens = _deserialize_block(block["content"][0])
            ngrams = [_grams(tokens, n) for n in range(1, order + 1)]
            counts = []
            for n, keys in enumerate(ngrams, 1):
                totals = _unpack_counts(
                    responses.filter(pc.equal(responses["n"], n)).sort_by("shard")
                )
                sort_idx = np.argsort(keys)
                counts_per_token = np.empty(len(keys), np.int64)
                counts_per_token[sort_idx] = np.repeat(
                    totals, np.diff(find_run_offsets(keys[sort_idx]))
                )
                counts.append(counts_per_token)
            return pa.table(func(NgramBlock(docs, tokens, ngrams, counts)))

        responses = reduce(DataFrame.union, self._answers).where(cond)
        return (
            self._blocks.where(cond)
            .groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(map_block, schema)
        )


def _serialize_block(batch: pa.RecordBatch) -> dict:
    """Serialise a batch as one block row, keyed by its first ``doc_id`` and holding a compressed Arrow stream."""
    layout = TextLayout.of(batch["text"])
    is_training = np.asarray(batch["training"])
    n_tokens = np.diff(np.searchsorted(layout.starts, layout.offsets)) + 1
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return {
        "block": batch["doc_id"][:1],
        "tuning": batch["tuning"][:1],
        "n_tokens": [n_tokens.sum()],
        "n_training": [n_tokens[is_training].sum()],
        "n_texts": [is_training.sum()],
        "content": [sink.getvalue().to_pybytes()],
    }


def _deserialize_block(content: pa.Scalar) -> tuple[pa.RecordBatch, HashedWords]:
    docs = pa.ipc.open_stream(
        content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return docs, HashedWords.of(pc.ascii_lower(docs["text"])).padded(_END, after=1)


def _grams(tokens: HashedWords, n: int) -> np.ndarray:
    padded = tokens.padded(_BEGIN, before=n - 1)
    return padded.grams(n)[padded.starts_gram(n)] >> 1


def _lookup_ngram_counts(blocks: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Return the global training counts of each block's distinct ``n``-grams."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, content in enumerate(batch["content"]):
                docs, tokens = _deserialize_block(content)
                # Pack the training flag into the lowest bit so that it stays with its key through the sort.
                keys = np.sort(
                    _grams(tokens, n) << 1
                    | np.repeat(np.asarray(docs["training"]), tokens.sizes)
                )
                run_starts = find_run_offsets(keys >> 1)[:-1]
                counts = np.add.reduceat((keys & 1).view(np.int64), run_starts)
                keys = keys[run_starts] >> 1
                shards = ((keys >> 31) * n_shards >> 32).view(np.int64)
                bounds = find_run_offsets(shards)
                routing = {
                    name: pa.repeat(batch[name][row], len(bounds) - 1)
                    for name in ("block", "tuning")
                }
                payload = {
                    "shard": shards[bounds[:-1]],
                    "keys": to_binary_array(keys, bounds),
                    **_pack_counts(counts, bounds),
                }
                yield pa.record_batch(routing | payload)

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        data, offsets = to_utf8_buffers(requests["keys"])
        keys = data.view(np.uint64)
        sort_idx = np.argsort(keys)
        totals = np.empty(len(keys), np.int64)
        run_offsets = find_run_offsets(keys[sort_idx])
        sums = np.add.reduceat(_unpack_counts(requests)[sort_idx], run_offsets[:-1])
        totals[sort_idx] = np.repeat(sums, np.diff(run_offsets))
        n_types = np.count_nonzero(sums) * (np.arange(len(requests)) == 0)
        routing = {name: requests[name] for name in ("block", "tuning", "shard")}
        return pa.table(
            {**routing, **_pack_counts(totals, offsets // 8), "n_types": n_types}
        )

    routing_ddl = "block long, tuning boolean, shard long"
    requests = blocks.mapInArrow(
        build_requests, f"{routing_ddl}, keys binary, {_COUNTS_SCHEMA}"
    )
    responses = requests.groupBy("shard").applyInArrow(
        aggregate_shard, f"{routing_ddl}, {_COUNTS_SCHEMA}, n_types long"
    )
    return checkpointed(responses.withColumn("n", lit(n)))


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict:
    """Encode counts as one byte each, with an overflow list for the few that don't fit."""
    large_idx = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    capped = np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8)
    return {
        "small": to_binary_array(capped, bounds),
        "large": to_list_array(counts[large_idx], np.searchsorted(large_idx, bounds)),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = to_utf8_buffers(rows["small"])[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = flatten_list_array(rows["large"])[0]
    return counts
