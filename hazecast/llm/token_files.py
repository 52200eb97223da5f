"""Read and write token ids as flat binary files that a training job can memory-map.

A directory holds shards in ascending ``doc_id`` order. Each shard is three headerless little-endian arrays:

* ``<shard>.tokens``: token ids, as uint16 if the vocabulary fits and uint32 otherwise;
* ``<shard>.offsets``: uint64; document ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``;
* ``<shard>.doc_ids``: int64.

The Parquet table ``manifest`` lists each shard with its ``base`` offset, the total number of tokens in all
preceding shards. It is written last and references only files from successful task attempts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hazecast.llm.arrays import to_binary_array
from hazecast.llm.frames import checkpointed, slice_batches, select_texts
from hazecast.llm.tokenizing import Vocabulary
from hazecast.session import ship_package
from hazecast.sources import files

_MANIFEST_SCHEMA = (
    "shard string, first_doc_id long, n_docs long, n_tokens long, id_bytes long"
)
_TOKEN_BATCH_SIZE = 2**20


def write_token_files(
    docs: DataFrame, directory: str, vocabulary: Vocabulary, eos_token_id: int
) -> DataFrame:
    """Tokenize the documents, write them to a new ``directory``, and return the manifest.

    ``directory`` must be a URI accessible to both Spark and PyArrow from every executor. Each task writes
    one ``doc_id`` range and produces one manifest row; base offsets are prefix sums over those rows.
    Every document ends with ``eos_token_id``, which is the only token for a null or empty text.
    See :mod:`hazecast.llm.frames` for other edge cases.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{directory}/manifest"):
        raise FileExistsError(f"{directory} holds token files already.")
    ship_package(spark)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        if (first_batch := next(slices, None)) is None:
            return
        # Use unique file names per attempt so that a failed or speculative task can't corrupt another's output.
        shard = f"shard-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        id_bytes = 2 if max(vocabulary.size - 1, eos_token_id) < 2**16 else 4
        n_docs = 0
        n_tokens = 0
        file_system, root = fs.FileSystem.from_uri(directory)
        file_system.create_dir(root)
        with ExitStack() as stack:
            tokens_file, offsets_file, doc_ids_file = (
                stack.enter_context(
                    file_system.open_output_stream(f"{root}/{shard}.{extension}")
                )
                for extension in ("tokens", "offsets", "doc_ids")
            )
            offsets_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], slices):
                token_ids, batch_offsets = vocabulary.encode(batch["text"]).ended_with(
                    eos_token_id
                )
                tokens_file.write(token_ids.astype(f"<u{id_bytes}"))
                offsets_file.write((n_tokens + batch_offsets[1:]).astype("<u8"))
                doc_ids_file.write(np.asarray(batch["doc_id"]).astype("<i8"))
                n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids)
        sizes = {"n_docs": n_docs, "n_tokens": n_tokens, "id_bytes": id_bytes}
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard,
                    "first_doc_id": first_batch["doc_id"][0].as_py(),
                    **sizes,
                }
            ]
        )

    shards = checkpointed(
        select_texts(docs).orderBy("doc_id").mapInArrow(write_shard, _MANIFEST_SCHEMA)
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - col(
        "n_tokens"
    )
    shards.withColumn("base", base_offset).write.parquet(f"{directory}/manifest")
    return spark.read.parquet(f"{directory}/manifest")


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens``, and ``token_ids`` as little-endian uint32."""
    ship_package(spark)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            tokens, offsets, doc_ids = open_shard(
                directory, shard["shard"], shard["id_bytes"]
            )
            if (len(tokens), len(offsets) - 1, len(doc_ids)) != (
                shard["n_tokens"],
                shard["n_docs"],
                shard["n_docs"],
            ):
                raise OSError(
                    f"The files of {shard['shard']} don't have the sizes in the manifest."
                )
            start = 0
            while start < len(doc_ids):
                stop = int(np.searchsorted(offsets, offsets[start] + _TOKEN_BATCH_SIZE))
                batch_offsets = offsets[start : stop + 1].astype(np.int64)
                token_ids = to_binary_array(
                    tokens[batch_offsets[0] : batch_offsets[-1]].astype("<u4"),
                    batch_offsets - batch_offsets[0],
                )
                span_columns = {
                    "start": shard["base"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                }
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:stop],
                        **span_columns,
                        "token_ids": token_ids,
                    }
                )
                start = stop

    manifest = spark.read.parquet(f"{directory}/manifest")
    partitioned_manifest = manifest.repartition(max(1, manifest.count()))
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def open_shard(directory: str, shard: str, id_bytes: int) -> tuple[np.ndarray, ...]:
    """Return a shard's tokens, offsets and document ids. Local files are memory-mapped; others are read into memory."""
    file_system, root = fs.FileSystem.from_uri(directory)
    open_file = (
        pa.memory_map
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file
    )

    def read_array(extension: str, dtype: str) -> np.ndarray:
        with open_file(f"{root}/{shard}.{extension}") as file:
            return np.frombuffer(file.read_buffer(), dtype)

    return (
        read_array("tokens", f"<u{id_bytes}"),
        read_array("offsets", "<u8"),
        read_array("doc_ids", "<i8"),
    )
