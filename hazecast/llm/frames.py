"""Input handling and checkpointing shared by all corpus operators.

* Documents and vectors are keyed by id. Rows with a null id are dropped.
* Rows are deduplicated by id, keeping the one with the greatest text or vector.
* Null text is treated as empty, and invalid UTF-8 is read as the replacement character.
* Texts are never split, so each must fit in a single task.
* Columns that an operator doesn't use are ignored, regardless of their names.
* Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    lit,
    make_valid_utf8,
    struct,
    to_json,
)

from hazecast.llm.arrays import to_utf8_buffers
from hazecast.operators.ordering import first_per_key
from hazecast.operators.skew import LookupTable
from hazecast.session import materialize, ship_package

SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 4096

_CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # If one side of a join is empty, AQE would finish without waiting for the other side, whose tasks would then
    # hang on the deleted shuffle files.
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
    # Lower the 64 MiB default, since several copies of each batch are held off-heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES),
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per non-null id. Only the ids are shuffled unless there are duplicates."""
    rows = rows.where(col(key).isNotNull())
    if rows.groupBy(key).count().where("count > 1").count() == 0:
        return rows
    packed = rows.select(key, content, struct("*").alias("row"))
    return first_per_key(packed, [key], desc(content), to_json("row")).select("row.*")


def select_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_columns``, deduplicated by ``doc_id``."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    text = coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text.alias("text"), *aliased)
    )


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id``. Texts are shuffled only if ``ids`` is too large to broadcast."""
    excluded = LookupTable(checkpointed(ids.select("doc_id"))).hinted.alias("unwanted")
    return (
        deduplicate_by_id(docs)
        .alias("docs")
        .join(excluded, col("docs.doc_id") == col("unwanted.doc_id"), "anti")
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes`` of ``text``, since derived arrays are many times larger."""
    for batch in batches:
        offsets = to_utf8_buffers(batch["text"])[1]
        start = 0
        while start < len(batch):
            n_rows = min(
                int(np.searchsorted(offsets, offsets[start] + slice_bytes)) - start,
                SLICE_ROWS,
            )
            yield batch.slice(start, n_rows)
            start += n_rows


def map_text_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns arrays by column name, to each slice of ``rows`` (see :func:`slice_batches`)."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: map(
            pa.record_batch, map(func, slice_batches(batches, slice_bytes))
        ),
        schema,
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage and have Spark clean up the upstream shuffle files.

    Those files are often as large as the corpus, and would otherwise remain until garbage collection.
    """
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name, None) for name in _CHECKPOINT_SETTINGS}
    try:
        for name, value in _CHECKPOINT_SETTINGS.items():
            conf.set(name, value)
        # A DataFrame captures these settings at creation, so create a new one.
        return materialize(rows.select("*"))
    finally:
        for name, value in original_conf.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def fold(n_folds: int) -> Column:
    """Return a document's zero-based fold: the CRC-32 of its id as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds
