"""Micro-batch processing with ``foreachBatch``.

On restart, Spark replays the uncommitted batch with the same id and rows. Every job in this
package is idempotent, so no rows are lost or duplicated. The jobs keep their state in the
stored tables and use no watermarks, so late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hazecast.sources import files
from hazecast.sources.partitioned import PartitionedTable
from hazecast.sources.sinks import write_table
from hazecast.sources.tables import empty_table

BATCHES_PER_COMPACTION = 50


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table partitioned by batch id, so a replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_table(df.select(*self.schema.names), f"{self.path}/batch={batch_id}")

    def read(self, before_batch: int | None = None) -> DataFrame:
        if not files.count_entries(self.spark, self.path, "batch=*"):
            return empty_table(self.spark, self.schema)
        df = self.spark.read.schema(
            StructType(list(self.schema)).add("batch", "long")
        ).parquet(self.path)
        return (
            df if before_batch is None else df.where(col("batch") < before_batch)
        ).drop("batch")


class LiveTable(Protocol):
    """A sink that applies each micro-batch to ``table``. ``changing`` lists the tables that need compaction."""

    table: AppendOnlyTable | PartitionedTable
    changing: Sequence[PartitionedTable]

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> object: ...


def start_stream(
    stream_df: DataFrame, sink: LiveTable, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that writes ``stream_df`` to ``sink``, checkpointing under ``folder``.

    With a trigger ``interval`` such as "5 minutes", the query runs indefinitely. Otherwise it
    processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.apply_batch(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in sink.changing:
                table.compact()

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/progress"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
