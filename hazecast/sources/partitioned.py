"""A partitioned, merge-on-read Parquet table that is updated by appending row versions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, struct, substring, xxhash64
from pyspark.sql.types import StructType

from hazecast.operators.ordering import first_per_key
from hazecast.operators.skew import LookupTable, filter_by_keys
from hazecast.session import materialize
from hazecast.sources import files
from hazecast.sources.sinks import require_replaceable, write_table
from hazecast.sources.tables import empty_table

DAY = len("2000-01-01")
MONTH = len("2000-01")
YEAR = len("2000")


def partition_by_period(column: str, period: int) -> Column:
    """Partition by the :data:`DAY`, :data:`MONTH` or :data:`YEAR` of a date or timestamp column."""
    return substring(col(column).cast("date").cast("string"), 1, period)


def partition_by_hash(columns: Sequence[str], n_buckets: int) -> Column:
    """Partition into a fixed number of buckets by the hash of ``columns``."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("string")


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A single-writer Parquet table under ``<path>/part=<value>`` whose current rows are unique on ``keys``.

    Each write appends changed rows with the next ``version`` and a ``deleted`` tombstone for each removed key,
    so its cost scales with the change and existing files are untouched. Reads use each key's latest version.
    Retry an interrupted write to append the missing changes. :meth:`compact` merges changes into the base data.

    ``partition`` must be derived from the keys and have bounded cardinality, as with :func:`partition_by_period`
    and :func:`partition_by_hash`. Files are sorted by key, so key filters can skip most of a partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition: Column
    validate: Callable[[DataFrame], None] = lambda df: None

    def read(self) -> DataFrame:
        """Return the current rows. Only changed rows are shuffled, unless there are too many keys to broadcast."""
        versions_df = self.versions()
        changed_keys = LookupTable(
            versions_df.where("version > 0").select(*self.keys).distinct()
        )
        unchanged_df = changed_keys.join(
            versions_df.where("version = 0 AND NOT deleted"), self.keys, "anti"
        )
        return unchanged_df.select(*self.schema.names).union(
            self._current(versions_df.where("version > 0"))
        )

    def find(self, scope: LookupTable) -> DataFrame:
        """Return the current rows matching ``scope``, whose columns must be keys that determine the partition."""
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, self.schema)
        return self.where(
            self.partitions_of(scope.rows), lambda df: filter_by_keys(df, scope)
        )

    def where(
        self,
        partitions: Sequence[str] | None,
        key_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the current rows in ``partitions`` (all if ``None``) whose keys pass ``key_filter``."""
        return self._current(key_filter(self.versions(partitions)))

    def versions(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Return every row in ``partitions`` (all if ``None``), including versions superseded since compaction."""
        self._finish_compaction()
        pattern = "part=*" if partitions is None else f"part={{{','.join(partitions)}}}"
        if not files.count_entries(self.spark, self.path, pattern):
            return empty_table(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            f"{self.path}/{pattern}"
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``df``."""
        return sorted(row[0] for row in df.select(self.partition).distinct().collect())

    def create_once(self, build_df: Callable[[], DataFrame]) -> None:
        """Initialize the table from ``build_df()``, unless the initial load has already completed."""
        marker_path = f"{self.path}/_log/created.json"
        if not files.read_json(self.spark, marker_path):
            require_replaceable(self.spark, self.path)
            self._overwrite(build_df().withColumn("deleted", lit(False)), "static")
            self.validate(self.versions().select(*self.schema.names))
            files.write_json(self.spark, marker_path, True)

    def winners(
        self, df: DataFrame, compare_cols: Sequence[str], wins: str
    ) -> DataFrame:
        """Return the rows of ``df`` that have a new key or should replace the existing row.

        ``df`` must be unique on the keys. The existing row's ``compare_cols`` are added as the struct ``stored``
        (null for new keys), and the SQL condition ``wins`` decides whether to replace it. No other value
        columns are read from the table.
        """
        df = materialize(df)
        if not files.exists(self.spark, self.path):
            return df.withColumn(
                "stored",
                lit(None).cast(
                    StructType([self.schema[name] for name in compare_cols])
                ),
            )
        existing_df = self.find(LookupTable(df.select(*self.keys))).select(
            *self.keys, struct(*compare_cols).alias("stored")
        )
        return materialize(
            df.join(existing_df, list(self.keys), "left").where(
                f"stored IS NULL OR ({wins})"
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Validate ``df`` and upsert it by key. ``df`` is evaluated more than once."""
        self.validate(df.select(*self.schema.names))
        self._append(df.withColumn("deleted", lit(False)))

    def replace(self, scope: LookupTable, df: DataFrame) -> None:
        """Validate ``df`` and replace the rows matching ``scope`` (see :meth:`find`), writing only the differences."""
        df = materialize(df.select(*self.schema.names))
        self.validate(df)
        new_df = df.select(*self.keys, struct("*").alias("new"))
        old_df = self.find(scope).select(*self.keys, struct("*").alias("old"))
        diff_df = new_df.join(old_df, list(self.keys), "full").where("NOT new <=> old")
        changes_df = diff_df.selectExpr(
            "nvl(new, old) AS row", "new IS NULL AS deleted"
        ).select("row.*", "deleted")
        self._append(materialize(changes_df))

    def compact(self) -> None:
        """Rewrite the partitions changed since the last compaction, keeping only the latest version of each key.

        Spark overwrites partitions one at a time, so an interruption could lose one. The compacted rows
        are therefore staged first, and the next read or write completes any pending compaction.
        """
        state = files.read_json(self.spark, self._note) or {"through": 0}
        latest_version = self._last_version()
        log_entries = (
            files.read_json(self.spark, self._entry(version))
            for version in range(state["through"] + 1, latest_version + 1)
        )
        if partitions := sorted(
            {partition for entry in log_entries for partition in entry or ()}
        ):
            write_table(
                first_per_key(self.versions(partitions), self.keys, desc("version")),
                self._staging,
            )
            files.write_json(
                self.spark, self._note, {"through": latest_version, "pending": True}
            )
            self._finish_compaction()

    @property
    def _stored_schema(self) -> StructType:
        return (
            StructType(list(self.schema))
            .add("version", "long")
            .add("deleted", "boolean")
        )

    @property
    def _staging(self) -> str:
        return f"{self.path}/_log/compacted"

    @property
    def _note(self) -> str:
        return f"{self.path}/_log/compaction.json"

    def _entry(self, version: int) -> str:
        return f"{self.path}/_log/version-{version}.json"

    def _last_version(self) -> int:
        return files.count_entries(self.spark, f"{self.path}/_log", "version-*")

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return (
            first_per_key(versions_df, self.keys, desc("version"))
            .where("NOT deleted")
            .select(*self.schema.names)
        )

    def _append(self, df: DataFrame) -> None:
        self._finish_compaction()
        if partitions := self.partitions_of(df):
            # Reserve the version before writing, so it is never shared with rows from an interrupted attempt.
            files.write_json(
                self.spark, self._entry(version := self._last_version() + 1), partitions
            )
            self._placed(df, version).mode("append").parquet(self.path)

    def _finish_compaction(self) -> None:
        if (state := files.read_json(self.spark, self._note)) and state["pending"]:
            self._overwrite(
                self.spark.read.schema(self._stored_schema).parquet(self._staging),
                "dynamic",
            )
            files.write_json(self.spark, self._note, state | {"pending": False})

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        self._placed(df, 0).mode("overwrite").option(
            "partitionOverwriteMode", mode
        ).parquet(self.path)

    def _placed(self, df: DataFrame, version: int) -> DataFrameWriter:
        metadata_cols = (
            lit(version).cast("long").alias("version"),
            "deleted",
            self.partition.alias("part"),
        )
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rebalanced_df = df.select(*self.schema.names, *metadata_cols).hint(
            "rebalance", "part"
        )
        return rebalanced_df.sortWithinPartitions("part", *self.keys).write.partitionBy(
            "part"
        )
