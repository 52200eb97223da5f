"""Spark session setup, shared storage, and helpers for checkpointing, caching and concurrent jobs."""

from __future__ import annotations

import gc
import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hazecast.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative training and streaming reuse the same plans, which the default 100-entry cache would evict.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation dominates planning on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Just under the upper limit of glibc's dynamic mmap threshold.
_SCRATCH_BYTES = 31 * 2**20

_ship_package_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. Jobs also run in a user-provided session."""
    builder = SparkSession.builder.appName("hazecast").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder in the storage that all executors reach, named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting, and gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="hazecast-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``output`` if provided, otherwise a unique path in shared storage."""
    return (
        str(output)
        if output
        else f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they don't need it installed."""
    package_dir = Path(__file__).parent
    archive_name = "hazecast-code.zip"
    with _ship_package_lock:
        # If the package isn't a directory, it was imported from an archive that spark-submit already distributed.
        if not package_dir.is_dir() or any(
            name.endswith(archive_name) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = f"{get_shared_folder(spark)}/{archive_name}"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


@cache
def settle_worker() -> None:
    """Reduce GC and allocation overhead in a reused Python worker. Call this inside a task.

    Freezing the GC stops the collection after each task from rescanning loaded modules. Freeing one large
    buffer stops the allocator from returning each array's pages to the OS and faulting them back in.
    These overheads can exceed the runtime of a short task.
    """
    gc.freeze()
    bytes(_SCRATCH_BYTES)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` with :func:`materialize` and delete upstream shuffle files without waiting for GC."""
    copy_df = rows.select("*")
    checkpointed_df = materialize(copy_df)
    copy_df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Apply ``func`` to independent items, running their Spark jobs concurrently. Raise the first failure."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrapping per item gives each thread its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
