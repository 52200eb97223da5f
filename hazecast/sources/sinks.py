"""Writers that fully overwrite Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hazecast.session import cached
from hazecast.sources import files
from hazecast.sources.tables import read_table


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is new, empty or contains only Spark output, so a mistyped path can't cause data loss."""
    has_other_files = files.count_entries(spark, path, "*") > files.count_entries(
        spark, path, "{part[-=],_,.}*"
    )
    if files.is_file(spark, path) or has_other_files:
        raise FileExistsError(
            f"{path} holds something other than a table written by Spark."
        )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(
    df: DataFrame,
    path: str,
    validate: Callable[[DataFrame], None],
    order: Sequence[str] = (),
) -> DataFrame:
    """Validate and write ``df``, then read it back to verify the schema and row count.

    Validation runs first, so invalid data leaves the existing table intact.
    """
    with cached(df):
        validate(df)
        write_table(df.orderBy(*order) if order else df, path)
        n_written = df.count()
    stored_df = read_table(df.sparkSession, path, df.schema)
    n_stored = stored_df.count()
    if n_stored != n_written:
        raise OSError(f"{path} holds {n_stored} rows, but {n_written} were written.")
    return stored_df
