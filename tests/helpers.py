"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.session import get_shared_folder
from hazecast.sources.tables import TABLE_SCHEMAS
from hazecast.standard import CPCB

Record = Mapping[str, Any]

SCALE = CPCB.scale
_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "double": "DOUBLE",
    "int64": "BIGINT",
    "int32": "INTEGER",
    "bool": "BOOLEAN",
    "date32[day]": "DATE",
    "timestamp[us]": "TIMESTAMP",
}


def day(number: int, start: dt.date = dt.date(2020, 1, 1)) -> dt.date:
    return start + dt.timedelta(days=number)


def hour(number: float) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(hours=number)


def category_of(aqi: float) -> str:
    return next(
        (category.name for category in SCALE.categories if aqi <= category.aqi_high),
        SCALE.names[-1],
    )


def create_arrow_table(records: Iterable[Record], schema: StructType) -> pa.Table:
    """Build an Arrow table from records, filling missing columns with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, records: Iterable[Record], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Record] | None) -> str:
    """Write the given tables and the CPCB standard, leaving all other tables empty. Pass ``None`` to omit a table."""
    cpcb_tables = {
        "aqi_breakpoints": [
            {"pollutant": pollutant, "severity": severity, **band._asdict()}
            for pollutant, bands in CPCB.bands.items()
            for severity, band in enumerate(bands)
        ],
        "aqi_categories": [
            {"category": category.name, "severity": severity, **category._asdict()}
            for severity, category in enumerate(SCALE.categories)
        ],
    }
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        if (records := (cpcb_tables | tables).get(name, [])) is not None:
            pq.write_table(
                create_arrow_table(records, schema), data_dir / f"{name}.parquet"
            )
    return str(data_dir)


def append_table_file(
    data_dir: str, table_name: str, records: Iterable[Record]
) -> None:
    """Append a Parquet file to a table stored as a directory."""
    path = Path(data_dir, f"{table_name}.parquet")
    path.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(records, TABLE_SCHEMAS[table_name]),
        path / f"{len(list_parquet_files(path))}.parquet",
    )


def collect_column(
    df: DataFrame, column: str, order_by: str | Sequence[str] = "date"
) -> list[Any]:
    return [row[column] for row in df.orderBy(order_by).collect()]


def collect_as_dict(df: DataFrame) -> dict[Any, Any]:
    """Collect a dict that maps the first column to the second, or to a tuple of the remaining columns."""
    return {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in df.collect()}


def connect_duckdb(data_dir: str) -> Any:
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _to_tuples(
    rows: DataFrame | pa.Table | Iterable[Sequence[Any]],
) -> list[tuple[Any, ...]]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(values.to_pylist() for values in rows.columns), strict=True)
    return [tuple(row) for row in rows]


def assert_same_rows(actual: Any, expected: Any, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    float_indices = {
        i
        for row in actual_rows + expected_rows
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple[Any, ...]) -> tuple[Any, ...]:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            -math.inf if row[i] is None else round(row[i], 6)
            for i in sorted(float_indices)
        ]

    def values_match(a: Any, b: Any) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    for row, expected_row in zip(
        sorted(actual_rows, key=sort_key),
        sorted(expected_rows, key=sort_key),
        strict=True,
    ):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, connection: Any, sql: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the result of a DuckDB query."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_schema = [
        tuple(row[:2]) for row in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    actual_schema = [
        (field.name, _DUCKDB_TYPES[str(field.type)]) for field in table.schema
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(table, connection.sql(sql).fetchall())


def get_shared_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size of each file in the session's shared folder, skipping files that Spark deletes concurrently."""
    sizes = {}
    for directory, _, filenames in os.walk(
        get_shared_folder(spark).removeprefix("file:")
    ):
        for filename in filenames:
            with suppress(FileNotFoundError):
                sizes[Path(directory, filename)] = (
                    Path(directory, filename).stat().st_size
                )
    return sizes


def list_parquet_files(directory: str | Path) -> set[Path]:
    """List the Parquet files under a directory. Spark generates new file names on every write."""
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def stop_at(owner: Any, function: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash on the ``call``-th call to ``function`` and assert that the block raises it."""
    original = getattr(owner, function)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, function, fail_on_nth_call)
        yield
