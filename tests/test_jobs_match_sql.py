"""Test that jobs with a SQL equivalent return the same rows and schema as DuckDB."""

import importlib
import importlib.util

import pytest

from hazecast.cli import discover_jobs
from hazecast.operators.quality import DataQualityError
from hazecast.plans import stations_sql, streams
from tests.helpers import assert_matches_sql, connect_duckdb


def get_job_sql(job):
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS_WITH_SQL = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}


def test_streamed_station_days_match_batch_sql(spark, sample_dir):
    streamed_df = streams.stream_station_days(spark, sample_dir)
    assert_matches_sql(
        streamed_df, connect_duckdb(sample_dir), stations_sql.AGGREGATE_STATION_DAYS
    )
