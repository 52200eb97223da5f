from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from hazecast.models import roster
from hazecast.operators.skew import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from hazecast.session import build_session
from tests.helpers import write_tables
from tests.networks import generate_city_days, generate_requests

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # The tests run tens of thousands of tiny jobs, so these settings reduce per-job overhead.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local SparkSession that retries a failed task once, to mimic task retries on a cluster."""
    session = build_session("local[*,2]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the 30-station sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def cities_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic time series and forecast requests for five cities, and return the directory."""
    data_dir = tmp_path_factory.mktemp("cities")
    return write_tables(
        data_dir, city_days=generate_city_days(), forecast_requests=generate_requests()
    )


@pytest.fixture(scope="module")
def small_ensembles() -> Iterator[None]:
    """Cap the ensembles in ``roster`` at ten trees, for tests of job logic rather than of the models themselves."""

    def limit_trees(get_learners: Callable[..., dict]) -> Callable[..., dict]:
        return lambda *args, **kwargs: {
            name: (
                replace(learner, n_trees=10)
                if getattr(learner, "n_trees", 0) > 10
                else learner
            )
            for name, learner in get_learners(*args, **kwargs).items()
        }

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(roster, "regressors", limit_trees(roster.regressors))
        patch.setattr(roster, "classifiers", limit_trees(roster.classifiers))
        yield


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for the duration of a test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> Callable[..., None]:
    """Lower the size thresholds so that small inputs exercise the hot-key and large-join code paths."""

    def lower_thresholds(group_rows: int, broadcast: bool = True) -> None:
        configure(GROUP_ROWS_SETTING, group_rows)
        if not broadcast:
            configure(BROADCAST_BYTES_SETTING, -1)
            configure("spark.sql.autoBroadcastJoinThreshold", -1)

    return lower_thresholds
