"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import col

from hazecast.operators import cleaning, features, history
from hazecast.plans import backtests, cities, exploration
from hazecast.plans.features import read_features
from hazecast.sources.tables import Tables

# HotSpot doesn't compile methods that are longer than this many bytes.
JIT_LIMIT = 8000


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return Tables(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_cleaning_prunes_scan_and_avoids_joins(tables, plan_of):
    plan = plan_of(cleaning.city_series(tables.read("station_days"), tables.standard))
    assert count_shuffles(plan) == 2
    assert "GreaterThanOrEqual(date,2018-01-01)" in plan
    assert "benzene" not in plan and "Join" not in plan


def test_features_share_one_window_and_push_down_city_filter(tables, plan_of):
    plan = plan_of(
        features.feature_rows(tables.read("city_days"), tables.scale).where(
            col("city_id") == "Ash"
        )
    )
    assert (
        count_shuffles(plan)
        == len(re.findall(r"^\(\d+\) Window$", plan, re.MULTILINE))
        == 1
    )
    assert "EqualTo(city_id,Ash)" in plan


def test_requested_cities_filter_is_pushed_down(tables, plan_of):
    plan = plan_of(
        history.get_requested_rows(
            read_features(tables), tables.read("forecast_requests")
        )
    )
    assert re.search(r"PushedFilters: .*In\(city_id", plan)


def test_scoreboards_read_only_holdout_fold(spark, sample_dir, plan_of):
    assert "EqualTo(fold,0)" in plan_of(
        backtests.classification_scoreboard(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        cities.missing_runs,
        exploration.column_missingness,
        lambda spark, data_dir: read_features(Tables(spark, data_dir)),
    ],
)
def test_codegen_methods_stay_under_jit_limit(
    spark, sample_dir, plan_of, configure, job
):
    configure("spark.sql.adaptive.enabled", "false")
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(job(spark, sample_dir), "codegen")
    )
    assert 0 < max(map(int, sizes)) < JIT_LIMIT
