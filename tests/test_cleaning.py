import datetime as dt
import math

import pytest

from hazecast import schemas
from hazecast.operators import cleaning, profiling, series
from hazecast.operators.cleaning import CleaningRules
from hazecast.operators.quality import DataQualityError
from hazecast.plans import cities
from hazecast.standard import CPCB
from tests.helpers import (
    assert_same_rows,
    collect_as_dict,
    collect_column,
    day,
    create_dataframe,
    write_tables,
)
from tests.networks import station_day


def archive(spark, *rows):
    return create_dataframe(spark, rows, schemas.STATION_DAYS)


def create_panel_df(spark, **values_by_key):
    rows = [
        {"key": key, "date": day(i), "x": x}
        for key, values in values_by_key.items()
        for i, x in enumerate(values)
    ]
    return create_dataframe(spark, rows, "key string, date date, x double")


def test_city_aqi_combines_incomplete_station_readings(spark):
    station_days_df = archive(
        spark,
        station_day("A", day(0), pm25=30, so2=None),
        station_day("B", day(0), pm25=60, no2=math.nan),
    )
    assert collect_column(
        cleaning.labelled_city_days(station_days_df, CPCB), "aqi"
    ) == pytest.approx([74.655172])


def test_fill_calendar_includes_leap_day_and_is_idempotent(spark):
    rows = [
        {"key": "a", "date": dt.date(2020, 2, 27), "x": 1},
        {"key": "a", "date": dt.date(2020, 3, 1), "x": 2},
    ]
    filled_df = series.fill_calendar(
        create_dataframe(spark, rows, "key string, date date, x double"), ["key"]
    )
    assert collect_column(filled_df, "x") == [1, None, None, 2]
    assert_same_rows(series.fill_calendar(filled_df, ["key"]), filled_df)


def test_forward_fill_respects_limit_and_series_boundaries(spark):
    panel_df = create_panel_df(
        spark, a=[None, 10, None, None, None, None, 20], b=[None]
    )
    filled_df = series.forward_fill(panel_df, ["key"], ["x"], limit=3)
    assert collect_column(filled_df, "x", ["key", "date"]) == [
        None,
        10,
        10,
        10,
        10,
        None,
        20,
        None,
    ]


def test_null_run_summary_includes_leading_and_trailing_runs(spark):
    panel_df = create_panel_df(
        spark,
        gappy=[None, 1, None, None, None, None, 2, None, None],
        whole=[1, 2],
        never=[None] * 5,
    )
    null_runs_df = series.summarize_null_runs(panel_df, ["key"], ["x"], limit=3).drop(
        "column_name"
    )
    assert collect_as_dict(null_runs_df) == {
        "gappy": (3, 4, 1, 7),
        "whole": (0, 0, 0, 0),
        "never": (1, 5, 1, 5),
    }


def test_day_without_aqi_has_readings_discarded_and_stays_unlabelled(spark):
    incomplete_row = station_day("A", day(1), pm25=300, so2=None)
    station_days_df = archive(
        spark, station_day("A", day(0)), incomplete_row, station_day("A", day(2))
    )
    cleaned_df = cleaning.city_series(station_days_df, CPCB, CleaningRules(min_days=2))
    assert collect_column(cleaned_df, "pm25") == [45, 45, 45]
    assert collect_column(cleaned_df, "aqi_bucket") == [
        "Satisfactory",
        None,
        "Satisfactory",
    ]


def test_cleaning_requires_730_labelled_days_since_2018_per_city_and_state(
    spark, tmp_path
):
    start_date = dt.date(2018, 1, 1)
    sufficient_history = [station_day("A", day(2 * i, start_date)) for i in range(730)]
    insufficient_history = [
        station_day("B", day(i, start_date), state="South") for i in range(-5, 729)
    ]
    data_dir = write_tables(
        tmp_path, station_days=sufficient_history + insufficient_history
    )
    assert collect_as_dict(
        cities.clean_city_days(spark, data_dir).groupBy("city_id").count()
    ) == {"Newtown, North": 1459}
    assert collect_as_dict(cities.cleaning_funnel(spark, data_dir).drop("step_no")) == {
        "input": (1464, 2, None),
        "from_2018": (1459, 2, -5),
        "pooled": (1459, 2, 0),
        "labelled": (1459, 2, 0),
        "enough_history": (730, 1, -729),
        "gridded": (1459, 1, 729),
    }


def test_cleaning_fails_without_writing_if_no_city_has_enough_history(spark, tmp_path):
    data_dir = write_tables(tmp_path, station_days=[station_day("A", day(0))])
    with pytest.raises(DataQualityError, match="empty"):
        cities.clean_city_days(spark, data_dir, output=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_city_name_collisions_count_only_overlapping_dates(spark):
    station_days_df = archive(
        spark,
        station_day("A", day(0)),
        station_day("B", day(0)),
        station_day("A", day(1)),
        station_day("C", day(1), state="South"),
        station_day("D", day(2), state="West"),
    )
    assert collect_as_dict(
        profiling.name_collisions(station_days_df).select("state", "n_colliding_days")
    ) == {"North": 1, "South": 1}
