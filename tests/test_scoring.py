import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import isnotnull

from hazecast import schemas
from hazecast.functions import aqi
from hazecast.operators import scoring
from hazecast.sources.tables import Tables
from hazecast.standard import CPCB, CategoryScale
from tests.helpers import SCALE, collect_as_dict, collect_column, day, create_dataframe


def create_station_days(spark, *concentrations):
    return create_dataframe(
        spark,
        [{"date": day(i), **values} for i, values in enumerate(concentrations)],
        schemas.STATION_DAYS,
    )


def test_sub_index_interpolates_clamps_and_checks_only_upper_bounds(spark):
    cases = [
        (None, None),
        (math.nan, None),
        (math.inf, None),
        (-math.inf, None),
        (-5, 0),
        (0, 0),
        (30, 50),
        (30 + 1e-10, 50),
        (30.01, 49.327241),
        (45, 74.655172),
        (60.5, 99.293103),
        (100, 231.724138),
        (380, 500),
        (999, 500),
    ]
    scored_df = scoring.with_sub_indices(
        create_station_days(spark, *({"pm25": value} for value, _ in cases)), CPCB
    )
    assert collect_column(scored_df, "pm25_index") == pytest.approx(
        [index for _, index in cases]
    )


@pytest.mark.parametrize("score", [scoring.with_aqi, scoring.with_sub_indices])
def test_aqi_requires_three_sub_indices_including_a_particulate(spark, score):
    days_df = create_station_days(
        spark,
        {"pm25": 45, "pm10": 200, "no2": 20},
        {"pm25": 45, "pm10": 200},
        {"no2": 20, "so2": 20, "co": 1},
        {"pm25": 45, "pm10": math.nan, "no2": 20, "nox": 5},
        {"pm10": -1, "so2": -1, "co": -1},
    )
    scored_df = score(days_df, CPCB)
    assert collect_column(scored_df, "aqi") == pytest.approx(
        [166.778523, None, None, None, 0]
    )
    assert collect_column(scored_df, "aqi_bucket") == [
        "Moderate",
        None,
        None,
        None,
        "Good",
    ]
    assert collect_column(scoring.get_labelled_days(days_df, CPCB), "date") == [
        day(0),
        day(4),
    ]


def test_custom_standard_overrides_sub_index_requirements(spark):
    lenient_standard = replace(CPCB, min_sub_indices=1, required_any=())
    assert collect_column(
        scoring.with_aqi(create_station_days(spark, {"no2": 20}, {}), lenient_standard),
        "aqi",
    ) == [25, None]


def test_categories_include_upper_bound_without_rounding(spark):
    expected = {
        50: "Good",
        50.16: "Satisfactory",
        400: "Very Poor",
        400.1: "Severe",
        600: "Severe",
        None: None,
    }
    aqi_df = create_dataframe(
        spark, [{"aqi": value} for value in expected], "aqi double"
    )
    assert (
        collect_as_dict(aqi_df.select("aqi", aqi.aqi_category("aqi", SCALE)))
        == expected
    )


def test_severity_band_and_advisory_require_exact_category_name(spark):
    names_df = create_dataframe(
        spark,
        [{"name": name} for name in ("Good", "Very Poor", "severe", "Poor ", "", None)],
        "name string",
    )
    severity = aqi.category_to_severity("name", SCALE)
    actual_df = names_df.select(
        "name",
        severity,
        *aqi.category_band(severity, SCALE),
        aqi.advisory(severity, SCALE)
    )
    assert collect_as_dict(actual_df.where(isnotnull(severity))) == {
        "Good": (0, 0, 50, SCALE.advisories[0]),
        "Very Poor": (4, 300, 400, SCALE.advisories[4]),
    }


def test_scale_requires_six_categories_with_advisories():
    with pytest.raises(ValueError, match="6 different"):
        CategoryScale(SCALE.categories[:5])
    with pytest.raises(ValueError, match="advisory.*Severe"):
        CategoryScale(
            (*SCALE.categories[:5], SCALE.categories[5]._replace(advisory=""))
        )


def test_builtin_standard_matches_stored_tables_and_is_the_fallback(
    spark, sample_dir, tmp_path
):
    stored = Tables(spark, sample_dir).standard
    assert (stored.bands, stored.scale.names, stored.scale.edges) == (
        CPCB.bands,
        SCALE.names,
        SCALE.edges,
    )
    assert Tables(spark, str(tmp_path)).standard == CPCB
