import pytest

from hazecast import cli
from hazecast.plans import exploration
from hazecast.settings import Settings, SettingsError
from tests.helpers import day, write_tables
from tests.networks import station_day


@pytest.fixture
def short_archive(tmp_path):
    """Write an archive with three days for Ash and two for Elm, and return its directory."""
    days_by_city = {"Ash": 3, "Elm": 2}
    days = [
        station_day(city, day(i), city=city)
        for city, n_days in days_by_city.items()
        for i in range(n_days)
    ]
    return write_tables(tmp_path, station_days=days)


@pytest.mark.parametrize(
    "job",
    [
        exploration.city_aqi_stats,
        exploration.city_extremes,
        exploration.stations_per_city,
        exploration.established_station_days,
    ],
)
def test_city_reports_respect_min_days(spark, short_archive, job):
    assert {
        row.city for row in job(spark, short_archive, Settings(min_days=3)).collect()
    } == {"Ash"}


def test_top_cities_respects_min_days(spark, short_archive):
    rankings = exploration.top_cities(
        spark, short_archive, Settings(min_days=3)
    ).collect()
    assert {row.list_name for row in rankings if row.place.startswith("Elm")} == {
        "most_days",
        "fewest_days",
    }
    assert len({row.list_name for row in rankings if row.place.startswith("Ash")}) == 4


def test_only_cleaning_settings_are_pinned(spark, tmp_path):
    assert Settings(fill_days=1).pin_cleaning(spark, str(tmp_path)).fill_days == 1
    Settings(fill_days=1, n_folds=2).pin_cleaning(spark, str(tmp_path))
    with pytest.raises(SettingsError, match="'fill_days': 1"):
        Settings().pin_cleaning(spark, str(tmp_path))


def test_cli_reports_invalid_settings(spark, short_archive, capsys):
    assert cli.main(["top_cities", short_archive, "--min-days", "-1"], spark) == 1
    assert "can't be negative" in capsys.readouterr().err
