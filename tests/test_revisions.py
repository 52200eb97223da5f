import math

import pytest

from hazecast import schemas
from hazecast.operators.revisions import diff_tables
from hazecast.plans import revisions, revisions_sql
from hazecast.schemas import SchemaError
from hazecast.settings import Settings, SettingsError
from hazecast.sources.partitioned import PartitionedTable
from tests.helpers import (
    assert_matches_sql,
    collect_as_dict,
    day,
    connect_duckdb,
    create_dataframe,
    hour,
    stop_at,
    list_parquet_files,
    write_tables,
)
from tests.networks import station_day


def revision(revision_id, station, date, **values):
    return station_day(
        station, date, revision_id=revision_id, revised_at=hour(-revision_id), **values
    )


def test_diff_covers_redelivered_months_and_ignores_rounding_errors(spark, tmp_path):
    archive = [station_day("A", day(i)) for i in (0, 1, 2, 40)] + [
        station_day("B", day(0))
    ]
    batch = [
        revision(1, "A", day(0), pm25=99),
        revision(2, "A", day(0), pm25=45 + 1e-10, co=math.nan),
        revision(3, "A", day(1), state="north", so2=None, o3_n=None),
        revision(4, "A", day(3)),
        revision(5, "A", day(40), city=None),
    ]
    data_dir = write_tables(tmp_path, station_days=archive, station_day_revisions=batch)
    assert collect_as_dict(
        revisions.station_day_diff(spark, data_dir).drop("station")
    ) == {
        day(1): ("changed", "state,so2,o3_n"),
        day(2): ("removed", None),
        day(3): ("added", None),
    }


def test_diff_requires_compared_columns_on_both_sides(spark):
    days_df = create_dataframe(spark, [], schemas.STATION_DAYS)
    with pytest.raises(SchemaError, match="new side: co is absent"):
        diff_tables(
            days_df, days_df.drop("co"), schemas.STATION_DAY_KEY, schemas.STATION_DAYS
        )


def test_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    archive = [station_day("A", day(0)), station_day("A", day(400), pm10=math.inf)]
    newer = [
        revision(7, "A", day(0), pm25=None),
        revision(8, "A", day(800)),
        revision(9, "A", None, city=None),
    ]
    older = [
        revision(1, "A", day(0), pm25=9),
        revision(2, "A", day(1), pm25=9),
        revision(3, "A", day(2), state=None),
    ]
    output_dir = str(tmp_path / "out")
    for batch_index, batch in enumerate([newer, older, newer]):
        data_dir = write_tables(
            tmp_path / str(batch_index),
            station_days=archive,
            station_day_revisions=batch,
        )
        merged_df = revisions.upsert_station_days(
            spark, data_dir, output_dir, compact=batch_index == 1
        )
        if batch_index == 0:
            unrevised_files = list_parquet_files(f"{output_dir}/station_days/part=2021")

    combined_dir = write_tables(
        tmp_path / "all", station_days=archive, station_day_revisions=newer + older
    )
    assert_matches_sql(
        merged_df, connect_duckdb(combined_dir), revisions_sql.UPSERT_STATION_DAYS
    )
    assert (
        list_parquet_files(f"{output_dir}/station_days/part=2021")
        == unrevised_files
        != set()
    )
    rejected = (
        spark.read.parquet(f"{output_dir}/rejected")
        .select("revision_id", "reason")
        .collect()
    )
    assert sorted(rejected) == [(3, "no_state"), (9, "no_date,no_city")]


def test_refresh_reapplies_min_days_and_recovers_from_interruptions(spark, tmp_path):
    days_by_city = {"Falls": 730, "Rises": 729, "Shrinks": 740, "Stays": 730}
    archive = [
        station_day(city[:2], day(i), city=city)
        for city, n_days in days_by_city.items()
        for i in range(n_days)
    ]
    batch = [
        revision(1, "Fa", day(5), city="Shrinks", pm10=80),
        revision(2, "Ri", day(735), city="Rises"),
        revision(3, "Sh", day(739), city="Shrinks", pm25=None),
    ]
    data_dir = write_tables(tmp_path, station_days=archive, station_day_revisions=batch)
    output_dir = str(tmp_path / "out")

    with stop_at(PartitionedTable, "replace"):
        revisions.refresh_city_days(spark, data_dir, output_dir)
    initial_files_df = (
        spark.read.parquet(f"{output_dir}/city_days")
        .select("city", "_metadata.file_name")
        .distinct()
    )
    file_by_city = collect_as_dict(initial_files_df)
    assert set(file_by_city) == {"Falls", "Shrinks", "Stays"}
    with stop_at(PartitionedTable, "_placed", call=2):
        revisions.refresh_city_days(spark, data_dir, output_dir)

    refreshed_df = revisions.refresh_city_days(spark, data_dir, output_dir)
    assert_matches_sql(
        refreshed_df, connect_duckdb(data_dir), revisions_sql.REFRESH_CITY_DAYS
    )
    assert collect_as_dict(refreshed_df.groupBy("city").count()) == {
        "Rises": 736,
        "Shrinks": 739,
        "Stays": 730,
    }
    refreshed_files = list_parquet_files(f"{output_dir}/city_days")
    assert file_by_city["Stays"] in {path.name for path in refreshed_files}
    revisions.refresh_city_days(spark, data_dir, output_dir)
    assert list_parquet_files(f"{output_dir}/city_days") == refreshed_files


def test_refresh_applies_and_enforces_pinned_settings(spark, tmp_path):
    archive = [station_day("A", day(i), city="Ash") for i in (0, 1, 4)] + [
        station_day("E", day(0), city="Elm")
    ]
    batch = [revision(1, "E", day(3), city="Elm")]
    data_dir = write_tables(tmp_path, station_days=archive, station_day_revisions=batch)
    output_dir = str(tmp_path / "out")
    refreshed_df = revisions.refresh_city_days(
        spark, data_dir, output_dir, settings=Settings(min_days=2, fill_days=1)
    )
    assert collect_as_dict(refreshed_df.groupBy("city").count()) == {"Ash": 5, "Elm": 4}
    assert collect_as_dict(
        refreshed_df.where("pm25 IS NULL").select("city", "date")
    ) == {"Ash": day(3), "Elm": day(2)}
    with pytest.raises(SettingsError, match="new folder"):
        revisions.refresh_city_days(spark, data_dir, output_dir)


def test_refresh_across_year_partitions_writes_only_revised_days(spark, tmp_path):
    archive = [
        station_day(city, day(i), city=city)
        for city in ("Ash", "Elm")
        for i in range(1461)
    ]
    output_dir = str(tmp_path / "out")
    revisions.refresh_city_days(
        spark, write_tables(tmp_path / "first", station_days=archive), output_dir
    )
    files_before = list_parquet_files(output_dir)
    batch = [
        revision(year, "Ash", day(366 * year), city="Ash", pm25=99) for year in range(4)
    ]
    revisions.refresh_city_days(
        spark, write_tables(tmp_path / "next", station_day_revisions=batch), output_dir
    )
    assert files_before < list_parquet_files(output_dir)
    assert (
        spark.read.parquet(
            *map(str, list_parquet_files(output_dir) - files_before)
        ).count()
        == 4 + 4
    )
