import random

import pytest

from hazecast import schemas
from hazecast.plans import stations_sql, streams, streams_sql
from hazecast.sources.partitioned import PartitionedTable
from hazecast.standard import CPCB
from hazecast.streaming import batches
from hazecast.streaming.cities import LiveCityBoard
from hazecast.streaming.readings import get_days_to_aggregate
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_as_dict,
    day,
    append_table_file,
    connect_duckdb,
    create_dataframe,
    hour,
    stop_at,
    list_parquet_files,
    write_tables,
)
from tests.networks import generate_hourly_feed


def test_streaming_tables_match_batch_results_after_each_micro_batch_and_restart(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    feed = generate_hourly_feed(random.Random(4), 500)
    input_dir = write_tables(tmp_path, hourly_readings=None)
    output_dir = str(tmp_path / "live")
    live_board = LiveCityBoard(spark, output_dir, CPCB)
    for batch_index, batch in enumerate(
        [feed[:400], feed[400:403], feed[403:] + feed[:20]]
    ):
        append_table_file(input_dir, "hourly_readings", batch)
        if batch_index == 2:
            with stop_at(PartitionedTable, "replace", call=2):
                streams.stream_city_aqi(spark, input_dir, output_dir)
        board_df = streams.stream_city_aqi(spark, input_dir, output_dir)
        assert_matches_sql(
            live_board.days.station_days.readings.table.read(),
            connect_duckdb(input_dir),
            streams_sql.STREAM_HOURLY_INGEST,
        )
        assert_matches_sql(
            live_board.days.station_days.table.read(),
            connect_duckdb(input_dir),
            stations_sql.AGGREGATE_STATION_DAYS,
        )
        assert_matches_sql(
            board_df, connect_duckdb(input_dir), streams_sql.STREAM_CITY_AQI
        )
    null_timestamp_count = sum(row["datetime"] is None for row in feed + feed[:20])
    assert (
        live_board.days.station_days.readings.rejected.read().count()
        == null_timestamp_count
    )


def test_ingest_keeps_lowest_reading_id_per_hour_regardless_of_arrival_order(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path, hourly_readings=None)
    output_dir = str(tmp_path / "live")
    for batch in ([(5, 0), (5, 0), (6, 1)], [(4, 0), (7, 1), (8, 2)]):
        append_table_file(
            input_dir,
            "hourly_readings",
            [
                {"reading_id": reading_id, "station": "A", "datetime": hour(offset)}
                for reading_id, offset in batch
            ],
        )
        readings_df = streams.stream_hourly_ingest(spark, input_dir, output_dir)
    assert_same_rows(
        readings_df.select("reading_id", "datetime"),
        [(4, hour(0)), (6, hour(1)), (8, hour(2))],
    )


def test_micro_batch_reads_only_nearby_date_partitions_and_appends_only_affected_rows(
    spark, tmp_path, monkeypatch
):
    def create_feed_df(stations, hours):
        defaults = {"reading_id": 1, "state": "North", "no2": 20, "so2": 20}
        rows = (
            {"station": s, "city": s, "datetime": hour(h), "pm25": h % 90}
            for s in stations
            for h in hours
        )
        return create_dataframe(
            spark, (row | defaults for row in rows), schemas.HOURLY_FEED
        )

    live_board = LiveCityBoard(spark, str(tmp_path), CPCB)
    live_board.apply_batch(create_feed_df("AB", range(0, 70 * 24, 3)), 0)
    initial_files = list_parquet_files(tmp_path)
    scanned_partitions = set()
    original_versions = PartitionedTable.versions
    monkeypatch.setattr(
        PartitionedTable,
        "versions",
        lambda self, parts: scanned_partitions.update(parts)
        or original_versions(self, parts),
    )
    live_board.apply_batch(create_feed_df("A", [45 * 24 + 1]), 1)
    assert {part for part in scanned_partitions if "-" in part} == {
        "2020-02",
        *(str(day(i)) for i in range(43, 48)),
    }
    assert initial_files < list_parquet_files(tmp_path)
    assert (
        spark.read.parquet(
            *map(str, list_parquet_files(tmp_path) - initial_files)
        ).count()
        == 4
    )


def test_late_reading_invalidates_only_days_within_next_seven_readings(spark):
    counts_by_day = {0: 24, 10: 3, 20: 4, 30: 24, 40: 6, 50: 1, 60: 24}
    counts = [
        {"station": "A", "date": day(i), "n_readings": n}
        for i, n in counts_by_day.items()
    ]
    counts.append({"station": "B", "date": day(30), "n_readings": 1})
    counts = create_dataframe(
        spark, counts, "station string, date date, n_readings long"
    )
    updated_days_df = create_dataframe(
        spark, [{"station": "A", "date": day(30)}], "station string, date date"
    )
    assert_same_rows(
        get_days_to_aggregate(counts, updated_days_df, reach=7),
        [
            ("A", day(i), is_stale)
            for i, is_stale in {
                10: False,
                20: False,
                30: True,
                40: True,
                50: True,
            }.items()
        ],
    )


def test_city_reverts_to_earlier_day_or_is_deleted_when_correction_removes_latest_day(
    spark, tmp_path
):
    def create_reading(reading_id, station, day_offset, city):
        defaults = {"pm25": 45, "no2": 20, "so2": 20, "state": "North"}
        return {
            "reading_id": reading_id,
            "station": station,
            "datetime": hour(24 * day_offset),
            "city": city,
            **defaults,
        }

    live_board = LiveCityBoard(spark, str(tmp_path), CPCB)
    initial_batch = [
        create_reading(5, "A", 0, "Ash"),
        create_reading(6, "A", 90, "Ash"),
        create_reading(7, "B", 90, "Elm"),
    ]
    live_board.apply_batch(
        create_dataframe(spark, initial_batch, schemas.HOURLY_FEED), 0
    )
    assert collect_as_dict(live_board.table.read().select("city", "date")) == {
        "Ash": day(90),
        "Elm": day(90),
    }
    live_board.apply_batch(
        create_dataframe(
            spark,
            [create_reading(1, "A", 90, None), create_reading(2, "B", 90, "Oak")],
            schemas.HOURLY_FEED,
        ),
        1,
    )
    live_board.apply_batch(create_dataframe(spark, [], schemas.HOURLY_FEED), 2)
    assert collect_as_dict(live_board.table.read().select("city", "date")) == {
        "Ash": day(0),
        "Oak": day(90),
    }


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"
