from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from hazecast import session
from hazecast.operators.skew import LookupTable
from hazecast.sources import files
from hazecast.sources.partitioned import MONTH, PartitionedTable, partition_by_period
from hazecast.sources.sinks import publish_table, write_table
from hazecast.sources.tables import Tables
from tests.helpers import (
    collect_as_dict,
    day,
    create_dataframe,
    stop_at,
    list_parquet_files,
    write_tables,
)
from tests.networks import city_day

SCHEMA = StructType().add("date", "date").add("revision", "integer")
JAN, FEB, MAR = day(0), day(40), day(70)


def refuse(rows):
    raise ValueError("refused")


def create_revisions_df(spark, revisions_by_date):
    return create_dataframe(
        spark,
        [
            {"date": date, "revision": revision}
            for date, revision in revisions_by_date.items()
        ],
        SCHEMA,
    )


def upsert(table, revisions_by_date):
    table.upsert(
        table.winners(
            create_revisions_df(table.spark, revisions_by_date),
            ["revision"],
            wins="revision > stored.revision",
        )
    )


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        ["date"],
        partition_by_period("date", MONTH),
    )
    partitioned_table.create_once(lambda: create_revisions_df(spark, {JAN: 5, FEB: 5}))
    return partitioned_table


def test_publish_preserves_existing_table_when_validation_fails(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(create_revisions_df(spark, {JAN: 1}), path)
    with pytest.raises(ValueError, match="refused"):
        publish_table(create_revisions_df(spark, {JAN: 2}), path, refuse)
    assert collect_as_dict(spark.read.parquet(path)) == {JAN: 1}


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_upsert_appends_newer_revisions_and_compaction_rewrites_only_affected_partitions(
    table,
):
    initial_files = list_parquet_files(table.path)
    january_files = list_parquet_files(f"{table.path}/part=2020-01")
    upsert(table, {JAN: 4, FEB: 6, day(41): 1, MAR: 1})
    upsert(table, {FEB: 7})
    expected = {JAN: 5, FEB: 7, day(41): 1, MAR: 1}
    assert collect_as_dict(table.read()) == expected and table.read().count() == 4
    assert (
        initial_files < list_parquet_files(table.path) and table.versions().count() == 6
    )

    table.compact()
    assert collect_as_dict(table.read()) == expected and table.versions().count() == 4
    assert list_parquet_files(f"{table.path}/part=2020-01") == january_files
    assert len(list_parquet_files(f"{table.path}/part=2020-02")) == 1
    upsert(table, {FEB: 8})
    assert collect_as_dict(table.read()) == expected | {FEB: 8}


def test_replace_writes_only_changes_and_create_once_skips_existing_table(spark, table):
    scope = LookupTable(create_revisions_df(spark, {JAN: 0, FEB: 0}).select("date"))
    for _ in range(2):
        table.replace(scope, create_revisions_df(spark, {FEB: 5}))
    table.create_once(lambda: create_revisions_df(spark, {JAN: 9}))
    assert (
        collect_as_dict(table.find(scope)) == {FEB: 5} and table.versions().count() == 3
    )
    table.compact()
    assert collect_as_dict(table.read()) == {FEB: 5}


def test_read_recovers_missing_partition_after_interrupted_compaction(spark, table):
    upsert(table, {FEB: 6, day(41): 1})
    with stop_at(PartitionedTable, "_overwrite"):
        table.compact()
    write_table(create_revisions_df(spark, {}), f"{table.path}/part=2020-02")
    assert collect_as_dict(table.read()) == {JAN: 5, FEB: 6, day(41): 1}


def test_upsert_leaves_table_unchanged_when_validation_fails(spark, table):
    table_with_validator = PartitionedTable(
        spark, table.path, SCHEMA, table.keys, table.partition, refuse
    )
    for updates in ({FEB: 6}, {MAR: 1}):
        with pytest.raises(ValueError, match="refused"):
            upsert(table_with_validator, updates)
    assert collect_as_dict(table.read()) == {JAN: 5, FEB: 5}


def test_read_json_returns_none_for_truncated_file(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"stage": "fea')
    assert files.read_json(spark, str(tmp_path / "note.json")) is None


def test_tables_version_changes_only_when_files_change(spark, tmp_path):
    tables = Tables(
        spark, write_tables(tmp_path, city_days=[city_day("Ash", day(0), 10)])
    )
    initial_version = tables.version("city_days", "aqi_categories")
    assert tables.version("city_days", "aqi_categories") == initial_version
    write_tables(tmp_path, city_days=[city_day("Ash", day(0), 20)])
    assert tables.version("city_days", "aqi_categories") != initial_version


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_materialize_uses_reliable_checkpoint(spark):
    lineage = session.materialize(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
