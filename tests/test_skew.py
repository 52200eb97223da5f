import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hazecast.operators.skew import BROADCAST_BYTES_SETTING, HotKeys, LookupTable
from tests.helpers import assert_same_rows, create_dataframe


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 0 and some have a null key."""
    return spark.range(900).selectExpr(
        "CASE WHEN id < 300 THEN 0 WHEN id < 890 THEN id % 50 + 1 END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, facts, as_if_large, how):
    records = [
        {"key": key, "name": str(i)} for i, key in enumerate([0, 0, 1, 99, None])
    ]
    names_df = create_dataframe(spark, records, "key long, name string")
    as_if_large(group_rows=40, broadcast=False)
    lookup = LookupTable(names_df)
    assert not lookup.fits_broadcast
    assert_same_rows(lookup.join(facts, ["key"], how), facts.join(names_df, "key", how))


def test_only_hot_keys_are_salted(facts):
    hot_keys = HotKeys(facts, ["key"], max_rows=40)
    salt_counts_df = (
        hot_keys.scatter(facts, "slice", by=["id"]).groupBy("key", "slice").count()
    )
    assert salt_counts_df.where("key = 0").count() == 8
    assert salt_counts_df.where("key <> 0 AND slice > 0").isEmpty()
    assert salt_counts_df.agg(F.max("count")).first()[0] < 60
    assert [df.count() for df in hot_keys.divide(facts)] == [600, 300]
    assert not HotKeys(facts, ["key"], max_rows=300)


def test_precomputed_key_counts_produce_same_salting(facts):
    counts_df = facts.groupBy("key").count()
    from_counts = HotKeys(counts_df, ["key"], max_rows=40, size="count")
    from_rows = HotKeys(facts, ["key"], max_rows=40)
    assert_same_rows(
        *(
            hot_keys.scatter(facts, "slice", by=["id"])
            for hot_keys in (from_counts, from_rows)
        )
    )
    assert_same_rows(from_counts.join(facts, counts_df), facts.join(counts_df, "key"))


def test_salted_join_spreads_hot_key_across_partitions(facts, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = HotKeys(facts, ["key"], max_rows=10).join(
        facts, facts.groupBy("key").count()
    )
    key_partitions = joined_df.select(
        "key", spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in key_partitions if row.key == 0}) > 4


def test_string_length_counts_toward_broadcast_threshold(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 1000)
    assert LookupTable(
        create_dataframe(spark, [{"name": "x"}], "name string")
    ).fits_broadcast
    assert not LookupTable(
        create_dataframe(spark, [{"name": "x" * 1000}], "name string")
    ).fits_broadcast
    assert LookupTable(create_dataframe(spark, [], "name string")).is_empty
