"""Test the scan cost of the dashboard series on synthetic city data."""

from types import SimpleNamespace

from pyspark.sql.functions import col, lit

from hazecast.models import serving
from hazecast.plans.features import read_features
from hazecast.sources.tables import Tables


def test_history_and_forecast_share_one_feature_scan(spark, cities_dir):
    tables = Tables(spark, cities_dir)
    rows_read = spark.sparkContext.accumulator(0)
    features_df = read_features(tables)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    prediction_columns = {
        "ridge_aqi": col("aqi_lag_1"),
        "boosted_severity": lit(1),
        "logistic_severity": lit(1),
    }
    stub_models = SimpleNamespace(predict=lambda df: df.withColumns(prediction_columns))
    series = serving.dashboard_series(
        features_df.mapInArrow(count_rows, features_df.schema),
        stub_models,
        tables.scale,
    ).collect()
    assert {row.kind for row in series} == {"actual", "forecast"}
    assert rows_read.value == features_df.count()
