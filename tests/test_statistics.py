import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from hazecast.operators import statistics
from hazecast.operators.ordering import deterministic_sample, top_k
from hazecast.operators.quantiles import QUARTILES, exact_quantiles
from hazecast.plans import exploration, monitoring
from tests.helpers import (
    assert_same_rows,
    collect_as_dict,
    collect_column,
    day,
    create_dataframe,
    hour,
    write_tables,
)
from tests.networks import station_day


def numbers(spark, values):
    return create_dataframe(
        spark, [{"x": value} for value in values], "x double"
    ).repartition(3)


@pytest.mark.parametrize("group_rows", [100_000, 3])
def test_exact_quantiles_match_numpy_for_any_group_size(spark, as_if_large, group_rows):
    rng = random.Random(3)
    groups = {
        "smooth": [rng.gauss(0, 1) for _ in range(5000)],
        "mostly equal": [2.5] * 3000 + [rng.random() * 5 for _ in range(1501)],
        "far outliers": [-1.7e308, 1.7e308, 1e150]
        + [1 + rng.random() * 1e-12 for _ in range(500)],
        "even": [1.0, 2.0, 3.0, 10.0],
        "single": [7.0],
    }
    rows = [
        {"key": key, "x": x}
        for key, values in (groups | {"no value": []}).items()
        for x in [*values, None]
    ]
    probabilities = {"least": 0.0, **QUARTILES, "most": 1.0}
    as_if_large(group_rows)
    actual_df = exact_quantiles(
        create_dataframe(spark, rows, "key string, x double"),
        ["key"],
        "x",
        probabilities,
    )
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(actual_df, expected, tolerance=1e-15)


def test_approximate_quartiles_are_input_values_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(5)
    values = [rng.lognormvariate(3, 1) - 5 for _ in range(30_000)]
    base_row = {
        "reading_id": 1,
        "received_at": hour(0),
        "station": "A1",
        "city": "Newtown",
        "state": "North",
    }
    rows = [
        base_row | {"pm25": value} for value in [*values, None, math.nan, -math.inf]
    ]
    rows += [base_row | {"co": 2.0}, base_row | {"pm25": 1e9, "state": None}]
    data_dir = write_tables(tmp_path, hourly_readings=rows)
    actual = collect_as_dict(
        monitoring.approx_pollutant_quantiles(spark, data_dir).drop("city", "state")
    )
    assert actual.pop("co") == (1, 2, 2, 2, 2, 2)
    n_values, min_value, *estimates, max_value = actual.pop("pm25")
    assert (actual, n_values, min_value, max_value) == (
        {},
        len(values),
        min(values),
        max(values),
    )
    for estimate, probability in zip(estimates, QUARTILES.values(), strict=True):
        assert (
            abs(sorted(values).index(estimate) + 1 - probability * n_values)
            <= 0.001 * n_values + 1
        )


def test_describe_matches_pandas(spark):
    values = pd.Series([1.0, 2.0, 2.0, 3.5, 10.0, 40.0])
    assert_same_rows(
        statistics.describe(numbers(spark, [*values, None]), "x"),
        [(*values.describe(), values.skew())],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], (0, *[None] * 8)),
        ([4.0], (1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0, None)),
        ([0.1] * 50, (50, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1, None)),
    ],
)
def test_describe_returns_null_for_undefined_statistics(spark, values, expected):
    assert_same_rows(statistics.describe(numbers(spark, values), "x"), [expected])


@pytest.mark.parametrize(
    ("values", "counts"),
    [([0, 1 - 1e-12, 1, 4, None], [1, 2, 0, 1]), ([3, 3], [0, 0, 2, 0]), ([None], [])],
)
def test_histogram_bins_include_lower_bound_and_last_bin_includes_upper_bound(
    spark, values, counts
):
    assert (
        collect_column(
            statistics.histogram(numbers(spark, values), "x", 4), "n_rows", "bin_no"
        )
        == counts
    )


def test_correlation_uses_pairwise_complete_rows(spark):
    pdf = pd.DataFrame(
        {
            "a": [1, 2, 3, 4, 5, None],
            "b": [2, 1, None, 8, 9, 3],
            "constant_beside_a": [0.1, 0.1, 0.1, 0.1, 0.1, 7],
            "never": [math.nan] * 6,
        }
    )
    df = create_dataframe(
        spark, pdf.to_dict("records"), ", ".join(f"{name} double" for name in pdf)
    ).repartition(3)
    matrix = pdf.corr().astype(object).where(pdf.corr().notna(), None)
    expected = [
        (a, b, int((pdf[a] + pdf[b]).count()), matrix[a][b]) for a in pdf for b in pdf
    ]
    assert_same_rows(statistics.correlation_matrix(df, list(pdf)), expected)


def test_missingness_counts_nan_but_not_zero_or_empty_string(spark):
    df = create_dataframe(
        spark,
        [{"x": math.nan, "t": ""}, {"x": 0}, {"x": math.inf, "t": "a"}],
        "t string, x double",
    )
    assert collect_as_dict(
        statistics.summarize_missingness(df).drop("pct_missing")
    ) == {"x": (2, 1), "t": (1, 2)}


def test_top_k_ranks_start_at_one(spark):
    assert collect_as_dict(top_k(numbers(spark, [3, 9, 1, 5]), 2, desc("x"))) == {
        9: 1,
        5: 2,
    }


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(100_000)
    sampled_ids = collect_column(
        deterministic_sample(df, ["id"], 2000, seed=42), "id", "id"
    )
    assert len(set(sampled_ids)) == 2000
    assert abs(np.mean(sampled_ids) - 50_000) < 4 * 100_000 / math.sqrt(12 * 2000)
    assert (
        collect_column(
            deterministic_sample(df.repartition(5), ["id"], 2000, seed=42), "id", "id"
        )
        == sampled_ids
    )
    assert (
        collect_column(deterministic_sample(df, ["id"], 2000, seed=43), "id", "id")
        != sampled_ids
    )


def test_sample_day_pairs_returns_valid_subset_or_all_pairs_for_small_input(
    spark, tmp_path
):
    rows_with_gap = [
        station_day("A", day(0), pm25=30),
        station_day("A", day(1), pm25=60),
        station_day("A", day(3)),
    ]
    unpaired_rows = [station_day("A", day(4), so2=math.nan), station_day("B", day(2))]
    small_sample_df = exploration.sample_day_pairs(
        spark,
        write_tables(tmp_path / "few", station_days=rows_with_gap + unpaired_rows),
    )
    assert_same_rows(small_sample_df, [("Newtown", "A", day(0), 50.0, 100.0)])

    archive = [
        station_day(f"S{station}", day(i), pm25=i % 90)
        for station in range(45)
        for i in range(1000)
    ]
    data_dir = write_tables(tmp_path / "many", station_days=archive)
    sample_df = exploration.sample_day_pairs(spark, data_dir)
    assert (
        sample_df.count()
        == sample_df.intersect(
            exploration.consecutive_day_pairs(spark, data_dir)
        ).count()
        == 20_000
    )
