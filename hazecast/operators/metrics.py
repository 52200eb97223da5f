"""Evaluation metrics for any DataFrame with an actual and a predicted column, grouped by arbitrary keys.

Each metric is a single aggregation, so a task emits one row per group regardless of group size.
Invalid rows are excluded inside the aggregation: Spark would push a separate filter below the
model's prediction step and evaluate the model twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from hazecast.functions.aqi import severity_to_category, category_to_severity
from hazecast.functions.numbers import is_finite_sql, varies
from hazecast.standard import POOR, SEVERE, SEVERITIES, CategoryScale

REGRESSION_METRICS = ("mae", "rmse", "r2")
CLASSIFICATION_METRICS = ("weighted_f1", "macro_f1", "severe_recall")
SEVERE_COUNTS = ("severe_days", "caught", "missed", "called_safe")


def regression_metrics(
    rows: DataFrame, keys: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Compute ``n_rows``, ``mae``, ``rmse``, ``r2`` and ``rmse_minus_mae`` over rows where both values are finite.

    ``r2`` is null if the actual values are constant. A large ``rmse_minus_mae`` indicates a few large errors.
    """
    is_valid = expr(f"{is_finite_sql(actual)} AND {is_finite_sql(predicted)}")
    errors = rows.select(
        *keys,
        when(is_valid, col(actual)).alias("truth"),
        when(is_valid, col(predicted) - col(actual)).alias("error"),
    )
    mae = avg(F.abs("error"))
    mse = avg(col("error") * col("error"))
    # When all errors are equal, floating-point rounding could otherwise put RMSE slightly below MAE.
    rmse = greatest(sqrt(mse), mae)
    metrics_df = errors.groupBy(*keys).agg(
        count("error").alias("n_rows"),
        mae.alias("mae"),
        rmse.alias("rmse"),
        when(varies("truth"), 1 - try_divide(mse, var_pop("truth"))).alias("r2"),
        (rmse - mae).alias("rmse_minus_mae"),
    )
    return metrics_df.where("n_rows > 0") if keys else metrics_df


def _confusion_matrix(
    rows: DataFrame,
    keys: Sequence[str],
    actual: str,
    predicted: str,
    scale: CategoryScale,
) -> DataFrame:
    """Compute ``cells`` per group: the 6x6 counts of actual by predicted severity. Unknown labels are ignored."""
    cell_index = category_to_severity(actual, scale) * len(
        SEVERITIES
    ) + category_to_severity(predicted, scale)
    counts = (
        rows.withColumn("cell", cell_index)
        .groupBy(*keys, "cell")
        .agg(count("cell").alias("n"))
        .where("n > 0")
    )
    count_maps = counts.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("cell", "n"))).alias("found")
    )
    severities = f"sequence(0, {SEVERE})"
    matrix_sql = f"transform({severities}, a -> transform({severities}, p -> coalesce(found[a * {len(SEVERITIES)} + p], 0L)))"
    return count_maps.select(*keys, expr(matrix_sql).alias("cells"))


def _array_sum_sql(array: str, term: str, zero: str = "0L") -> str:
    """Build SQL that sums ``term`` over the elements ``c`` of an array."""
    return f"aggregate({array}, {zero}, (total, c) -> total + {term})"


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _per_class_metrics(
    rows: DataFrame,
    keys: Sequence[str],
    actual: str,
    predicted: str,
    scale: CategoryScale,
) -> DataFrame:
    """Compute ``cells``, ``n_rows`` and ``classes`` (the counts and metrics of each severity) per group."""
    class_counts_sql = (
        f"transform(cells, (line, k) -> named_struct('hits', line[k], "
        f"'support', {_array_sum_sql('line', 'c')}, 'calls', {_array_sum_sql('cells', 'c[k]')}))"
    )
    class_metrics_sql = (
        f"transform({class_counts_sql}, t -> named_struct("
        f"'precision_score', {_safe_divide_sql('t.hits', 't.calls')}, "
        f"'recall_score', {_safe_divide_sql('t.hits', 't.support')}, "
        f"'f1_score', {_safe_divide_sql('2 * t.hits', 't.support + t.calls')}, "
        "'support', t.support, 'hits', t.hits, 'occurs', t.support + t.calls > 0))"
    )
    metrics_df = _confusion_matrix(rows, keys, actual, predicted, scale).withColumn(
        "classes", expr(class_metrics_sql)
    )
    return metrics_df.withColumn("n_rows", expr(_array_sum_sql("classes", "c.support")))


def _weighted_mean_sql(metric: str) -> str:
    return _safe_divide_sql(
        _array_sum_sql("classes", f"c.{metric} * c.support", "0D"), "n_rows"
    )


def classification_metrics(
    rows: DataFrame,
    keys: Sequence[str],
    actual: str,
    predicted: str,
    scale: CategoryScale,
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy``, the :data:`CLASSIFICATION_METRICS` and the :data:`SEVERE_COUNTS`.

    Only rows where both labels are valid categories are included. ``macro_f1`` averages over the categories
    present in the actual or predicted labels. ``called_safe`` counts Severe days predicted as milder than
    Poor, which are the harmful false negatives. 0 / 0 is treated as 0.
    """
    severe_class = f"classes[{SEVERE}]"
    metric_exprs = {
        "accuracy": _safe_divide_sql(_array_sum_sql("classes", "c.hits"), "n_rows"),
        "weighted_f1": _weighted_mean_sql("f1_score"),
        "macro_f1": _safe_divide_sql(
            _array_sum_sql("classes", "c.f1_score", "0D"),
            _array_sum_sql("classes", "int(c.occurs)"),
        ),
        "severe_recall": f"{severe_class}.recall_score",
        "severe_days": f"{severe_class}.support",
        "caught": f"{severe_class}.hits",
        "missed": f"{severe_class}.support - {severe_class}.hits",
        "called_safe": _array_sum_sql(f"slice(cells[{SEVERE}], 1, {POOR})", "c"),
    }
    columns = [expr(sql).alias(name) for name, sql in metric_exprs.items()]
    return _per_class_metrics(rows, keys, actual, predicted, scale).select(
        *keys, "n_rows", *columns
    )


def class_report(
    rows: DataFrame,
    keys: Sequence[str],
    actual: str,
    predicted: str,
    scale: CategoryScale,
) -> DataFrame:
    """Return precision, recall, F1 and support for all six categories, then 'macro avg' and 'weighted avg' rows."""

    def append_averages_sql(metric: str) -> str:
        macro_avg = (
            f"{_array_sum_sql('classes', f'c.{metric}', '0D')} / {len(SEVERITIES)}"
        )
        return f"concat(classes.{metric}, array({macro_avg}, {_weighted_mean_sql(metric)}))"

    columns = {
        "label": lit([*scale.names, "macro avg", "weighted avg"]),
        **{
            metric: expr(append_averages_sql(metric))
            for metric in ("precision_score", "recall_score", "f1_score")
        },
        "support": expr("concat(classes.support, array(n_rows, n_rows))"),
    }
    report = _per_class_metrics(rows, keys, actual, predicted, scale).withColumns(
        columns
    )
    return report.select(*keys, inline(arrays_zip(*columns)))


def confusion_matrix(
    rows: DataFrame,
    keys: Sequence[str],
    actual: str,
    predicted: str,
    scale: CategoryScale,
) -> DataFrame:
    """Return six rows per group, one per ``actual`` category, with an ``as_<category>`` count per predicted category."""
    matrix_rows = _confusion_matrix(rows, keys, actual, predicted, scale).select(
        *keys, posexplode("cells").alias("severity", "line")
    )
    counts = [
        col("line")[severity].alias(f"as_{name.lower().replace(' ', '_')}")
        for severity, name in enumerate(scale.names)
    ]
    return matrix_rows.select(
        *keys,
        severity_to_category("severity", scale).alias("actual"),
        "severity",
        *counts,
    )


def persistence_metrics(
    features: DataFrame, keys: Sequence[str], scale: CategoryScale
) -> DataFrame:
    """Compute regression and classification metrics for the persistence baseline (tomorrow equals today)."""
    regression_df = regression_metrics(features, keys, "target_aqi", "aqi")
    classification_df = classification_metrics(
        features, keys, "target_bucket", "aqi_bucket", scale
    ).drop("n_rows")
    return regression_df.join(classification_df, list(keys)).select(
        *keys,
        "n_rows",
        "mae",
        "rmse",
        "rmse_minus_mae",
        "r2",
        "accuracy",
        *CLASSIFICATION_METRICS,
    )


def mean_over_folds(
    fold_metrics: DataFrame, keys: Sequence[str], metric_names: Sequence[str]
) -> DataFrame:
    """Compute ``n_validated`` and ``cv_<metric>``, each metric's unweighted mean across folds, ignoring nulls."""
    means = [avg(metric).alias(f"cv_{metric}") for metric in metric_names]
    return fold_metrics.groupBy(*keys).agg(F.sum("n_rows").alias("n_validated"), *means)
