"""DuckDB reference queries for :mod:`hazecast.plans.backtests`.

The query builders take a SQL query that returns the ``keys`` columns, ``actual`` and ``predicted``.
"""

from __future__ import annotations

from hazecast.plans.stations_sql import format_each

_CLASS_METRICS = ("precision_score", "recall_score", "f1_score")
_CATEGORIES = ("Good", "Satisfactory", "Moderate", "Poor", "Very Poor", "Severe")


def regression_metrics_sql(predictions_sql: str, keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS n_rows, avg(abs(predicted - actual)) AS mae, sqrt(avg((predicted - actual) ^ 2)) AS rmse,
       if(min(actual) < max(actual), 1 - rmse ^ 2 / var_pop(actual), NULL) AS r2, rmse - mae AS rmse_minus_mae
FROM ({predictions_sql}) GROUP BY {keys}"""


def _per_class_metrics_sql(predictions_sql: str, keys: str) -> str:
    return f"""
SELECT {keys}, label, count(*) FILTER (actual = label) AS support, count(*) FILTER (predicted = label) AS calls,
       count(*) FILTER (actual = label AND predicted = label) AS hits,
       count(*) FILTER (actual = label AND predicted IN ('Good', 'Satisfactory', 'Moderate')) AS safe,
       coalesce(hits / nullif(calls, 0), 0) AS precision_score, coalesce(hits / nullif(support, 0), 0) AS recall_score,
       coalesce(2 * hits / nullif(support + calls, 0), 0) AS f1_score
FROM (SELECT *, unnest({list(_CATEGORIES)}) AS label FROM ({predictions_sql})) GROUP BY {keys}, label"""


def classification_metrics_sql(predictions_sql: str, keys: str) -> str:
    return f"""
SELECT {keys}, sum(support)::BIGINT AS n_rows, sum(hits) / n_rows AS accuracy,
       sum(f1_score * support) / n_rows AS weighted_f1, avg(f1_score) FILTER (support + calls > 0) AS macro_f1,
       max(recall_score) FILTER (label = 'Severe') AS severe_recall,
       max(support) FILTER (label = 'Severe') AS severe_days, max(hits) FILTER (label = 'Severe') AS caught,
       severe_days - caught AS missed, max(safe) FILTER (label = 'Severe') AS called_safe
FROM ({_per_class_metrics_sql(predictions_sql, keys)}) GROUP BY {keys}"""


def class_report(predictions_sql: str, keys: str) -> str:
    return f"""
WITH classes AS ({_per_class_metrics_sql(predictions_sql, keys)})
SELECT {keys}, label, {format_each("{0}", _CLASS_METRICS)}, support FROM classes
UNION ALL SELECT {keys}, 'macro avg', {format_each("avg({0})", _CLASS_METRICS)}, sum(support)::BIGINT
FROM classes GROUP BY {keys}
UNION ALL SELECT {keys}, 'weighted avg', {format_each("weighted_avg({0}, support)", _CLASS_METRICS)}, sum(support)::BIGINT
FROM classes GROUP BY {keys}"""


def confusion_matrix(predictions_sql: str, keys: str) -> str:
    count_columns = ", ".join(
        f"count(*) FILTER (observed.actual = category AND predicted = '{name}') AS as_{name.lower().replace(' ', '_')}"
        for name in _CATEGORIES
    )
    return f"""
SELECT {keys}, category AS actual, severity, {count_columns}
FROM (SELECT *, unnest({list(_CATEGORIES)}) AS category FROM ({predictions_sql})) observed
JOIN aqi_categories USING (category) GROUP BY {keys}, category, severity"""


_REGRESSION_PREDICTIONS = """
SELECT run_id, fold, actual_aqi AS actual, predicted_aqi AS predicted FROM prediction_log JOIN model_runs USING (run_id)
WHERE task = 'value' AND isfinite(actual_aqi) AND isfinite(predicted_aqi)"""
_CLASS_PREDICTIONS = f"""
SELECT run_id, fold, actual_bucket AS actual, predicted_bucket AS predicted
FROM prediction_log JOIN model_runs USING (run_id)
WHERE task = 'category' AND actual_bucket IN {_CATEGORIES} AND predicted_bucket IN {_CATEGORIES}"""
_HOLDOUT_CLASS_PREDICTIONS = f"{_CLASS_PREDICTIONS} AND fold = 0"

REGRESSION_SCORES = regression_metrics_sql(_REGRESSION_PREDICTIONS, "run_id, fold")

CLASSIFICATION_SCORES = f"""
SELECT * EXCLUDE (severe_days, caught, missed, called_safe) FROM ({classification_metrics_sql(_CLASS_PREDICTIONS, "run_id, fold")})"""

REGRESSION_SCOREBOARD = f"""
WITH holdout AS (SELECT * FROM ({REGRESSION_SCORES}) JOIN model_runs USING (run_id) WHERE fold = 0),
compared AS (
    SELECT *, (SELECT arg_min(mae, run_id) FROM holdout WHERE model = 'persistence') - mae AS vs_bar,
           (SELECT 1 + count(*) FROM holdout rival WHERE own.mae - rival.mae > 1e-9)::INT AS ranking
    FROM holdout own
)
SELECT run_id, model, setting, n_rows, mae, rmse, r2, vs_bar, vs_bar > 1e-9 AS beats_bar, ranking FROM compared"""

CLASSIFICATION_SCOREBOARD = f"""
SELECT run_id, model, balanced, setting, weighted_f1, macro_f1, severe_recall, severe_days, caught, missed, called_safe
FROM ({classification_metrics_sql(_HOLDOUT_CLASS_PREDICTIONS, "run_id")}) JOIN model_runs USING (run_id)"""

CLASS_REPORT = class_report(_HOLDOUT_CLASS_PREDICTIONS, "run_id")

CONFUSION_MATRIX = confusion_matrix(_HOLDOUT_CLASS_PREDICTIONS, "run_id")

_METRICS = ("mae", "rmse", "r2", "weighted_f1", "macro_f1", "severe_recall")
_WITH_CV_SCORES = f"""
WITH validated AS (
    SELECT run_id, task, model, balanced, setting, {format_each("avg({0}) AS cv_{0}", _METRICS)}
    FROM (({REGRESSION_SCORES}) UNION ALL BY NAME ({CLASSIFICATION_SCORES})) JOIN model_runs USING (run_id)
    WHERE fold BETWEEN 1 AND 5 GROUP BY ALL
)"""


def _zero_within_tolerance(difference: str) -> str:
    return f"if(abs({difference}) <= 1e-9, 0, {difference})"


BALANCING_TRADEOFF = f"""{_WITH_CV_SCORES},
paired AS (
    SELECT model, plain.cv_weighted_f1 AS weighted_f1_plain, weighted.cv_weighted_f1 AS weighted_f1_balanced,
           plain.cv_severe_recall AS severe_recall_plain, weighted.cv_severe_recall AS severe_recall_balanced
    FROM validated plain JOIN validated weighted USING (task, model, setting)
    WHERE task = 'category' AND setting = 'default' AND weighted.balanced AND NOT plain.balanced
)
SELECT *, {_zero_within_tolerance("severe_recall_balanced - severe_recall_plain")} AS severe_recall_gain,
       {_zero_within_tolerance("weighted_f1_balanced - weighted_f1_plain")} AS weighted_f1_change,
       (SELECT 1 + count(*) FROM paired rival
        WHERE rival.severe_recall_balanced - own.severe_recall_balanced > 1e-9)::INT AS ranking
FROM paired own"""

TUNING_LIFT = f"""{_WITH_CV_SCORES},
judged AS (SELECT *, if(task = 'value', -cv_mae, cv_macro_f1) AS merit FROM validated),
families AS (
    SELECT task, model, balanced, max(merit) AS best, max(merit) FILTER (setting = 'default') AS untuned
    FROM judged GROUP BY ALL HAVING count(*) > 1 AND untuned IS NOT NULL
)
SELECT task, model, balanced, setting AS best_setting, {format_each("cv_{0}", _METRICS)}, {_zero_within_tolerance("merit - untuned")} AS lift
FROM judged JOIN families USING (task, model, balanced) WHERE best - merit <= 1e-9
QUALIFY run_id = min(run_id) OVER (PARTITION BY task, model, balanced)"""
