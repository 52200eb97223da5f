"""DuckDB SQL for the :mod:`hazecast.plans.holdout` results that do not require a solver."""

from __future__ import annotations

from hazecast.plans.backtests_sql import (
    classification_metrics_sql,
    class_report,
    confusion_matrix,
    regression_metrics_sql,
)
from hazecast.plans.features_sql import INPUT_LIST, WITH_FEATURES, WITH_INPUTS

_REGRESSION_PREDICTIONS = (
    "SELECT split, target_aqi AS actual, aqi AS predicted FROM split_rows"
)
_CLASS_PREDICTIONS = (
    "SELECT split, target_bucket AS actual, aqi_bucket AS predicted FROM split_rows"
)

_WITH_FEATURE_VECTORS = f"""{WITH_INPUTS},
points AS (
    SELECT city_id, date, split, inputs, target_aqi, target_bucket
    FROM (SELECT city_id, date, split, {INPUT_LIST} AS inputs FROM prepared) JOIN features USING (city_id, date)
)"""

PERSISTENCE_BASELINE = f"""{WITH_FEATURES}
SELECT split, n_rows, mae, rmse, rmse_minus_mae, r2, accuracy, weighted_f1, macro_f1, severe_recall
FROM ({regression_metrics_sql(_REGRESSION_PREDICTIONS, "split")}) JOIN ({classification_metrics_sql(_CLASS_PREDICTIONS, "split")}) USING (split, n_rows)"""

PERSISTENCE_CONFUSION = f"""{WITH_FEATURES}
SELECT * EXCLUDE (split) FROM ({confusion_matrix(_CLASS_PREDICTIONS, "split")}) WHERE split = 'test'"""

PERSISTENCE_CLASS_REPORT = f"""{WITH_FEATURES}
SELECT * EXCLUDE (split) FROM ({class_report(_CLASS_PREDICTIONS, "split")}) WHERE split = 'test'"""

REGRESS_KNN = f"""{_WITH_FEATURE_VECTORS}
SELECT city_id, date, target_aqi, (
    SELECT list_avg(arg_min(past.target_aqi, (list_distance(past.inputs, asked.inputs), past.date, past.city_id), 5))
    FROM points past WHERE past.split = 'train'
) AS predicted_aqi
FROM points asked WHERE split = 'test'"""

CLASSIFY_GAUSSIAN_NB = f"""{_WITH_FEATURE_VECTORS},
cells AS (SELECT * EXCLUDE (inputs), unnest(inputs) AS x, generate_subscripts(inputs, 1) AS input FROM points),
smoothing AS (SELECT 1e-9 * max(v) FROM (SELECT var_pop(x) AS v FROM cells WHERE split = 'train' GROUP BY input)),
densities AS (
    SELECT target_bucket AS category, input, count(*) AS n, avg(x) AS mean, var_pop(x) + (FROM smoothing) AS variance
    FROM cells WHERE split = 'train' GROUP BY 1, 2
),
scores AS (
    SELECT city_id, date, target_bucket, category,
           ln(max(n)) - sum(ln(variance) + (x - mean) ^ 2 / variance) / 2 AS score
    FROM cells JOIN densities USING (input) WHERE split = 'test' GROUP BY ALL
)
SELECT city_id, date, target_bucket, category AS predicted_bucket FROM scores JOIN aqi_categories USING (category)
QUALIFY row_number() OVER (PARTITION BY city_id, date ORDER BY score DESC, severity) = 1"""
