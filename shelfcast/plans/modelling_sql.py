"""DuckDB reference SQL for the linear model queries."""

from shelfcast.models.matrix import FEATURES
from shelfcast.plans.features_sql import MODEL_MATRIX

FEATURE_NAMES = str(list(FEATURES))
POSITIONS = range(1, len(FEATURES) + 1)


def feature_list_sql(template: str) -> str:
    """Build a SQL list by substituting each feature's 1-based index for ``{i}`` in the template."""
    return f"[{', '.join(template.format(i=i) for i in POSITIONS)}]"


MATRIX = f"""matrix AS MATERIALIZED (
    SELECT *, [{", ".join(FEATURES)}]::DOUBLE[] AS raw, max(date) OVER () - date AS age FROM ({MODEL_MATRIX})
)"""


def standardized(train_filter: str) -> str:
    """Build the ``scaler`` and ``scaled`` CTEs, fitting the scaler on the matrix rows matching ``train_filter``."""
    return f"""scaler AS (
        SELECT {feature_list_sql("avg(raw[{i}])")} AS means, {feature_list_sql("min(raw[{i}]) < max(raw[{i}])")} AS varies,
               {feature_list_sql("stddev_pop(raw[{i}])")} AS deviations, any_value(raw) AS constants
        FROM matrix WHERE {train_filter}
    ), scaled AS MATERIALIZED (
        SELECT matrix.*,
               {feature_list_sql("if(varies[{i}], (raw[{i}] - means[{i}]) / deviations[{i}], raw[{i}] - constants[{i}])")} AS x
        FROM matrix, scaler
    )"""


def descent(
    train_filter: str,
    learning_rate: float = 0.01,
    n_steps: int = 50,
    penalties: str = "[0.0]",
) -> str:
    """Build the standardization and gradient descent CTEs.

    ``path`` holds the weights ``w`` per step and penalty, and ``scored`` holds the final scores for all rows.
    """
    gram = ", ".join(feature_list_sql(f"avg(x[{row}] * x[{{i}}])") for row in POSITIONS)
    gradient = (
        "2 * (list_dot_product(gram[i], w) - with_label[i]) + penalty * (v + sign(v))"
    )
    return f"""{standardized(train_filter)}, sums AS MATERIALIZED (
        SELECT [{gram}] AS gram, {feature_list_sql("avg(x[{i}] * label)")} AS with_label FROM scaled WHERE {train_filter}
    ), path AS (
        SELECT 0 AS step, unnest({penalties})::DOUBLE AS penalty, {feature_list_sql("0")}::DOUBLE[] AS w
        UNION ALL
        SELECT step + 1, penalty, list_transform(w, lambda v, i: v - {learning_rate} * ({gradient}))
        FROM path, sums WHERE step < {n_steps}
    ), scored AS (
        SELECT scaled.*, w, list_dot_product(x, w) AS score, exp(score) - 1 AS prediction
        FROM scaled, path WHERE step = {n_steps}
    )"""


BASELINE_MODEL = f"WITH RECURSIVE {MATRIX}, {descent('age >= 15')}"

LINEAR_WEIGHTS = f"""
WITH RECURSIVE {MATRIX}, {descent("age >= 15", 0.001, 1000, "[0.0, 0.1]")}
SELECT if(penalty = 0, 'plain', 'penalized') AS setting, unnest({FEATURE_NAMES}) AS feature, unnest(w) AS weight
FROM path WHERE step = 1000
"""

LOSS_CURVE = f"""
{BASELINE_MODEL}
SELECT step + 1 AS iteration, avg((list_dot_product(x, w) - label) ** 2) AS loss
FROM scaled, path WHERE age >= 15 AND step < 50 GROUP BY ALL
"""

LINEAR_SHAPLEY_VALUES = f"""
{BASELINE_MODEL}, background AS (
    SELECT {feature_list_sql("avg(x[{i}])")} AS typical, avg(score) AS base_value
    FROM (FROM scored WHERE age < 15 ORDER BY store_nbr, family, date LIMIT 50)
)
SELECT store_nbr, family, date, unnest({FEATURE_NAMES}) AS feature,
       unnest({feature_list_sql("w[{i}] * (x[{i}] - typical[{i}])")}) AS contribution, base_value, score
FROM scored, background WHERE age < 15
"""

_FOLDS = " UNION ALL ".join(f"""(
        WITH RECURSIVE {descent(f"date < (SELECT min(date) FROM blocks WHERE fold = {fold})")}
        SELECT fold, date, sales, sales_lag_7d AS seasonal_naive, prediction AS gd_linear
        FROM scored JOIN blocks USING (date) WHERE fold = {fold}
    )""" for fold in (1, 2, 3))

TIME_SERIES_CV = f"""
WITH {MATRIX}, blocks AS (
    SELECT date, (3 - (row_number() OVER (ORDER BY date DESC) - 1) // (count(*) OVER () // 4))::INT AS fold
    FROM (SELECT DISTINCT date FROM matrix WHERE age >= 30)
), errors AS (
    SELECT model, fold, min(date) AS valid_start, max(date) AS valid_end, count(*) AS n_valid,
           sqrt(avg((sales - prediction) ** 2)) AS rmse
    FROM ({_FOLDS}) UNPIVOT (prediction FOR model IN (seasonal_naive, gd_linear)) GROUP BY ALL
)
SELECT model, fold, valid_start, valid_end, (SELECT count(*) FROM matrix WHERE date < valid_start) AS n_fit,
       n_valid, rmse, avg(rmse) OVER (PARTITION BY model) AS mean_rmse,
       stddev_samp(rmse) OVER (PARTITION BY model) AS std_rmse
FROM errors
"""
