"""DuckDB reference SQL for the seasonal naive forecast queries."""

from shelfcast.jobs.forecasting_sql import LAST_WEEK_REPEATED
from shelfcast.plans.shared_sql import (
    BASELINES,
    LATEST,
    METRICS,
    SALES,
    SERIES_ORDER,
    WEEKLY_NAIVE,
)

SCORED = f"(FROM {WEEKLY_NAIVE} WHERE sales IS NOT NULL AND prediction IS NOT NULL)"

SEASONAL_NAIVE_FORECAST = f"""
SELECT store_nbr, family, date, sales, prediction, prediction_yearly,
       coalesce(lag(sales, 7) OVER ({SERIES_ORDER}), 0) AS prediction_by_rows
FROM {WEEKLY_NAIVE}
LEFT JOIN (SELECT store_nbr, family, date + 365 AS date, sales AS prediction_yearly FROM {SALES})
    USING (store_nbr, family, date)
"""

FORECAST_METRICS_BY_GROUP = f"""
SELECT dimension, group_value, count(*) AS n, {METRICS}, avg(abs(sales - prediction)) AS mae
FROM (
    SELECT sales, prediction, 'all' AS "all", family, coalesce(type, 'unknown') AS store_type
    FROM {SCORED} LEFT JOIN stores USING (store_nbr)
) UNPIVOT (group_value FOR dimension IN ("all", family, store_type))
GROUP BY dimension, group_value
"""

RESIDUAL_BIAS_BY_SERIES = f"""
SELECT store_nbr, family, count(*) AS n, avg(sales) AS mean_actual, avg(sales - prediction) AS mean_residual,
       if(abs(mean_actual) > 1e-9, 100 * mean_residual / mean_actual, NULL) AS bias_pct,
       coalesce(abs(bias_pct) - 5 > 1e-9, false) AS is_biased
FROM {SCORED} WHERE date > {LATEST} - 30 GROUP BY store_nbr, family
"""

RESIDUALS_BY_FORECAST_LEVEL = f"""
SELECT floor(log2(greatest(2 * prediction, 1)))::INT AS level, count(*) AS n, avg(prediction) AS mean_prediction,
       avg(sales - prediction) AS mean_residual, stddev_samp(sales - prediction) AS std_residual,
       avg((sales > prediction)::INT) AS under_forecast_share
FROM {SCORED} GROUP BY level
"""

MODEL_LEADERBOARD = f"""
WITH holdout AS (
    SELECT b.sales, coalesce(prediction, 0) AS naive_7d, coalesce(prediction_yearly, 0) AS naive_365d,
           coalesce(baseline, 0) AS mean_28
    FROM ({SEASONAL_NAIVE_FORECAST}) JOIN {BASELINES} b USING (store_nbr, family, date)
    WHERE date > {LATEST} - 30 AND b.sales IS NOT NULL
), scores AS (
    SELECT model, count(*) AS n, {METRICS}, 100 * avg(sales - prediction) / nullif(avg(sales), 0) AS bias_pct
    FROM holdout UNPIVOT (prediction FOR model IN (naive_7d, naive_365d, mean_28)) GROUP BY model
)
SELECT *, coalesce(abs(bias_pct) > 5, false) AS is_biased,
       (row_number() OVER (ORDER BY rmse, mape, r2 DESC, model))::INT AS rank
FROM scores
"""

TOP_SERIES_FIT = f"""
WITH ranked AS (
    SELECT store_nbr, family, coalesce(sum(sales), 0) AS total_sales,
           (row_number() OVER (ORDER BY total_sales DESC, store_nbr, family))::INT AS series_rank
    FROM {SALES} GROUP BY store_nbr, family HAVING max(date) > {LATEST} - 30
)
SELECT store_nbr, family, date, series_rank, total_sales, sales, prediction, sales - prediction AS residual
FROM {WEEKLY_NAIVE} JOIN ranked USING (store_nbr, family) WHERE series_rank <= 5 AND date > {LATEST} - 30
"""

FORECAST_ERROR_COST = f"""
SELECT u.*, over_units * (unit_cost - salvage_value) AS over_cost, under_units * (unit_price - unit_cost) AS under_cost,
       over_cost + under_cost AS total_cost
FROM (
    SELECT family, count(*) AS n, sum(greatest(prediction - sales, 0)) AS over_units,
           sum(greatest(sales - prediction, 0)) AS under_units
    FROM {SCORED} GROUP BY family
) u LEFT JOIN family_margins USING (family)
"""

STOCK_QUANTITIES = f"""
WITH levels AS (
    SELECT family, least(greatest((unit_price - unit_cost) / (unit_price - salvage_value), 0), 1) AS service_level
    FROM family_margins WHERE unit_price > salvage_value AND unit_cost IS NOT NULL
), errors AS (
    SELECT store_nbr, family, list(sales - prediction ORDER BY sales - prediction) AS sorted FROM {SCORED} GROUP BY ALL
)
SELECT store_nbr, family, date, prediction, service_level,
       if(service_level IS NULL, NULL, sorted[greatest(ceil((service_level - 1e-9) * len(sorted)), 1)::INT])
           AS safety_units,
       if(prediction + safety_units < 0, 0, prediction + safety_units) AS quantity
FROM ({LAST_WEEK_REPEATED}) LEFT JOIN levels USING (family) LEFT JOIN errors USING (store_nbr, family)
"""
