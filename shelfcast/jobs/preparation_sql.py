"""DuckDB reference queries for the preparation jobs."""

from shelfcast.plans.modelling_sql import (
    MATRIX,
    FEATURE_NAMES,
    feature_list_sql,
    standardized,
)
from shelfcast.plans.shared_sql import (
    FEATURES,
    FEATURES_WITH_HISTORY,
    PANEL,
    PANEL_NUMBERS,
    SALES,
    with_codes,
    with_outliers,
)

SALES_PANEL = f"SELECT * FROM {PANEL}"

FEATURE_TABLE = f"SELECT * FROM {FEATURES}"

CACHED_MODEL_FEATURES = f"""
SELECT store_nbr, family_code AS family, date, city_code AS city, state_code AS state, sales::FLOAT AS sales,
       sales_lag_14d::FLOAT AS sales_lag_14d, rolling_mean_28d::FLOAT AS rolling_mean_28d, is_outlier,
       false AS first_hit, true AS second_hit
FROM {with_codes(with_outliers(FEATURES_WITH_HISTORY))}
"""

NARROW_COLUMN_TYPES = f"""
SELECT column_name, min(value) AS min_value, max(value) AS max_value,
       CASE WHEN column_name IN ('sales', 'dcoilwtico') THEN 'float'
            WHEN min_value < -2147483648 OR max_value > 2147483647 THEN 'bigint'
            WHEN min_value < -32768 OR max_value > 32767 THEN 'int'
            ELSE 'smallint' END AS narrow_type,
       count(value) AS n_values
FROM {PANEL_NUMBERS} GROUP BY column_name
"""

CATEGORY_CODES = f"""
SELECT column_name, code, value, count(*) AS n_rows
FROM (
    SELECT unnest(['family', 'city', 'state']) AS column_name, unnest([family_code, city_code, state_code]) AS code,
           unnest([family, city, state]) AS value
    FROM {with_codes(f"(FROM {SALES} LEFT JOIN stores USING (store_nbr))")}
)
GROUP BY ALL
"""

FEATURE_SCALING = f"""
WITH {MATRIX}, {standardized("age >= 15")}, holdout AS (
    SELECT {feature_list_sql("min(x[{i}])")} AS lowest, {feature_list_sql("max(x[{i}])")} AS highest FROM scaled WHERE age < 15
)
SELECT unnest({FEATURE_NAMES}) AS feature, unnest(means) AS mean,
       unnest({feature_list_sql("if(varies[{i}], deviations[{i}], 1)")}) AS scale,
       unnest(lowest) AS holdout_min, unnest(highest) AS holdout_max
FROM scaler, holdout
"""
