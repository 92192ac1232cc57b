"""DuckDB reference SQL for the exploration queries."""

from itertools import combinations

from shelfcast.models.matrix import MEASURES
from shelfcast.plans.features_sql import LOCALE_HOLIDAY_FLAGS
from shelfcast.plans.shared_sql import (
    BASELINES,
    FEATURES,
    IS_NATIONAL_HOLIDAY,
    PANEL,
    PANEL_NUMBERS,
    SALES,
    SERIES_ORDER,
)

_BOX_PLOT_STATS = """
    min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q75, max(value) AS max
"""

PANEL_DESCRIPTION = f"""
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value - lowest) AS std, {_BOX_PLOT_STATS}
FROM (SELECT *, min(value) OVER (PARTITION BY column_name) AS lowest FROM {PANEL_NUMBERS}) GROUP BY column_name
"""

_PAIR_STATISTICS = ", ".join(
    f"{{col_a: '{a}', col_b: '{b}', n: regr_count({a}, {b})::BIGINT, r: nullif(corr({a}, {b}), 'nan')}}"
    for a, b in combinations(sorted(["id", "store_nbr", "sales", *MEASURES]), 2)
)

FEATURE_CORRELATION_MATRIX = (
    f"SELECT unnest([{_PAIR_STATISTICS}], recursive := true) FROM {FEATURES}"
)

SALES_HISTOGRAM = f"""
WITH numbers AS (
    FROM (SELECT sales, onpromotion::DOUBLE AS onpromotion FROM {SALES})
    UNPIVOT (x FOR column_name IN (sales, onpromotion))
), bounds AS (
    SELECT column_name, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM numbers GROUP BY column_name
), placed AS (
    SELECT column_name, least(floor(50 * (x - lo) / (hi - lo)), 49)::INT AS bin, x
    FROM numbers JOIN bounds USING (column_name)
)
SELECT column_name, bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
       count(x) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM bounds) LEFT JOIN placed USING (column_name, bin)
GROUP BY ALL
"""

SALES_GROUP_SUMMARIES = f"""
WITH labelled AS (
    SELECT sales AS value, store_nbr::VARCHAR AS store, family, coalesce(type, 'unknown') AS store_type,
           {IS_NATIONAL_HOLIDAY}::VARCHAR AS national_holiday
    FROM {SALES} LEFT JOIN stores USING (store_nbr) WHERE sales IS NOT NULL
)
SELECT dimension, group_value, count(*) AS n, avg(value) AS mean, {_BOX_PLOT_STATS}
FROM labelled UNPIVOT (group_value FOR dimension IN (store, family, store_type, national_holiday))
GROUP BY ALL
"""

HOLIDAY_TYPE_SALES = f"""
WITH leading_types AS (
    SELECT date, first(type ORDER BY CASE locale WHEN 'National' THEN 1 WHEN 'Regional' THEN 2
                                                 WHEN 'Local' THEN 3 ELSE 4 END, type NULLS LAST) AS type
    FROM holidays_events WHERE NOT transferred GROUP BY date
)
SELECT coalesce(type, 'non_holiday') AS holiday_type, count(DISTINCT date) AS n_dates, count(*) AS n_rows,
       avg(sales) AS mean_sales
FROM {SALES} LEFT JOIN leading_types USING (date) GROUP BY ALL
"""

_HOLIDAY_GROUPS = f"""(
    SELECT store_nbr, family, date,
           CASE 1 WHEN is_national_holiday THEN 'national' WHEN is_regional_holiday THEN 'regional'
                  WHEN is_local_holiday THEN 'local' ELSE 'none' END AS holiday_group
    FROM ({LOCALE_HOLIDAY_FLAGS})
)"""

HOLIDAY_LIFT_BY_FAMILY = f"""
SELECT family, holiday_group, count(*) AS n, avg(sales) AS mean_sales, avg(baseline) AS mean_baseline,
       if(abs(mean_baseline) > 1e-9, mean_sales / mean_baseline - 1, NULL) AS lift
FROM {BASELINES} JOIN {_HOLIDAY_GROUPS} USING (store_nbr, family, date)
WHERE sales IS NOT NULL AND baseline IS NOT NULL GROUP BY family, holiday_group
"""

DISRUPTION_IMPACT = f"""
SELECT DATE '2016-04-16' AS start_date, family, avg(sales) FILTER (day < 0) AS mean_before,
       avg(sales) FILTER (day BETWEEN 0 AND 29) AS mean_during, avg(sales) FILTER (day > 29) AS mean_after,
       if(abs(mean_before) > 1e-9, mean_during / mean_before - 1, NULL) AS change_during,
       if(abs(mean_before) > 1e-9, mean_after / mean_before - 1, NULL) AS change_after
FROM (SELECT *, date - DATE '2016-04-16' AS day FROM {SALES}) WHERE day BETWEEN -30 AND 59 GROUP BY family
"""

SALES_FACTOR_CORRELATIONS = f"""
SELECT family, factor, count(*) AS n, nullif(corr(sales, level), 'nan') AS r,
       nullif(regr_slope(sales, level), 'nan') AS slope
FROM {PANEL} UNPIVOT (level FOR factor IN (onpromotion, transactions, dcoilwtico))
WHERE sales IS NOT NULL GROUP BY family, factor
"""

TRAFFIC_VS_SALES = f"""
SELECT store_nbr, count(*) AS n_days, nullif(corr(sales, transactions), 'nan') AS r,
       sum(sales) / nullif(sum(transactions), 0) AS units_per_transaction
FROM (SELECT store_nbr, date, sum(sales) AS sales FROM {SALES} GROUP BY ALL)
JOIN (SELECT DISTINCT * FROM store_traffic) USING (store_nbr, date)
WHERE sales IS NOT NULL AND transactions IS NOT NULL GROUP BY store_nbr
"""

DAILY_SALES_VS_OIL = f"""
SELECT date, coalesce(sum(sales), 0) AS total_sales, dcoilwtico
FROM {SALES} LEFT JOIN oil_prices USING (date) GROUP BY ALL
"""


def _decomposition_sql(period: int) -> str:
    return f"""
    WITH trended AS (
        SELECT store_nbr, family, date, coalesce(sales, 0) AS observed,
               if(count(*) OVER span = {period}, avg(observed) OVER span, NULL) AS trend,
               row_number() OVER ({SERIES_ORDER}) % {period} AS phase
        FROM {SALES}
        WINDOW span AS ({SERIES_ORDER} ROWS BETWEEN {period // 2} PRECEDING AND {period // 2} FOLLOWING)
        QUALIFY count(*) OVER (PARTITION BY store_nbr, family) >= {2 * period}
    ), phases AS (
        SELECT store_nbr, family, phase,
               avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY store_nbr, family) AS seasonal
        FROM trended GROUP BY store_nbr, family, phase
    )
    SELECT store_nbr, family, date, observed, trend, seasonal, observed - trend - seasonal AS residual
    FROM trended JOIN phases USING (store_nbr, family, phase)
    """


WEEKLY_DECOMPOSITION = _decomposition_sql(7)
YEARLY_DECOMPOSITION = _decomposition_sql(365)
