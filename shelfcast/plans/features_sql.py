"""DuckDB reference SQL for the feature queries."""

from shelfcast.models.matrix import MEASURES
from shelfcast.plans.promotions_sql import correlations_sql
from shelfcast.plans.shared_sql import (
    FEATURES_WITH_HISTORY,
    LATEST,
    SALES,
    rolling_columns_sql,
    consecutive_runs_sql,
    with_codes,
)

MODEL_MATRIX = f"""
SELECT store_nbr, family, date, coalesce(sales, 0) AS sales, ln(1 + greatest(sales, 0)) AS label,
       family_code, city_code, state_code, {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in MEASURES)}
FROM {with_codes(FEATURES_WITH_HISTORY)}
"""

OIL_FEATURES_ALL_DAYS = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT date FROM daily_sales UNION SELECT date FROM oil_prices)
), priced AS (
    SELECT date, coalesce(
        (SELECT arg_max(dcoilwtico, o.date) FROM oil_prices o WHERE o.date <= c.date),
        (SELECT arg_min(dcoilwtico, date) FROM oil_prices)
    ) AS price
    FROM calendar c
), days AS (
    SELECT date, price AS dcoilwtico,
           date NOT IN (SELECT date FROM oil_prices WHERE dcoilwtico IS NOT NULL) AS is_filled,
           (SELECT price FROM priced q WHERE q.date = p.date - 7) AS dcoilwtico_lag_7d,
           (SELECT if(count(*) = 28, avg(price), NULL) FROM priced q WHERE p.date - q.date BETWEEN 1 AND 28)
               AS dcoilwtico_rolling_28d
    FROM priced p
)
SELECT store_nbr, family, days.* FROM {SALES} JOIN days USING (date)
"""

CALENDAR_LAG_FEATURES = f"""
WITH s AS {SALES}
SELECT store_nbr, family, date, {
    ", ".join(
        f"(SELECT p.sales FROM s p WHERE p.store_nbr = s.store_nbr AND p.family = s.family AND p.date = s.date - {lag})"
        f" AS sales_lag_{lag}d"
        for lag in (1, 7, 14, 28, 365)
    )
}, {rolling_columns_sql("PARTITION BY store_nbr, family ORDER BY date - DATE '1970-01-01'", "RANGE")}
FROM s
"""

LOCALE_HOLIDAY_FLAGS = f"""
WITH applying AS (
    SELECT store_nbr, date, locale, transferred
    FROM (SELECT DISTINCT store_nbr, date FROM daily_sales)
    LEFT JOIN stores USING (store_nbr) JOIN holidays_events USING (date)
    WHERE locale = 'National' OR (locale = 'Regional' AND locale_name = state)
       OR (locale = 'Local' AND locale_name = city)
)
SELECT store_nbr, family, date,
       max(if(locale = 'National' AND NOT transferred, 1, 0)) AS is_national_holiday,
       max(if(locale = 'Regional' AND NOT transferred, 1, 0)) AS is_regional_holiday,
       max(if(locale = 'Local' AND NOT transferred, 1, 0)) AS is_local_holiday,
       max(if(transferred, 1, 0)) AS is_transferred
FROM daily_sales LEFT JOIN applying USING (store_nbr, date) GROUP BY ALL
"""

LOCATION_TARGET_ENCODING = f"""
SELECT store_nbr, family, date, if(training, 'train', 'test') AS split, {
    ", ".join(
        f"if({name} IS NULL, NULL, avg(if(training, sales, NULL)) OVER (PARTITION BY {name} ORDER BY id"
        f" ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)) AS {name}_mean_sales"
        for name in ("city", "state")
    )
}
FROM (SELECT *, date <= {LATEST} - 15 AS training FROM {SALES}) LEFT JOIN stores USING (store_nbr)
"""

PROMO_LIFECYCLE_FEATURES = f"""
WITH promoted AS (SELECT DISTINCT store_nbr, family, date FROM daily_sales WHERE onpromotion > 0)
SELECT s.store_nbr, s.family, s.date,
       if(r.start_date IS NULL, 0, least(s.date - r.start_date + 1, 14))::INT AS promo_run_days,
       (s.date - p.date)::INT AS days_since_last_promotion, (n.date - s.date)::INT AS days_to_next_promotion
FROM {SALES} s
LEFT JOIN {consecutive_runs_sql("onpromotion > 0")} r
    ON r.store_nbr = s.store_nbr AND r.family = s.family AND s.date BETWEEN r.start_date AND r.end_date
ASOF LEFT JOIN promoted p ON p.store_nbr = s.store_nbr AND p.family = s.family AND s.date > p.date
ASOF LEFT JOIN promoted n ON n.store_nbr = s.store_nbr AND n.family = s.family AND s.date < n.date
"""

RIVAL_FAMILY_FEATURES = f"""
WITH s AS {SALES}, pairs AS {correlations_sql(f"date <= {LATEST} - 15")}, rivals AS (
    SELECT store_nbr, family, rival
    FROM (SELECT store_nbr, family_i AS family, family_j AS rival, round(r, 9) AS r FROM pairs
          UNION ALL SELECT store_nbr, family_j, family_i, round(r, 9) FROM pairs)
    WHERE r < 0
    QUALIFY row_number() OVER (PARTITION BY store_nbr, family ORDER BY r, rival) <= 3
)
SELECT s.store_nbr, s.family, s.date, count(rival)::INT AS n_rivals, avg(earlier.sales) AS rival_sales_lag_7d,
       max(if(today.onpromotion > 0, 1, 0)) AS rival_on_promotion
FROM s
LEFT JOIN rivals USING (store_nbr, family)
LEFT JOIN s earlier ON earlier.store_nbr = s.store_nbr AND earlier.family = rival AND earlier.date = s.date - 7
LEFT JOIN s today ON today.store_nbr = s.store_nbr AND today.family = rival AND today.date = s.date
GROUP BY ALL
"""
