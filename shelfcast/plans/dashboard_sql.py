"""DuckDB reference SQL for the dashboard views."""

from shelfcast.plans.forecasts_sql import SCORED
from shelfcast.plans.promotions_sql import PROMO_LIFT, RIVALRIES
from shelfcast.plans.shared_sql import LATEST, RMSLE, SALES, WEEKLY_NAIVE

KPI_OVERVIEW = f"""
SELECT coalesce(sum(sales), 0) AS total_sales, count(DISTINCT family) AS num_products,
       count(DISTINCT family) FILTER (onpromotion > 0 AND date = {LATEST}) AS active_promotions,
       (SELECT coalesce({RMSLE}, 0) FROM {SCORED} WHERE date > {LATEST} - 30) AS forecast_accuracy
FROM {SALES} WHERE date > {LATEST} - 30
"""

SALES_TREND = f"""
WITH days AS (
    SELECT date, coalesce(sum(sales), 0) AS sales, sum(prediction) AS forecast,
           row_number() OVER (ORDER BY date DESC) AS age
    FROM {WEEKLY_NAIVE} GROUP BY date
)
SELECT period, strftime(date, '%Y-%m-%d') AS date,
       (row_number() OVER (PARTITION BY period ORDER BY days.date))::INT AS position, sales, forecast
FROM days JOIN (VALUES ('weekly', 7), ('monthly', 30), ('yearly', 365)) periods (period, length) ON age <= length
"""

PROMO_IMPACT_DAILY = f"""
SELECT strftime(day, '%Y-%m-%d') AS date, total - gained AS normal_sales, gained AS promotional_sales
FROM (
    SELECT date AS day, coalesce(sum(s.sales), 0) AS total, coalesce(sum(e.sales - baseline), 0) AS gained
    FROM {SALES} s LEFT JOIN ({PROMO_LIFT}) e USING (store_nbr, family, date)
    GROUP BY date ORDER BY date DESC LIMIT 14
)
"""

_GROWTH = f"""(
    SELECT family, coalesce(sum(sales) FILTER (age < 30), 0) AS current_sales,
           sum(sales) FILTER (age BETWEEN 30 AND 59) AS previous,
           100 * (coalesce(sum(prediction) FILTER (age < 30), 0) - previous) / if(previous > 0, previous, NULL)
               AS growth
    FROM (SELECT *, {LATEST} - date AS age FROM {WEEKLY_NAIVE}) GROUP BY family HAVING min(age) < 30
)"""

TOP_PRODUCTS = f"""
SELECT family AS name, md5(family) AS product_id, current_sales AS sales, growth AS forecast_growth,
       (row_number() OVER (ORDER BY current_sales DESC, family))::INT AS rank
FROM {_GROWTH} QUALIFY rank <= 5
"""

STOCK_RECOMMENDATIONS = f"""
SELECT family, if(growth > 0, 'High', 'Low') AS priority,
       if(growth > 0, 'Increase Stock: ' || family, 'Reduce ' || family || ' Orders') AS title,
       family || ' is forecast ' || if(growth > 0, 'above', 'below') || ' the previous period, so order '
           || if(growth > 0, 'more.', 'less.') AS description,
       growth AS evidence
FROM {_GROWTH} WHERE abs(growth) > 1e-9
UNION ALL
SELECT family, 'Medium', 'Cannibalization Warning',
       family || ' loses sales to a rival when both are promoted, so stagger them.', min(r)
FROM {RIVALRIES} GROUP BY family
"""
