"""DuckDB reference SQL for the data quality queries."""

from shelfcast.plans.shared_sql import LATEST, SALES, SERIES_ORDER, with_outliers

SERIES_COVERAGE = f"""
SELECT store_nbr, family, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       max(date) - min(date) + 1 - count(*) AS missing_days, count(*) - count(sales) AS null_sales
FROM {SALES} GROUP BY store_nbr, family
"""

PANEL_GAPS = f"""
SELECT store_nbr, family, date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - date - 1)::INT AS gap_days
FROM (SELECT *, lead(date) OVER ({SERIES_ORDER}) AS next_date FROM {SALES})
WHERE next_date > date + 1
"""

FIRST_SERIES_EXTRACT = f"""
SELECT store_nbr, family, date, sales, onpromotion,
       (dense_rank() OVER (ORDER BY store_nbr, family))::INT AS series_rank,
       (row_number() OVER ({SERIES_ORDER}))::INT AS position
FROM {SALES} QUALIFY series_rank <= 3
"""

SALES_OUTLIERS = f"SELECT store_nbr, family, date, sales, upper_fence, is_outlier FROM {with_outliers(SALES)}"

ZERO_SALES_TAXONOMY = f"""
SELECT store_nbr, family, date, sales, (date BETWEEN '2016-04-16' AND '2016-05-15')::INT AS in_disruption,
       CASE WHEN sales IS DISTINCT FROM 0 THEN NULL
            WHEN bool_and(sales = 0) OVER (PARTITION BY store_nbr, family) THEN 'structural'
            WHEN in_disruption = 1 THEN 'event_driven'
            ELSE 'intermittent' END AS zero_class
FROM {SALES}
"""

ZERO_SHARE_BY_FAMILY = f"""
SELECT family, count(sales) AS n_rows, count(*) FILTER (sales = 0) AS n_zero,
       100 * n_zero / nullif(n_rows, 0) AS zero_pct, count(DISTINCT store_nbr) AS n_series,
       count(DISTINCT store_nbr) FILTER (structural) AS n_structural
FROM (SELECT *, bool_and(sales = 0) OVER (PARTITION BY store_nbr, family) AS structural FROM {SALES})
GROUP BY family
"""

TEMPORAL_HOLDOUT_SPLIT = f"""
SELECT store_nbr, family, date, sales, if(age < 15, 'test', 'train') AS split_15,
       if(age < 30, 'test', 'train') AS split_30, if(age < 15, NULL, split_30) AS split_earlier
FROM (SELECT *, {LATEST} - date AS age FROM {SALES})
"""
