"""DuckDB reference queries for the correction jobs."""

from shelfcast.plans.shared_sql import (
    SALES,
    SALES_LAGS,
    SERIES_ORDER,
    rolling_columns_sql,
)

WINNING_REPORTS = """
SELECT store_nbr, family, date, report_id, sales, onpromotion, count(*) OVER about_one_row AS n_reports
FROM (SELECT DISTINCT * FROM sales_reports)
WHERE store_nbr IS NOT NULL AND family IS NOT NULL AND date IS NOT NULL
WINDOW about_one_row AS (PARTITION BY store_nbr, family, date)
QUALIFY row_number() OVER (about_one_row ORDER BY received_at DESC, report_id DESC) = 1
"""

MERGED_SALES = f"""
SELECT store_nbr, family, date, if(report_id IS NULL, s.sales, w.sales) AS sales,
       if(report_id IS NULL, s.onpromotion, w.onpromotion) AS onpromotion, report_id,
       CASE WHEN report_id IS NULL THEN 'kept' WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM {SALES} s FULL JOIN ({WINNING_REPORTS}) w USING (store_nbr, family, date)
"""

CHANGED_FEATURES = f"""
SELECT store_nbr, family, date, sales, {SALES_LAGS}, {rolling_columns_sql()}
FROM ({MERGED_SALES})
QUALIFY bool_or(action <> 'kept') OVER ({SERIES_ORDER} ROWS BETWEEN 28 PRECEDING AND CURRENT ROW)
"""
