"""DuckDB reference query for the naive forecasting job."""

from shelfcast.plans.shared_sql import LATEST, SALES

LAST_WEEK_REPEATED = f"""
SELECT f.id, f.store_nbr, f.family, f.date, (f.date - {LATEST})::INT AS horizon,
       coalesce(sales, 0) AS prediction, sales IS NOT NULL AS has_history
FROM (SELECT DISTINCT * FROM future_days) f
LEFT JOIN (FROM {SALES} WHERE date > {LATEST} - 7) s
    ON s.store_nbr = f.store_nbr AND s.family = f.family AND isodow(s.date) = isodow(f.date)
"""
