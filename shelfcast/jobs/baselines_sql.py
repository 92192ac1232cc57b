"""DuckDB reference queries for the baseline jobs."""

from shelfcast.plans.modelling_sql import BASELINE_MODEL
from shelfcast.plans.shared_sql import METRICS, SERIES_ORDER

LINEAR_SCORES = f"{BASELINE_MODEL} SELECT store_nbr, family, date, sales, score, prediction FROM scored WHERE age < 15"

BASELINE_METRICS = f"""
{BASELINE_MODEL}, holdout AS (
    SELECT sales, coalesce(lag(sales, 7) OVER ({SERIES_ORDER}), 0) AS seasonal_naive, prediction AS gd_linear
    FROM scored QUALIFY age < 15
)
SELECT model, (SELECT count(*) FROM matrix WHERE age >= 15) AS n_train, count(*) AS n_holdout, {METRICS}
FROM holdout UNPIVOT (prediction FOR model IN (seasonal_naive, gd_linear)) GROUP BY model
"""
