"""DuckDB reference queries for the streaming jobs' output once all rows have arrived."""

from shelfcast.jobs.corrections_sql import WINNING_REPORTS
from shelfcast.plans.forecasts_sql import SCORED
from shelfcast.plans.promotions_sql import PROMO_LIFT
from shelfcast.plans.shared_sql import PANEL, RMSLE, SALES, consecutive_runs_sql

LATEST_REPORTS = WINNING_REPORTS

DAILY_TOTALS = f"""
SELECT date, family, count(*) AS n_stores, coalesce(sum(sales), 0) AS total_sales,
       count(*) FILTER (onpromotion > 0) AS n_promoted,
       coalesce(sum(sales) FILTER (onpromotion > 0), 0) AS promoted_sales
FROM {SALES} GROUP BY ALL
"""

ENRICHED_SALES = f"SELECT * EXCLUDE (transactions) FROM {PANEL}"

LIFT_EVENTS = f"SELECT * EXCLUDE (onpromotion) FROM ({PROMO_LIFT})"

WEEKLY_FORECAST_ERRORS = f"""
SELECT family, date_trunc('week', date)::DATE AS week_start, count(*) AS n, {RMSLE} AS rmsle, rmsle >= 0.45 AS alert
FROM {SCORED} GROUP BY family, week_start
"""

STOCKOUT_ALERTS = f"""
SELECT * EXCLUDE (mean_sales), baseline * n_days AS lost_units
FROM {consecutive_runs_sql("sales = 0")} WHERE n_days >= 7 AND baseline >= 1
"""
