"""Shared SQL fragments for the ``*_sql`` modules.

Those modules are DuckDB reference implementations of the Spark queries and run on views named after the input
tables. They favor clarity over performance, and the tests compare the Spark results against them.
"""

SALES = "(SELECT DISTINCT * FROM daily_sales)"
LATEST = "(SELECT max(date) FROM daily_sales)"
SERIES_ORDER = "PARTITION BY store_nbr, family ORDER BY date"

BASELINES = f"""(
    SELECT *, avg(sales) OVER ({SERIES_ORDER} ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline
    FROM {SALES}
)"""

WEEKLY_NAIVE = f"""(
    SELECT s.*, p.sales AS prediction
    FROM {SALES} s
    LEFT JOIN {SALES} p ON p.store_nbr = s.store_nbr AND p.family = s.family AND p.date = s.date - 7
)"""

IS_NATIONAL_HOLIDAY = "(date IN (SELECT date FROM holidays_events WHERE locale = 'National' AND NOT transferred))::INT"

PANEL = f"""(
    WITH filled_oil AS (
        SELECT date, coalesce(
            (SELECT arg_max(q.dcoilwtico, q.date) FROM oil_prices q WHERE q.date <= o.date),
            (SELECT arg_min(dcoilwtico, date) FROM oil_prices)
        ) AS dcoilwtico
        FROM oil_prices o
    ), counted AS (
        SELECT DISTINCT store_nbr AS store, date AS day, transactions
        FROM store_traffic SEMI JOIN daily_sales USING (store_nbr, date)
        WHERE transactions IS NOT NULL
    )
    SELECT id, date, store_nbr, family, sales, onpromotion, city, state, type, cluster, dcoilwtico, transactions,
           {IS_NATIONAL_HOLIDAY} AS is_national_holiday
    FROM {SALES}
    LEFT JOIN stores USING (store_nbr)
    LEFT JOIN filled_oil USING (date)
    ASOF LEFT JOIN counted ON store = store_nbr AND day <= date
)"""

PANEL_NUMBERS = f"""(
    FROM (SELECT COLUMNS(* EXCLUDE (date, family, city, state, type))::DOUBLE FROM {PANEL})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)"""


def rolling_aggregate_sql(
    function: str, column: str, n: int, order: str = SERIES_ORDER, unit: str = "ROWS"
) -> str:
    """Build SQL for a rolling aggregate over the previous ``n`` rows or days, null unless all ``n`` have a value."""
    frame = f"OVER ({order} {unit} BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return (
        f"CASE WHEN count({column}) {frame} = {n} THEN {function}({column}) {frame} END"
    )


def rolling_columns_sql(order: str = SERIES_ORDER, unit: str = "ROWS") -> str:
    """Build SQL for the rolling means and standard deviations of sales."""
    return ", ".join(
        f"{rolling_aggregate_sql(function, 'sales', n, order, unit)} AS rolling_{name}_{n}d"
        for n in (7, 14, 28)
        for name, function in (("mean", "avg"), ("std", "stddev_samp"))
    )


SALES_LAGS = ", ".join(
    f"lag(sales, {n}) OVER ({SERIES_ORDER}) AS sales_lag_{n}d" for n in (1, 7, 14, 28)
)

FEATURES = f"""(
    WITH panel AS {PANEL}, days AS (
        SELECT date,
               (SELECT coalesce(min(abs(h.date - d.date)), 0) FROM holidays_events h WHERE NOT transferred) AS near,
               lag(dcoilwtico, 7) OVER (ORDER BY date) AS dcoilwtico_lag_7d,
               {rolling_aggregate_sql("avg", "dcoilwtico", 28, "ORDER BY date")} AS dcoilwtico_rolling_28d
        FROM (SELECT DISTINCT date, dcoilwtico FROM panel) d
    ), totals AS (
        SELECT store_nbr, date, sum(sales) AS store_sales FROM panel GROUP BY ALL
    )
    SELECT id, date, store_nbr, family, sales, onpromotion, city, state,
           CASE type WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 WHEN 'D' THEN 3 WHEN 'E' THEN 4 END AS store_type,
           cluster, dcoilwtico, transactions, is_national_holiday,
           (isodow(date) - 1)::INT AS day_of_week, day(date)::INT AS day_of_month, week(date)::INT AS week_of_year,
           month(date)::INT AS month, quarter(date)::INT AS quarter, year(date)::INT AS year,
           (isodow(date) > 5)::INT AS is_weekend, near::INT AS days_to_nearest_holiday,
           {SALES_LAGS}, {rolling_columns_sql()},
           lag(onpromotion) OVER ({SERIES_ORDER}) AS onpromotion_lag_1d,
           {rolling_aggregate_sql("avg", "onpromotion", 7)} AS onpromotion_rolling_7d,
           dcoilwtico_lag_7d, dcoilwtico_rolling_28d,
           lag(transactions, 7) OVER ({SERIES_ORDER}) AS transactions_lag_7d,
           lag(store_sales - sales, 7) OVER ({SERIES_ORDER}) AS other_family_sales_lag_7d
    FROM panel JOIN days USING (date) JOIN totals USING (store_nbr, date)
)"""

FEATURES_WITH_HISTORY = f"(FROM {FEATURES} WHERE sales_lag_14d IS NOT NULL)"


def with_codes(relation: str) -> str:
    """Build SQL that adds ``family_code``, ``city_code`` and ``state_code``, label-encoded by first appearance."""
    columns = ("family", "city", "state")
    first_position_exprs = ", ".join(
        f"min(if({name} IS NULL, NULL, place)) OVER (PARTITION BY {name}) AS {name}_at"
        for name in columns
    )
    code_exprs = ", ".join(
        f"if({name} IS NULL, -1, dense_rank() OVER (ORDER BY {name}_at NULLS LAST) - 1)::INT AS {name}_code"
        for name in columns
    )
    numbered_sql = f"SELECT *, row_number() OVER (ORDER BY store_nbr, family, date) AS place FROM {relation}"
    return f"(SELECT *, {code_exprs} FROM (SELECT *, {first_position_exprs} FROM ({numbered_sql})))"


def with_outliers(relation: str) -> str:
    """Build SQL that adds the per-series IQR ``upper_fence`` and an ``is_outlier`` flag."""
    return f"""(
        SELECT *, q[2] + 3 * (q[2] - q[1]) AS upper_fence, coalesce(sales - upper_fence > 1e-9, false) AS is_outlier
        FROM (SELECT *, quantile_cont(sales, [0.25, 0.75]) OVER (PARTITION BY store_nbr, family) AS q FROM {relation})
    )"""


def consecutive_runs_sql(condition: str) -> str:
    """Build SQL for each series' runs of consecutive days matching ``condition``, with the pre-run baseline."""
    return f"""(
        SELECT store_nbr, family, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS n_days,
               first(baseline ORDER BY date) AS baseline, avg(sales) AS mean_sales
        FROM (SELECT *, date - (row_number() OVER ({SERIES_ORDER}))::INT AS run FROM {BASELINES} WHERE {condition})
        GROUP BY store_nbr, family, run
    )"""


RMSLE = "sqrt(avg((ln(1 + greatest(prediction, 0)) - ln(1 + greatest(sales, 0))) ** 2))"

METRICS = f"""
    {RMSLE} AS rmsle,
    sqrt(avg((sales - prediction) ** 2)) AS rmse,
    100 * avg(abs(sales - prediction) / sales) FILTER (sales > 0) AS mape,
    CASE WHEN count(*) < 2 THEN NULL
         WHEN min(sales) = max(sales) THEN bool_and(sales = prediction)::INT
         ELSE 1 - avg((sales - prediction) ** 2) / var_pop(sales) END AS r2
"""
