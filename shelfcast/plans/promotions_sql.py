"""DuckDB reference SQL for the promotion queries."""

from shelfcast.plans.shared_sql import BASELINES, SALES, consecutive_runs_sql

PROMO_LIFT = f"""
SELECT store_nbr, family, date, onpromotion, sales, baseline, (sales - baseline) / baseline AS lift
FROM {BASELINES} WHERE onpromotion > 0 AND sales IS NOT NULL AND abs(baseline) > 1e-9
"""

LIFT_BY_PROMO_DEPTH = f"""
SELECT family, onpromotion, count(*) AS n_events, count(DISTINCT store_nbr) AS n_stores, avg(lift) AS mean_lift,
       median(lift) AS median_lift, sum(sales - baseline) AS extra_units
FROM ({PROMO_LIFT}) GROUP BY ALL
"""

PROMO_EPISODES = f"""
SELECT *, if(abs(baseline) > 1e-9, (mean_sales - baseline) / baseline, NULL) AS lift,
       if(abs(baseline) > 1e-9, (after_mean_sales - baseline) / baseline, NULL) AS after_lift
FROM (
    SELECT r.*, avg(s.sales) AS after_mean_sales
    FROM {consecutive_runs_sql("onpromotion > 0")} r
    LEFT JOIN {SALES} s ON s.store_nbr = r.store_nbr AND s.family = r.family AND s.date - r.end_date BETWEEN 1 AND 7
    GROUP BY ALL
)
"""

_CELLS = f"""(
    SELECT store_nbr, family, date, sales - baseline AS residual
    FROM {BASELINES} WHERE onpromotion > 0 AND residual IS NOT NULL
)"""

PROMO_RESIDUAL_MATRIX = f"""
SELECT store_nbr, date, count(*)::INT AS n_families, list(family ORDER BY family) AS families,
       list(residual ORDER BY family) AS residuals
FROM {_CELLS} GROUP BY ALL
"""


def correlations_sql(condition: str) -> str:
    """Build SQL for per-store residual correlations of family pairs, where defined, filtered by ``condition``."""
    return f"""(
        WITH cells AS (FROM {_CELLS} WHERE {condition})
        SELECT store_nbr, i.family AS family_i, j.family AS family_j, count(*) AS n, corr(i.residual, j.residual) AS r
        FROM cells i JOIN cells j USING (store_nbr, date)
        WHERE i.family < j.family
        GROUP BY ALL
        HAVING max(i.residual) - min(i.residual) >= 1e-9 AND max(j.residual) - min(j.residual) >= 1e-9
    )"""


CANNIBAL_PAIRS = f"SELECT * FROM {correlations_sql('true')} WHERE r < -0.35"

RIVALRIES = f"""(
    SELECT store_nbr, unnest([family_i, family_j]) AS family, unnest([family_j, family_i]) AS rival, r
    FROM ({CANNIBAL_PAIRS})
)"""

PROMO_CONFLICT_MATRIX = f"""
SELECT family, rival AS other_family, count(*) AS n_stores, min(r) AS min_r, min(r) < -0.7 AS is_conflict
FROM {RIVALRIES} GROUP BY ALL
"""

CANNIBAL_GROUPS = f"""
WITH RECURSIVE links AS {RIVALRIES}, reach AS (
    SELECT store_nbr, family, family AS reached FROM links
    UNION
    SELECT reach.store_nbr, reach.family, rival
    FROM reach JOIN links ON links.store_nbr = reach.store_nbr AND links.family = reached
)
SELECT store_nbr, family, min(reached) AS group_family, count(DISTINCT reached)::INT AS group_size,
       count(DISTINCT rival)::INT AS n_links
FROM reach JOIN links USING (store_nbr, family) GROUP BY ALL
"""

NET_PROMO_PROFIT = f"""
WITH losses AS (
    SELECT r.store_nbr, r.family, date, sum((unit_price - unit_cost) * (baseline - sales)) AS lost
    FROM {RIVALRIES} r
    JOIN {BASELINES} b ON b.store_nbr = r.store_nbr AND b.family = rival
    JOIN family_margins m ON m.family = rival
    WHERE sales < baseline GROUP BY ALL
)
SELECT store_nbr, family, date, (promo_price - unit_cost) * sales AS promo_margin,
       (unit_price - unit_cost) * baseline AS baseline_margin, coalesce(lost, 0) AS cannibalized_margin,
       promo_margin - baseline_margin - cannibalized_margin AS net_profit, net_profit <= 1e-9 AS veto
FROM ({PROMO_LIFT}) LEFT JOIN family_margins USING (family) LEFT JOIN losses USING (store_nbr, family, date)
"""

CROSS_PROMO_EFFECTS = f"""
WITH days AS (SELECT *, sales - baseline AS residual FROM {BASELINES} WHERE residual IS NOT NULL)
SELECT p.family AS promoted_family, a.family AS affected_family, count(*) AS n, count(DISTINCT store_nbr) AS n_stores,
       sum(p.residual) AS lift_units, sum(a.residual) AS affected_units, lift_units + affected_units AS net_units,
       if(abs(sum(a.baseline)) > 1e-9, affected_units / sum(a.baseline), NULL) AS affected_change
FROM days p JOIN days a USING (store_nbr, date)
WHERE p.onpromotion > 0 AND a.onpromotion = 0
GROUP BY p.family, a.family
"""
