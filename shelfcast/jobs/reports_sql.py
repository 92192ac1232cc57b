"""DuckDB reference queries for the report jobs."""

from shelfcast.plans import dashboard_sql
from shelfcast.plans.promotions_sql import CANNIBAL_PAIRS, PROMO_LIFT

PROMOTION_REPORT = f"""
SELECT 'pair' AS section, store_nbr, family_i AS family, family_j AS detail, r AS value,
       count(*) OVER () AS section_total
FROM ({CANNIBAL_PAIRS})
UNION ALL
(SELECT 'lift', store_nbr, family, strftime(date, '%Y-%m-%d'), lift, count(*) OVER ()
 FROM ({PROMO_LIFT}) ORDER BY store_nbr, family, date LIMIT 10)
"""

DASHBOARD_CONTROL_TOTALS = " UNION ALL ".join(
    f"SELECT '{name}' AS output, count(*) AS row_count, coalesce(sum(abs({column})), 0) AS control_total FROM ({sql})"
    for name, column, sql in (
        ("kpi_overview", "total_sales", dashboard_sql.KPI_OVERVIEW),
        ("sales_trend", "sales", dashboard_sql.SALES_TREND),
        ("promo_impact_daily", "promotional_sales", dashboard_sql.PROMO_IMPACT_DAILY),
        ("top_products", "sales", dashboard_sql.TOP_PRODUCTS),
        ("stock_recommendations", "evidence", dashboard_sql.STOCK_RECOMMENDATIONS),
    )
)
