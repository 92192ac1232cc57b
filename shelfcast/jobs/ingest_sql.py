"""DuckDB reference queries for the ingest jobs."""

from shelfcast.plans.shared_sql import SALES
from shelfcast.sources.schemas import CORE_TABLES, SCHEMAS

_TABLE_CHECKS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, * FROM (
        SELECT count(*) AS "rows", count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
               {", ".join(f'count(*) - count("{name}") AS null_{name}' for name in SCHEMAS[table].names)}
        FROM {table}
    ) UNPIVOT (n FOR check_name IN (COLUMNS(*)))
    """ for table in CORE_TABLES)

INPUT_CHECKS = f"""
{_TABLE_CHECKS}
UNION ALL
SELECT 'daily_sales', * FROM (
    SELECT count(*) FILTER (sales < 0) AS negative_sales,
           count(*) FILTER (store_nbr NOT IN (SELECT store_nbr FROM stores)) AS no_store,
           count(*) FILTER (date NOT IN (SELECT date FROM oil_prices)) AS no_oil,
           (SELECT count(*) FROM {SALES} ANTI JOIN store_traffic USING (store_nbr, date)) AS no_traffic,
           coalesce(count(DISTINCT store_nbr) * count(DISTINCT family) * (max(date) - min(date) + 1), 0) - count(*)
               AS grid_gaps
    FROM {SALES}
) UNPIVOT (n FOR check_name IN (COLUMNS(*)))
"""
