"""Composite keys for the sales data.

A *series* is one product family in one store. After deduplication it has at most one row per date,
so its size is bounded by the number of dates, however large a store or a family grows. This makes it
safe to partition a window by series or to process a series in a single task.
"""

SERIES_KEY = ["store_nbr", "family"]
STORE_DAY_KEY = ["store_nbr", "date"]
ROW_KEY = ["store_nbr", "family", "date"]
