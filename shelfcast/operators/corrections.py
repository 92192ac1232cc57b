"""Upsert the corrections and late-arriving reports that stores send after the daily close."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.joins import split_by_keys
from shelfcast.functions.windows import lag_rows, series_window, so_far
from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.operators.features import LAGS, WINDOWS, with_sales_history
from shelfcast.sources.tables import materialize

MERGED_COLUMNS = [
    *ROW_KEY,
    "sales",
    "onpromotion",
    "report_id",
    "received_at",
    "action",
]


def has_complete_key() -> Column:
    """Return a predicate that is true when a report's store, family and date are all non-null."""
    return (
        F.col("store_nbr").isNotNull()
        & F.col("family").isNotNull()
        & F.col("date").isNotNull()
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the most recently received report per row key, breaking ties by the highest ``report_id``.

    Spark keeps only each task's top-ranked report per key before the shuffle, so many reports for one
    key do not cause partition skew.
    """
    newest_first = Window.partitionBy(*ROW_KEY).orderBy(
        F.desc("received_at"), F.desc("report_id")
    )
    ranked = reports.filter(has_complete_key()).withColumn(
        "rank", F.row_number().over(newest_first)
    )
    return ranked.filter(F.col("rank") == 1).select(
        *ROW_KEY, "report_id", "received_at", "sales", "onpromotion"
    )


def to_merged_schema(sales: DataFrame) -> DataFrame:
    """Convert sales to the merged table schema, with null report metadata and the action ``kept``."""
    defaults = {
        "report_id": F.lit(None).cast("bigint"),
        "received_at": F.lit(None).cast("timestamp_ntz"),
        "action": F.lit("kept"),
    }
    return sales.withColumns(defaults).select(*MERGED_COLUMNS)


def get_sales_upserts(merged: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the rows to upsert into the merged table for incoming ``sales``, which may contain duplicates.

    A row already inserted by a report keeps its values, but its action changes from ``inserted`` to ``updated``.
    """
    was_inserted = F.col("action") == "inserted"
    new_sales = sales.join(
        merged.filter(~was_inserted).select(*ROW_KEY), ROW_KEY, "left_anti"
    ).dropDuplicates(ROW_KEY)
    incoming = materialize(to_merged_schema(new_sales), "arrived-sales")
    updates = (
        merged.filter(was_inserted)
        .join(incoming, ROW_KEY, "left_semi")
        .withColumn("action", F.lit("updated"))
    )
    return incoming.join(updates, ROW_KEY, "left_anti").unionByName(
        updates.select(*MERGED_COLUMNS)
    )


def get_report_upserts(merged: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the rows to upsert into the merged table for ``reports``.

    A report only overwrites values from an older report or the original feed, so merging is idempotent and
    order-independent. Only the merged rows that may match a report are shuffled.
    """
    latest_reports = materialize(get_latest_reports(reports), "winning-reports")
    candidates, _ = split_by_keys(merged, latest_reports, ROW_KEY)
    existing = candidates.join(latest_reports, ROW_KEY, "left_semi").select(
        *ROW_KEY,
        F.struct("received_at", "report_id").alias("held"),
        F.col("action").alias("held_action")
    )
    is_newer = F.col("held.report_id").isNull() | (
        F.struct("received_at", "report_id") > F.col("held")
    )
    action = F.when(F.col("held_action") != "inserted", "updated").otherwise("inserted")
    changes = latest_reports.join(existing, ROW_KEY, "left").filter(is_newer)
    return changes.withColumn("action", action).select(*MERGED_COLUMNS)


def with_corrected_history(
    merged: DataFrame, lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add sales history features and ``is_affected``, true if a report set the row or one in its lookback window."""
    flagged = merged.withColumn(
        "is_affected", _any_in_lookback(F.col("action") != "kept", lags, windows)
    )
    return with_sales_history(flagged, lags, windows)


def get_history_upserts(
    history: DataFrame,
    changes: DataFrame,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Recompute ``with_corrected_history`` for merged ``changes`` and later rows whose lookback window includes them.

    Most unchanged series are filtered out before the single shuffle. Each change then sorts after the row it replaces.
    """
    changes = materialize(changes, "changes")
    candidates, _ = split_by_keys(
        history.select(*MERGED_COLUMNS).dropna(subset=SERIES_KEY), changes, SERIES_KEY
    )
    combined = candidates.withColumn("changed", F.lit(False)).unionByName(
        changes.withColumn("changed", F.lit(True))
    )
    next_date = F.lead("date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("date", "changed")
    )
    is_replaced = ~F.col("changed") & (next_date == F.col("date")).eqNullSafe(True)
    merged = (
        combined.withColumn("is_replaced", is_replaced)
        .filter("NOT is_replaced")
        .drop("is_replaced")
    )
    flagged = merged.withColumn(
        "changed", _any_in_lookback(F.col("changed"), lags, windows)
    )
    return (
        with_corrected_history(flagged, lags, windows).filter("changed").drop("changed")
    )


def _any_in_lookback(
    condition: Column, lags: Sequence[int], windows: Sequence[int]
) -> Column:
    last_match_date = F.max(F.when(condition, F.col("date"))).over(
        so_far(series_window())
    )
    lookback_start = F.coalesce(lag_rows("date", max(*lags, *windows)), last_match_date)
    return F.coalesce(last_match_date >= lookback_start, F.lit(False))
