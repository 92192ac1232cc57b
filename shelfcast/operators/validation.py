"""Data quality checks on raw tables, before deduplication. Issues are counted, not fixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import null_to_zero, total
from shelfcast.functions.joins import join_calendar
from shelfcast.keys import STORE_DAY_KEY


def run_table_checks(df: DataFrame) -> DataFrame:
    """Return ``(check_name, n)`` for the row count, duplicate row count and null count of each column."""
    deduped_df = _with_duplicate_counts(df)
    null_counts = [
        total(F.when(F.isnull(name), F.col("copies"))).alias(f"null_{name}")
        for name in df.columns
    ]
    counts = deduped_df.agg(
        total("copies").alias("rows"),
        total(F.col("copies") - 1).alias("repeated_rows"),
        *null_counts,
    )
    return _unpivot_checks(counts)


def run_sales_checks(
    sales: DataFrame, stores: DataFrame, oil: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Return ``(check_name, n)`` for deduplicated sales: negative sales (returns), unmatched join keys and grid gaps.

    Joins run at store-day grain, and the size of the store x family x day grid is computed without building it.
    """
    # Referencing the duplicate counts keeps this shuffle identical to that of ``run_table_checks``, so Spark reuses it.
    store_days = (
        _with_duplicate_counts(sales)
        .groupBy(*STORE_DAY_KEY)
        .agg(
            F.count_if(F.col("copies") > 0).alias("rows"),
            F.count_if(F.col("sales") < 0).alias("negative"),
        )
    )
    joined_df = (
        join_calendar(store_days, _distinct_keys_with_marker(oil, ["date"], "oil"))
        .join(
            _distinct_keys_with_marker(traffic, STORE_DAY_KEY, "traffic"),
            STORE_DAY_KEY,
            "left",
        )
        .join(
            _distinct_keys_with_marker(stores, ["store_nbr"], "store"),
            "store_nbr",
            "left",
        )
    )
    unmatched_counts = [
        total(F.when(F.isnull(source), F.col("rows"))).alias(f"no_{source}")
        for source in ("store", "oil", "traffic")
    ]
    n_days = null_to_zero(F.datediff(F.max("date"), F.min("date")) + 1)
    counts = joined_df.agg(
        total("negative").alias("negative_sales"),
        *unmatched_counts,
        total("rows").alias("rows"),
        (F.count_distinct("store_nbr") * n_days).alias("store_days"),
    )
    n_families = sales.agg(F.count_distinct("family")).scalar()
    grid_gaps = F.col("store_days") * n_families - F.col("rows")
    return _unpivot_checks(
        counts.withColumn("grid_gaps", grid_gaps).drop("rows", "store_days")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the rows, missing values (null or empty string) and distinct non-missing values of each column."""
    # Adding 0 normalizes -0.0 to 0.0; otherwise they would count as distinct values once cast to string.
    normalized_cols = [
        F.col(name) + 0 if dtype == "double" else F.col(name)
        for name, dtype in df.dtypes
    ]
    string_df = df.select(
        *[
            column.cast("string").alias(name)
            for column, name in zip(normalized_cols, df.columns)
        ]
    )
    value_counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    is_present = F.col("value") != ""
    profile = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("n_rows"),
        (F.sum("count") - total(F.when(is_present, F.col("count")))).alias("n_missing"),
        F.count_if(is_present).alias("n_distinct"),
    )
    column_names_df = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")
    return column_names_df.join(profile, "column_name", "left").fillna(0)


def _with_duplicate_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _distinct_keys_with_marker(
    df: DataFrame, key_cols: list[str], marker_col: str
) -> DataFrame:
    return df.select(*key_cols).distinct().withColumn(marker_col, F.lit(True))


def _unpivot_checks(counts: DataFrame) -> DataFrame:
    return counts.unpivot([], counts.columns, "check_name", "n")
