"""Categorical encoding: label encoding in order of first appearance, and target mean encoding."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import flag, null_to_zero
from shelfcast.functions.ranking import with_position
from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.sources.tables import materialize, write_table

CATEGORIES = ("family", "city", "state")
UNKNOWN_CODE = -1


@dataclass(frozen=True)
class CategoryCodes:
    """Label encoder backed by a ``column_name, code, value, n_rows`` table, so it supports any cardinality."""

    table: DataFrame

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str] = CATEGORIES
    ) -> "CategoryCodes":
        """Assign zero-based codes to each column's values in order of first appearance by store, family and date."""
        combinations = rows.groupBy(*dict.fromkeys([*SERIES_KEY, *columns])).agg(
            F.min("date").alias("date"), F.count("*").alias("n_rows")
        )
        category_stats = (
            combinations.unpivot(
                [F.struct(*ROW_KEY).alias("row"), "n_rows"],
                columns,
                "column_name",
                "value",
            )
            .groupBy("column_name", "value")
            .agg(F.min("row").alias("first_row"), F.sum("n_rows").alias("n_rows"))
            .withColumn("is_null", F.isnull("value"))
        )
        indexed = with_position(
            materialize(category_stats, "categories"),
            ["column_name"],
            ["is_null", "first_row"],
        )
        code = (
            F.when(F.col("is_null"), UNKNOWN_CODE)
            .otherwise(F.col("position"))
            .cast("int")
        )
        return cls(indexed.select("column_name", code.alias("code"), "value", "n_rows"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryCodes":
        """Load the code mappings written by ``save``."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> "CategoryCodes":
        """Write the code mappings for later scoring and return an encoder backed by the saved table."""
        return CategoryCodes(write_table(self.table, path))

    def apply(
        self, rows: DataFrame, columns: Sequence[str] = CATEGORIES, suffix: str = ""
    ) -> DataFrame:
        """Encode each column as ``<column><suffix>``, replacing it by default. Null and unseen values map to -1."""
        input_columns = rows.columns
        for name in columns:
            joined = rows.join(self._dictionary(name), name, "left")
            rows = joined.withColumn(
                name + suffix, F.coalesce("code", F.lit(UNKNOWN_CODE))
            ).drop("code")
        return rows.select(*dict.fromkeys([*input_columns, *rows.columns]))

    def _dictionary(self, column: str) -> DataFrame:
        # Grouping tells the optimizer that the join key is unique, so it can eliminate joins whose codes are unused.
        # Rebalancing afterwards lets Spark split a skewed key if the lookup table is too large to broadcast.
        entries = self.table.filter(F.col("column_name") == column)
        return (
            entries.groupBy(F.col("value").alias(column))
            .agg(F.min("code").alias("code"))
            .hint("rebalance")
        )


def with_location_means(
    sales: DataFrame,
    stores: DataFrame,
    is_training: Column,
    attributes: Sequence[str] = ("city", "state"),
) -> DataFrame:
    """Add ``<attribute>_mean_sales``: the mean training sales of all stores that share the attribute.

    Training rows use a leave-one-out mean. Totals are pre-aggregated by store and joined back on store, so sales
    are never shuffled on a skewed location key, such as a city with a third of all rows.
    """
    store_totals = (
        sales.filter(is_training)
        .groupBy("store_nbr")
        .agg(F.sum("sales").alias("total"), F.count("sales").alias("n"))
    )
    stores_with_totals = materialize(
        stores.select("store_nbr", *attributes).join(store_totals, "store_nbr", "left"),
        "stores",
    )
    totals = stores_with_totals
    for name in attributes:
        location_totals = stores_with_totals.groupBy(name).agg(
            F.sum("total").alias(f"{name}_total"), F.sum("n").alias(f"{name}_n")
        )
        totals = totals.join(location_totals, name, "left")

    training_sales = F.when(is_training, F.col("sales"))
    means = [
        F.try_divide(
            F.col(f"{name}_total") - null_to_zero(training_sales),
            F.col(f"{name}_n") - flag(training_sales.isNotNull()),
        ).alias(f"{name}_mean_sales")
        for name in attributes
    ]
    lookup = materialize(totals.drop(*attributes, "total", "n"), "location-totals")
    return sales.join(lookup, "store_nbr", "left").select(*sales.columns, *means)
