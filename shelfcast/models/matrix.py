"""The model matrix: the non-null numeric features and log target used to train every model."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import log_units, null_to_zero
from shelfcast.keys import ROW_KEY
from shelfcast.operators.encoding import CATEGORIES, CategoryCodes
from shelfcast.operators.features import feature_columns, build_features_from_inputs
from shelfcast.operators.splits import Split, Timeline
from shelfcast.session import freeing_shuffles, run_concurrently
from shelfcast.sources import files
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import get_or_build, new_scratch_path

FEATURE_SOURCES = [
    "daily_sales",
    "stores",
    "oil_prices",
    "holidays_events",
    "store_traffic",
]

CODE_COLUMNS = [f"{name}_code" for name in CATEGORIES]
MEASURES = [
    "onpromotion",
    *(name for name in feature_columns() if name not in CATEGORIES),
]
FEATURES = ("store_nbr", *CODE_COLUMNS, *MEASURES)

# Models filter rows by date, so the writer can skip min/max and size statistics for the other columns.
_WRITER_OPTIONS = {
    "parquet.size.statistics.enabled": False,
    **{
        f"parquet.column.statistics.enabled#{name}": False
        for name in ("sales", *CATEGORIES, *MEASURES)
    },
}


def drop_warm_up(features: DataFrame) -> DataFrame:
    """Drop rows without a two-week lag, and drop the yearly lag column, which is null for the first year."""
    return features.drop("sales_lag_365d").filter(F.col("sales_lag_14d").isNotNull())


def to_matrix(features: DataFrame, codes: CategoryCodes) -> DataFrame:
    """Select the row key, ``sales``, log sales as ``label`` and the model features, filling nulls with 0."""
    return codes.apply(features, suffix="_code").select(
        *ROW_KEY,
        null_to_zero("sales").alias("sales"),
        log_units(null_to_zero("sales")).alias("label"),
        *CODE_COLUMNS,
        *[F.expr(f"coalesce(double({name}), 0) AS {name}") for name in MEASURES],
    )


@dataclass(frozen=True)
class TrainingData:
    """Features materialized for cheap repeated scans, with their category codes and timeline."""

    features: DataFrame
    codes: CategoryCodes
    timeline: Timeline

    @classmethod
    def prepare(cls, inputs: Inputs, folder: str | None = None) -> "TrainingData":
        """Build features from ``inputs`` in ``folder``, reusing existing ones if the inputs are unchanged."""
        spark = inputs.spark
        fingerprint = inputs.fingerprint(FEATURE_SOURCES) if folder else None
        folder = folder or new_scratch_path(spark, "training-data")

        def build_sorted() -> DataFrame:
            """Build features sorted by date within partitions, so holdouts and folds can use Parquet data skipping."""
            return (
                drop_warm_up(build_features_from_inputs(inputs))
                .drop("id")
                .sortWithinPartitions("date")
            )

        with freeing_shuffles(spark):
            features = get_or_build(
                spark,
                files.join_path(folder, "features"),
                build_sorted,
                fingerprint,
                options=_WRITER_OPTIONS,
            )

        def get_or_build_codes() -> CategoryCodes:
            path = files.join_path(folder, "category_codes")
            table = get_or_build(
                spark,
                path,
                lambda: CategoryCodes.fit(features.rows).table,
                features.build_id,
            )
            return CategoryCodes(table.rows)

        codes, timeline = run_concurrently(
            spark, get_or_build_codes, lambda: Timeline.of(features.rows)
        )
        return cls(features.rows, codes, timeline)

    @cached_property
    def matrix(self) -> DataFrame:
        """The model matrix for all rows."""
        return to_matrix(self.features, self.codes)

    def rows(self, split: Split) -> tuple[DataFrame, DataFrame]:
        """Return the train and test sets for ``split``."""
        return self.matrix.filter(split.train.condition), self.matrix.filter(
            split.test.condition
        )

    def holdout(self, days: int) -> tuple[DataFrame, DataFrame]:
        """Return the train and test sets, holding out the last ``days`` calendar days."""
        return self.rows(self.timeline.holdout(days))
