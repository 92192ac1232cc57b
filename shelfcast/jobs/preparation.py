"""Jobs that build the panel and feature tables used for modelling from raw inputs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.moments import Moments
from shelfcast.keys import ROW_KEY
from shelfcast.models.matrix import (
    FEATURE_SOURCES,
    FEATURES,
    TrainingData,
    drop_warm_up,
)
from shelfcast.models.persistence import save_stage
from shelfcast.models.stages import Standardizer
from shelfcast.operators.encoding import CategoryCodes
from shelfcast.operators.features import LAGS, WINDOWS, build_features_from_inputs
from shelfcast.operators.narrowing import (
    INTEGER_BITS,
    downcast_numeric_types,
    numeric_columns,
    compute_value_bounds,
)
from shelfcast.operators.panel import (
    MERGED_COLUMNS,
    ordered_panel_of,
    panel_of,
    with_stores,
)
from shelfcast.operators.series import flag_outliers
from shelfcast.operators.splits import BASELINE_HOLDOUT_DAYS
from shelfcast.session import freeing_shuffles, run_concurrently
from shelfcast.sources import files
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import (
    HIGH_COMPRESSION_OPTIONS,
    StoredTable,
    get_or_build,
    materialize,
    new_scratch_path,
    create_local_dataframe,
    write_table,
)

log = logging.getLogger(__name__)


def build_sales_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the joined panel in series order, reconcile its row count with the sales, and report null counts."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "panel")
    panel, n_sales_rows = run_concurrently(
        spark,
        lambda: write_table(
            ordered_panel_of(inputs), files.join_path(output_dir, "panel")
        ),
        inputs.count_sales,
    )
    n_rows, *null_counts = panel.agg(
        F.count("*"), *[F.count_if(F.isnull(name)) for name in MERGED_COLUMNS]
    ).first()
    if n_rows != n_sales_rows:
        raise ValueError(
            f"The panel has {n_rows} rows for {n_sales_rows} sales rows; a source repeats a key"
        )
    report = {"rows": n_rows, "nulls": dict(zip(MERGED_COLUMNS, null_counts))}
    log.info(
        "The panel kept all %(rows)d sales rows; nulls left by the sources: %(nulls)s",
        report,
    )
    files.write_json(spark, files.join_path(output_dir, "panel_report.json"), report)
    return panel


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Write the forecasting features: calendar, holiday distance, and the history of sales and covariates."""
    features = build_features_from_inputs(
        Inputs(spark, data_dir), lags=lags, windows=windows
    )
    path = files.join_path(
        output_dir or new_scratch_path(spark, "features"), "feature_table"
    )
    with freeing_shuffles(spark):
        return write_table(features, path, options=HIGH_COMPRESSION_OPTIONS)


def compact_features(
    inputs: Inputs, cache_dir: str, columns: Sequence[str] = ("*",)
) -> StoredTable:
    """Return the encoded, downcast feature table with outlier flags, building it only on a cache miss."""

    def build() -> DataFrame:
        flagged_df = flag_outliers(
            drop_warm_up(build_features_from_inputs(inputs))
        ).drop("upper_fence")
        # Only integer downcasts need value bounds, so downcast doubles first to avoid storing them at full width.
        integer_columns = [
            name for name, dtype in flagged_df.dtypes if dtype in INTEGER_BITS
        ]
        df = materialize(
            downcast_numeric_types(flagged_df, exclude=integer_columns), "features"
        )
        return downcast_numeric_types(
            CategoryCodes.fit(df)
            .save(files.join_path(cache_dir, "compact_codes"))
            .apply(df)
        )

    path = files.join_path(cache_dir, "compact_features")
    return get_or_build(
        inputs.spark,
        path,
        build,
        inputs.fingerprint(FEATURE_SOURCES),
        columns,
        HIGH_COMPRESSION_OPTIONS,
    )


def cache_model_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Warm the compact feature cache, then read its main columns back as a downstream job would.

    ``first_hit`` and ``second_hit`` indicate whether each of the two lookups was a cache hit.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "feature-cache")
    first = compact_features(inputs, output_dir)
    columns = [
        *ROW_KEY,
        "city",
        "state",
        "sales",
        "sales_lag_14d",
        "rolling_mean_28d",
        "is_outlier",
    ]
    second = compact_features(inputs, output_dir, columns)
    # Downcast integer types depend on the data, so upcast them to keep the output schema stable.
    target_types = {
        "store_nbr": "bigint",
        "family": "int",
        "city": "int",
        "state": "int",
    }
    casts = {name: F.col(name).cast(dtype) for name, dtype in target_types.items()}
    return second.rows.withColumns(
        casts | {"first_hit": F.lit(first.reused), "second_hit": F.lit(second.reused)}
    )


def narrow_column_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Write the panel with downcast numeric types, and return each column's range, new type and non-null count."""
    panel = materialize(panel_of(Inputs(spark, data_dir)), "panel")
    bounds = compute_value_bounds(panel, numeric_columns(panel))
    path = files.join_path(
        output_dir or new_scratch_path(spark, "narrowing"), "narrow_panel"
    )
    downcast_df = write_table(
        downcast_numeric_types(panel, exclude, bounds), path
    ).select(*bounds)
    counts = downcast_df.agg(*map(F.count, downcast_df.columns)).first()
    report = [
        (
            name,
            *(None if bound is None else float(bound) for bound in bounds[name]),
            dtype,
            count,
        )
        for (name, dtype), count in zip(downcast_df.dtypes, counts)
    ]
    ddl = "column_name string, min_value double, max_value double, narrow_type string, n_values bigint"
    return create_local_dataframe(spark, report, ddl)


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales with family, city and state label-encoded; save and return the category mappings."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "codes")
    sales = with_stores(inputs.sales, inputs.stores)
    codes = CategoryCodes.fit(sales).save(files.join_path(output_dir, "category_codes"))
    write_table(codes.apply(sales), files.join_path(output_dir, "encoded_sales"))
    return codes.table


def standardize_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_days: int = BASELINE_HOLDOUT_DAYS,
) -> DataFrame:
    """Fit a scaler on the training set, and return each feature's mean, scale and standardized holdout range.

    Saves the scaler and writes all standardized rows with their ``split`` label.
    """
    output_dir = output_dir or new_scratch_path(spark, "scaling")
    data = TrainingData.prepare(Inputs(spark, data_dir), output_dir)
    split = data.timeline.holdout(holdout_days)
    scaler = Standardizer.from_moments(
        Moments.of(data.matrix.filter(split.train.condition), FEATURES)
    )
    save_stage(spark, scaler, files.join_path(output_dir, "scaler"))

    scaled_df = scaler.transform(data.matrix).select(
        *ROW_KEY, split.label.alias("split"), "label", *scaler.outputs
    )
    write_table(
        scaled_df,
        files.join_path(output_dir, "standardized"),
        options=HIGH_COMPRESSION_OPTIONS,
    )
    holdout_bounds = compute_value_bounds(
        scaled_df.filter(split.test.condition), scaler.outputs
    )
    return create_local_dataframe(
        spark,
        [
            (*statistics, *holdout_bounds[name])
            for statistics, name in zip(scaler.statistics, scaler.outputs)
        ],
        "feature string, mean double, scale double, holdout_min double, holdout_max double",
    )
