"""Jobs that publish the EDA report, the promotion report and the dashboard tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.arithmetic import total
from shelfcast.functions.joins import union_all
from shelfcast.functions.skew import get_num_partitions
from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.operators import dashboard, influences, profiling
from shelfcast.operators.cannibalization import cannibal_pairs
from shelfcast.operators.features import build_features_from_inputs
from shelfcast.operators.narrowing import numeric_columns, compute_value_bounds
from shelfcast.operators.panel import panel_of
from shelfcast.operators.promotions import is_promoted, lift_events, with_baseline
from shelfcast.operators.seasonality import decompose
from shelfcast.operators.series import flag_outliers
from shelfcast.session import map_concurrently, run_concurrently
from shelfcast.sources import files
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SchemaError, check_schema
from shelfcast.sources.tables import (
    materialize,
    new_scratch_path,
    create_local_dataframe,
    write_table,
)

# The column used for each published table's control total (sum of absolute values), to verify the written data.
CONTROL_COLUMNS = {
    "describe_panel": "n",
    "weekly_decomposition": "trend",
    "feature_correlation_matrix": "r",
    "sales_histogram": "n",
    "sales_density": "x",
    "holiday_type_sales": "mean_sales",
    "daily_sales_vs_oil": "total_sales",
    "kpi_overview": "total_sales",
    "sales_trend": "sales",
    "promo_impact_daily": "promotional_sales",
    "top_products": "sales",
    "stock_recommendations": "evidence",
}

# The expected schema of each dashboard table, as DDL.
DASHBOARD_RECORDS = {
    "kpi_overview": "total_sales double NOT NULL, num_products bigint NOT NULL, "
    "active_promotions bigint NOT NULL, forecast_accuracy double NOT NULL",
    "sales_trend": "period string NOT NULL, date string NOT NULL, position int NOT NULL, "
    "sales double NOT NULL, forecast double",
    "promo_impact_daily": "date string NOT NULL, normal_sales double NOT NULL, promotional_sales double NOT NULL",
    "top_products": "name string NOT NULL, product_id string NOT NULL, sales double NOT NULL, "
    "forecast_growth double, rank int NOT NULL",
    "stock_recommendations": "family string NOT NULL, priority string NOT NULL, title string NOT NULL, "
    "description string NOT NULL, evidence double NOT NULL",
}


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the features with outlier flags and the seven chart tables for exploratory data analysis.

    ``status.json`` records the job status (running, completed or failed) and its output paths.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "exploration")
    with _track_job_status(spark, output_dir) as output_paths:
        df = write_table(
            flag_outliers(build_features_from_inputs(inputs)).drop("upper_fence"),
            files.join_path(output_dir, "features"),
        )
        builders = {
            "describe_panel": lambda: profiling.describe_columns(
                df, numeric_columns(panel_of(inputs))
            ),
            "weekly_decomposition": lambda: decompose(
                df.repartition(get_num_partitions(spark, df.count()), *SERIES_KEY)
            ),
            "feature_correlation_matrix": lambda: profiling.correlation_matrix(df),
            "sales_histogram": lambda: profiling.histogram(
                df, compute_value_bounds(df, ["sales", "onpromotion"])
            ),
            "sales_density": lambda: profiling.density(df),
            "holiday_type_sales": lambda: influences.sales_by_holiday_type(
                df, inputs.holidays
            ),
            "daily_sales_vs_oil": lambda: influences.daily_sales_vs_oil(df, inputs.oil),
        }
        summary_df = _publish_tables(spark, builders, output_dir)
        output_paths.extend(
            files.join_path(output_dir, name) for name in ("features", *builders)
        )
    return summary_df


def promotion_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, preview: int = 10
) -> DataFrame:
    """Write all cannibalization pairs and lift events, and report the pairs with the first ``preview`` events."""
    output_dir = output_dir or new_scratch_path(spark, "promotions")
    promoted_df = materialize(
        with_baseline(Inputs(spark, data_dir).series.drop("id")).filter(is_promoted()),
        "promoted",
    )
    pairs, events = run_concurrently(
        spark,
        lambda: write_table(
            cannibal_pairs(promoted_df), files.join_path(output_dir, "cannibal_pairs")
        ),
        lambda: write_table(
            lift_events(promoted_df), files.join_path(output_dir, "lift_events")
        ),
    )
    n_pairs, n_events = run_concurrently(spark, pairs.count, events.count)

    preview_df = (
        events.orderBy(*ROW_KEY)
        .limit(preview)
        .withColumn("date", F.col("date").cast("string"))
    )
    sections = [
        pairs.select(
            F.lit("pair"),
            "store_nbr",
            "family_i",
            "family_j",
            "r",
            F.lit(n_pairs).cast("long"),
        ),
        preview_df.select(
            F.lit("lift"),
            "store_nbr",
            "family",
            "date",
            "lift",
            F.lit(n_events).cast("long"),
        ),
    ]
    columns = ["section", "store_nbr", "family", "detail", "value", "section_total"]
    report = write_table(
        union_all(df.toDF(*columns) for df in sections),
        files.join_path(output_dir, "report"),
    )

    findings = {"cannibalizing pairs": n_pairs, "lift events": n_events}
    lines = [
        f"- Found {count} {label}." if count else f"- No {label} were found."
        for label, count in findings.items()
    ]
    files.write_text(
        spark,
        files.join_path(output_dir, "summary.md"),
        "\n".join(["# Promotion report", "", *lines, ""]),
    )
    return report


def refresh_dashboard_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the five dashboard tables, overwriting them only after all pass validation."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "dashboard")
    growth = dashboard.compute_family_growth(inputs.sales)

    def build_stock_recommendations() -> DataFrame:
        return dashboard.build_recommendations(
            growth, cannibal_pairs(with_baseline(inputs.series))
        )

    builders = {
        "kpi_overview": lambda: dashboard.kpi_overview(inputs.sales),
        "sales_trend": lambda: dashboard.sales_trend(inputs.sales),
        "promo_impact_daily": lambda: dashboard.compute_promo_impact(inputs.sales),
        "top_products": lambda: dashboard.top_products(growth),
        "stock_recommendations": build_stock_recommendations,
    }
    validated_dfs = map_concurrently(
        spark, lambda name: validate_dashboard_table(name, builders[name]()), builders
    )
    tables = {name: (lambda df=df: df) for name, df in zip(builders, validated_dfs)}
    return _publish_tables(spark, tables, output_dir).drop("location")


def validate_dashboard_table(name: str, df: DataFrame) -> DataFrame:
    """Materialize a dashboard table, raising ``SchemaError`` on a schema mismatch or a null in a required column."""
    expected_schema = StructType.fromDDL(DASHBOARD_RECORDS[name])
    check_schema(name, df.schema, expected_schema)
    materialized_df = materialize(df.select(*expected_schema.names), name)
    required_columns = [field.name for field in expected_schema if not field.nullable]
    invalid_row = materialized_df.filter(
        F.greatest(*map(F.isnull, required_columns))
    ).first()
    if invalid_row:
        raise SchemaError(f"{name}: a record lacks a required field: {invalid_row}")
    return materialized_df


def _publish_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> DataFrame:
    """Write the tables concurrently, then read each back to report its row count and control total."""

    def publish(name: str) -> tuple:
        location = files.join_path(folder, name)
        stored_df = write_table(builders[name](), location)
        row_count, control_total = stored_df.agg(
            F.count("*"), total(F.abs(CONTROL_COLUMNS[name]))
        ).first()
        return name, row_count, float(control_total), location

    ddl = "output string, row_count bigint, control_total double, location string"
    return create_local_dataframe(
        spark, map_concurrently(spark, publish, builders), ddl
    )


@contextmanager
def _track_job_status(spark: SparkSession, folder: str) -> Iterator[list[str]]:
    """Track a job's status in ``status.json``; the job appends its output paths to the yielded list."""
    output_paths: list[str] = []

    def write_status(status: str, message: str) -> None:
        payload = {"status": status, "message": message, "outputs": output_paths}
        files.write_json(spark, files.join_path(folder, "status.json"), payload)

    write_status("running", "The job has started.")
    try:
        yield output_paths
    except Exception as error:
        write_status("failed", str(error))
        raise
    write_status("completed", f"Wrote {len(output_paths)} tables.")
