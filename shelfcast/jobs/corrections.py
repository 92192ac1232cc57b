"""Jobs that incrementally apply store-reported corrections to the sales and feature tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.keys import ROW_KEY
from shelfcast.operators.corrections import (
    has_complete_key,
    get_history_upserts,
    get_report_upserts,
    get_sales_upserts,
    to_merged_schema,
    with_corrected_history,
)
from shelfcast.operators.features import sales_history_columns
from shelfcast.sources import files
from shelfcast.sources.incremental import KeyedTable, VersionedTable, count_versions
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import get_table_ddl
from shelfcast.sources.tables import new_scratch_path


def merge_sales_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections and late-arriving reports into the sales table, using the latest report per key.

    The first run initializes the table from ``daily_sales``; later runs write only new sales and the rows changed
    by reports. Reports with an incomplete key are quarantined in ``incomplete_reports``.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "merge")
    reports = inputs.as_stored("sales_reports")
    _quarantine_reports(
        reports.filter(~has_complete_key()),
        files.join_path(output_dir, "incomplete_reports"),
    )
    initial_df = to_merged_schema(inputs.series)
    table = _keyed_table_like(initial_df, files.join_path(output_dir, "merged_sales"))
    if table.version < 0:
        table.replace(initial_df)
    else:
        table.upsert(get_sales_upserts(table.read(), inputs.as_stored("daily_sales")))
    table.upsert(get_report_upserts(table.read(), reports))
    return table.read().drop("received_at")


def refresh_changed_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the sales lags and rolling statistics, and return the rows affected by corrections.

    As in ``merge_sales_reports``, sales and reports may arrive over any number of runs and in any order.
    """
    inputs = Inputs(spark, data_dir)
    table = sales_history_table(
        inputs, output_dir or new_scratch_path(spark, "refresh")
    )
    if table.version < 0:
        table.replace(with_corrected_history(to_merged_schema(inputs.series)))
    else:
        table.upsert(
            get_history_upserts(
                table.read(),
                get_sales_upserts(table.read(), inputs.as_stored("daily_sales")),
            )
        )
    table.upsert(
        get_history_upserts(
            table.read(),
            get_report_upserts(table.read(), inputs.as_stored("sales_reports")),
        )
    )
    return (
        table.read()
        .filter("is_affected")
        .select(*ROW_KEY, "sales", *sales_history_columns())
    )


def sales_history_table(inputs: Inputs, output_dir: str) -> KeyedTable:
    """Return the keyed table of merged sales and their history features."""
    return _keyed_table_like(
        with_corrected_history(to_merged_schema(inputs.sales)),
        files.join_path(output_dir, "sales_history"),
    )


def _keyed_table_like(df: DataFrame, path: str) -> KeyedTable:
    return KeyedTable(
        df.sparkSession,
        path,
        ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes),
        ROW_KEY,
    )


def _quarantine_reports(reports: DataFrame, path: str) -> None:
    quarantine = VersionedTable(
        reports.sparkSession, path, get_table_ddl("sales_reports")
    )
    n_versions = count_versions(quarantine.has)
    quarantine.write(
        reports.distinct().join(
            quarantine.read(range(n_versions)), "report_id", "left_anti"
        ),
        n_versions,
    )
