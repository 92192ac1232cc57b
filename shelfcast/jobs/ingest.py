"""Jobs that ingest raw CSV data and validate inputs before downstream use."""

import logging
import posixpath

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.joins import union_all
from shelfcast.operators.validation import (
    profile_columns,
    run_sales_checks,
    run_table_checks,
)
from shelfcast.session import map_concurrently, run_concurrently
from shelfcast.sources import files
from shelfcast.sources.csv_lines import is_record, parse_files, parse_lines
from shelfcast.sources.inputs import Inputs, load_inputs
from shelfcast.sources.schemas import (
    CORE_TABLES,
    DELIVERY_TABLES,
    SCHEMAS,
    check_schema,
)
from shelfcast.sources.tables import (
    materialize,
    new_scratch_path,
    create_local_dataframe,
    write_table,
)

log = logging.getLogger(__name__)


def convert_csv_to_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert raw CSV files to typed, zstd-compressed Parquet, and return statistics for each of the six datasets.

    In ``data_dir``, a dataset such as ``train`` is read from ``train.csv``, ``train_*.csv`` or the directory
    ``train``, falling back to its lines in the archive table ``csv_lines``. Missing datasets are skipped.
    Writes one table per dataset to ``output_dir``, under the name downstream jobs expect, plus ``rejected``
    tables containing the malformed lines with their file names and line numbers.
    """
    output_dir = _validate_output_dir(
        data_dir, output_dir or new_scratch_path(spark, "delivery")
    )

    def convert_dataset(dataset: str) -> tuple:
        parsed_df = _parse_dataset(Inputs(spark, data_dir), dataset)
        table = DELIVERY_TABLES[dataset]
        if parsed_df is None:
            log.warning("No %s file in %s; skipped", dataset, data_dir)
            return dataset, "skipped", 0, 0, 0, 0, 0, 0
        counts = _write_records(parsed_df, table, output_dir)
        parquet_bytes = files.size_in_bytes(
            spark, Inputs(spark, output_dir).path(table)
        )
        log.info(
            "Converted %s from %d to %d bytes", dataset, counts.csv_bytes, parquet_bytes
        )
        return dataset, "converted", *counts, parquet_bytes

    return create_local_dataframe(
        spark,
        map_concurrently(spark, convert_dataset, DELIVERY_TABLES),
        "dataset string, status string, n_files bigint, rows_written bigint, rows_rejected bigint, "
        "dates_coerced bigint, csv_bytes bigint, parquet_bytes bigint",
    )


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and write the sales lines archived in ``csv_lines``, and return each line's status and typed values."""
    output_dir = _validate_output_dir(
        data_dir, output_dir or new_scratch_path(spark, "ingested")
    )
    schema = SCHEMAS["daily_sales"]
    lines = (
        Inputs(spark, data_dir)
        .as_stored("csv_lines")
        .filter((F.col("dataset") == "train") & is_record())
    )
    parsed_df = materialize(parse_lines(lines, schema), "parsed-lines")
    _write_records(parsed_df, "daily_sales", output_dir)
    return parsed_df.select("line_id", "status", *schema.names)


def profile_inputs(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Profile every column of the six inputs, falling back to CSV where Parquet is missing or unreadable."""
    profiles = [
        profile_columns(df).withColumns(
            {"table_name": F.lit(table), "source": F.lit(source)}
        )
        for table, (df, source) in load_inputs(
            spark, data_dir, csv_dir or data_dir
        ).items()
    ]
    return union_all(profiles).select(
        "table_name", "column_name", "source", "n_rows", "n_missing", "n_distinct"
    )


def validate_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the six input schemas, then count duplicates, nulls, negative sales, unmatched keys and gaps."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "validation")
    input_dfs = map_concurrently(
        spark, lambda table: spark.read.parquet(inputs.path(table)), CORE_TABLES
    )
    tables = dict(zip(CORE_TABLES, input_dfs))
    for table, df in tables.items():
        check_schema(table, df.schema, SCHEMAS[table])

    checks = [(table, run_table_checks(df)) for table, df in tables.items()]
    checks.append(
        (
            "daily_sales",
            run_sales_checks(
                tables["daily_sales"], inputs.stores, inputs.oil, inputs.traffic
            ),
        )
    )
    check_dfs = [
        counts.select(F.lit(table).alias("table_name"), "*") for table, counts in checks
    ]
    report = write_table(union_all(check_dfs), files.join_path(output_dir, "checks"))

    row_counts = dict(
        report.filter(F.col("check_name") == "rows").select("table_name", "n").collect()
    )
    shapes = {
        table: {
            "rows": row_counts[table],
            "columns": len(df.columns),
            "types": dict(df.dtypes),
        }
        for table, df in tables.items()
    }
    files.write_json(spark, files.join_path(output_dir, "shapes.json"), shapes)
    return report


def _validate_output_dir(data_dir: str, output_dir: str) -> str:
    """Return ``output_dir``, or raise if it is ``data_dir``, where same-named outputs would overwrite the inputs."""
    if posixpath.normpath(data_dir) == posixpath.normpath(output_dir):
        raise ValueError(f"The output folder must not be the input folder {data_dir}")
    return output_dir


def _parse_dataset(inputs: Inputs, dataset: str) -> DataFrame | None:
    """Parse a dataset from its CSV files, falling back to the archive table; return None if it has no lines."""
    spark = inputs.spark
    schema = SCHEMAS[DELIVERY_TABLES[dataset]]
    matched_paths = files.matching(
        spark, files.join_path(inputs.folder, f"{dataset}{{,.csv,_*.csv}}")
    )
    if paths := [path for path in matched_paths if files.size_in_bytes(spark, path)]:
        return parse_files(spark, paths, schema)
    if not files.exists(spark, inputs.path("csv_lines")):
        return None
    lines = inputs.as_stored("csv_lines").filter(F.col("dataset") == dataset)
    return (
        None
        if lines.isEmpty()
        else materialize(parse_lines(lines, schema), "parsed-lines")
    )


def _write_records(parsed_df: DataFrame, table: str, output_dir: str) -> Row:
    """Write accepted and rejected records; return the file, accepted, rejected, coerced-date and byte counts."""
    spark = parsed_df.sparkSession
    is_malformed = F.col("status") == "malformed"
    is_accepted = is_record() & ~is_malformed
    is_rejected = is_record() & is_malformed
    counts_df = parsed_df.agg(
        F.count_distinct("file_name"),
        F.count_if(is_accepted),
        F.count_if(is_rejected).alias("rejected"),
        F.count_if(is_accepted & (F.col("status") == "bad_date")).alias("coerced"),
        F.sum("n_bytes").alias("csv_bytes"),
    )
    accepted_df = parsed_df.filter(is_accepted).select(*SCHEMAS[table].names)
    rejected_df = parsed_df.filter(is_rejected).select("file_name", "line_no", "line")
    counts, *_ = run_concurrently(
        spark,
        counts_df.first,
        lambda: write_table(accepted_df, Inputs(spark, output_dir).path(table)),
        lambda: write_table(
            rejected_df, files.join_path(output_dir, "rejected", table)
        ),
    )
    if counts.rejected or counts.coerced:
        log.warning(
            "%s: rejected %d lines and turned %d dates into null",
            table,
            counts.rejected,
            counts.coerced,
        )
    return counts
