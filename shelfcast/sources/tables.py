"""Parquet writers for results, intermediate tables and tables cached across runs."""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources import files

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"

# For wide tables that are read in full: larger pages and a higher level let zstd find more repeated values.
HIGH_COMPRESSION_OPTIONS = {
    "parquet.compression.codec.zstd.level": 7,
    "parquet.page.row.count.limit": 250_000,
    "parquet.page.size": 2 << 20,
    "parquet.size.statistics.enabled": False,
}

# Matches the files that a complete or partial Spark write leaves in a table or model directory.
_SPARK_OUTPUT_GLOB = (
    "{_SUCCESS,_temporary,part-00000*,*=*/part-*,metadata/_SUCCESS,metadata/_temporary}"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which also becomes the context's checkpoint folder.

    Only a local session may leave that setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    app_dir = f"shelfcast-{spark.sparkContext.applicationId}"
    return files.join_path(
        get_checkpoint_dir(spark), app_dir, f"{name}-{uuid.uuid4().hex}"
    )


def check_safe_to_overwrite(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising ``FileExistsError`` if overwriting it would destroy anything but Spark output."""
    has_non_spark_data = (
        files.exists(spark, path)
        and not files.matching(spark, files.join_path(path, _SPARK_OUTPUT_GLOB))
        and files.size_in_bytes(spark, path) > 0
    )
    if has_non_spark_data:
        raise FileExistsError(
            f"{path} holds something other than an earlier result; choose another output folder"
        )
    return path


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write ``rows`` to ``path`` as zstd Parquet and return the written table. ``options`` are passed to the writer.

    Only string columns are dictionary-encoded. Plain-encoded numbers compress equally well and read and write faster.
    """
    spark = rows.sparkSession
    encoding_options = {
        f"parquet.enable.dictionary#{name}": dtype == "string"
        for name, dtype in rows.dtypes
    }
    writer = rows.write.mode("overwrite").options(
        compression="zstd", **{**encoding_options, **(options or {})}
    )
    writer.partitionBy(*partition_by).parquet(check_safe_to_overwrite(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` to shared storage to avoid recomputation.

    The result survives executor loss, supports column pruning, and has size statistics that Spark
    uses to decide whether to broadcast it.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, name))


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that iterative model fitting does not carry the full query plan into every job."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def write_forecast_csv(forecasts: DataFrame, path: str) -> None:
    """Export forecasts as CSV with the columns ``id`` and ``sales``."""
    export_df = forecasts.select("id", F.col("prediction").alias("sales"))
    export_df.write.mode("overwrite").csv(
        check_safe_to_overwrite(forecasts.sparkSession, path), header=True
    )


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small driver-local DataFrame, such as model weights, that can be read without launching tasks."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


class StoredTable(NamedTuple):
    """A persisted table with its cache-hit flag and build ID."""

    rows: DataFrame
    reused: bool
    build_id: str


def get_or_build(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    built_from: Any = None,
    columns: Sequence[str] = ("*",),
    options: Mapping[str, Any] | None = None,
) -> StoredTable:
    """Read ``columns`` from the table cached at ``path``, building it first if it is missing or stale.

    The manifest is written after the data, so a partial write is never treated as complete.
    ``built_from`` is the cache key: any JSON-serializable description of the inputs and parameters.
    A table built with a different key is stale and is rebuilt.
    """
    cache_key = json.dumps(built_from, sort_keys=True, default=str)
    manifest = _read_manifest(spark, path)
    cache_hit = manifest.get("built_from") == cache_key
    log.info("Stored table %s: %s", path, "hit" if cache_hit else "miss")
    if not cache_hit:
        schema = write_table(build(), path, options=options).schema
        manifest = {
            "built_from": cache_key,
            "build_id": uuid.uuid4().hex,
            "schema": schema.jsonValue(),
        }
        files.write_json(spark, files.join_path(path, MANIFEST), manifest)
    rows = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(path)
    return StoredTable(rows.select(*columns), cache_hit, manifest["build_id"])


def _read_manifest(spark: SparkSession, path: str) -> dict:
    manifest_path = files.join_path(path, MANIFEST)
    if not files.exists(spark, manifest_path):
        return {}
    try:
        return files.read_json(spark, manifest_path)
    except json.JSONDecodeError:
        return {}
