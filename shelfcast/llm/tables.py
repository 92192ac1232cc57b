"""Readers for the corpus tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from any file system that Spark can access."""
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quality labels as ``(doc_id, label)``, where 1 is high quality and 0 is low quality."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
