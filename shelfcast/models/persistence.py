"""Save and load a model together with the artifacts needed for scoring."""

from dataclasses import asdict
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.matrix import to_matrix
from shelfcast.models.stages import Forecaster
from shelfcast.operators.encoding import CategoryCodes
from shelfcast.session import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.tables import check_safe_to_overwrite

MODEL = "model"
CODES = "category_codes"
PARAMS = "params.json"


class SavedModel(NamedTuple):
    """A fitted model, including its scaler, and the category codes it was trained with."""

    model: PipelineModel
    codes: CategoryCodes

    def encode(self, features: DataFrame) -> DataFrame:
        """Convert rows of the feature table to the model matrix format."""
        return to_matrix(features, self.codes)

    def transform(self, features: DataFrame) -> DataFrame:
        """Encode and score rows of the feature table."""
        return self.model.transform(self.encode(features))


def save_stage(spark: SparkSession, stage: MLWritable, path: str) -> None:
    """Save a fitted stage or pipeline in Spark ML format, overwriting any existing one."""
    stage.write().overwrite().save(check_safe_to_overwrite(spark, path))


def save_model(
    forecaster: Forecaster, model: PipelineModel, codes: CategoryCodes, folder: str
) -> None:
    """Save a model and its category codes, and write its hyperparameters as JSON."""
    spark = codes.table.sparkSession
    run_concurrently(
        spark,
        lambda: save_stage(spark, model, files.join_path(folder, MODEL)),
        lambda: codes.save(files.join_path(folder, CODES)),
    )
    files.write_json(spark, files.join_path(folder, PARAMS), asdict(forecaster))


def load_model(spark: SparkSession, folder: str) -> SavedModel:
    """Load the model and category codes written by ``save_model``."""
    if not files.exists(spark, files.join_path(folder, PARAMS)):
        raise FileNotFoundError(f"There is no saved model in {folder}; train it first")
    model, codes = run_concurrently(
        spark,
        lambda: PipelineModel.load(files.join_path(folder, MODEL)),
        lambda: CategoryCodes.load(spark, files.join_path(folder, CODES)),
    )
    return SavedModel(model, codes)
