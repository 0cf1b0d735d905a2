"""Save and load model parameters as JSON on any file system that Spark can write to."""

import dataclasses
import json
import posixpath

from pyspark.sql import SparkSession

from closebell.sources.files import FileSystem
from closebell.sources.publishing import publish_folder

_FILE_NAME = "model.json"


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a dataclass model as JSON in the directory ``path``."""
    model_json = json.dumps(dataclasses.asdict(model), indent=2)
    fs = FileSystem(spark, path)
    publish_folder(
        spark,
        path,
        lambda staging_dir: fs.write_text(
            posixpath.join(staging_dir, _FILE_NAME), model_json
        ),
    )


def load_model[Model](
    spark: SparkSession, model_class: type[Model], path: str
) -> Model:
    """Load a model written by ``save_model`` as an instance of ``model_class``."""
    model_json = (
        spark.read.text(posixpath.join(path, _FILE_NAME), wholetext=True).first().value
    )
    return model_class(**json.loads(model_json))
