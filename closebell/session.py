"""Spark session setup, temporary config overrides and shared scratch space."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Required for adaptive execution to detect skewed blocks above 2000 shuffle partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Response bodies can be hundreds of kilobytes, so read fewer rows than the default 4096.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Avoid recompiling the dozens of plans that a stream reruns in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "closebell") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which do not affect results."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    return posixpath.join(_get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closebell-"))
    return sc.getCheckpointDir()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
