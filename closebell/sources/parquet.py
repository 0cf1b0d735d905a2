"""Read and write plain Parquet tables."""

import posixpath
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from closebell.functions.sql_text import quoted
from closebell.schemas import TABLE_SCHEMAS
from closebell.session import new_scratch_path, settings
from closebell.sources.files import OUTGOING, WHOLE_TABLE, FileSystem, staging_path

_NANOS_AS_LONG_SETTING = "spark.sql.legacy.parquet.nanosAsLong"
_ZONED_NANOS = "TIMESTAMP(NANOS,true)"
_LOCAL_NANOS = "TIMESTAMP(NANOS,false)"
_NANOSECOND_TYPES = {_ZONED_NANOS: "timestamp", _LOCAL_NANOS: "timestamp_ntz"}
_NANOS_TO_MICROS_SQL = "({0} - pmod({0}, 1000)) DIV 1000"

# Maps (stored Parquet type, target Spark type) to (read type, SQL conversion template).
_CONVERSIONS = {
    (_ZONED_NANOS, "timestamp"): (
        "bigint",
        f"timestamp_micros({_NANOS_TO_MICROS_SQL})",
    ),
    (_LOCAL_NANOS, "timestamp"): (
        "bigint",
        f"timestamp_micros({_NANOS_TO_MICROS_SQL})",
    ),
    (_LOCAL_NANOS, "timestamp_ntz"): (
        "bigint",
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * ({_NANOS_TO_MICROS_SQL})",
    ),
    ("DATE", "timestamp"): ("date", "timestamp_seconds(unix_date({0}) * 86400L)"),
    ("int64", "double"): ("bigint", "double({0})"),
}

# Spark's default, INT96, has no statistics for data skipping, and other tools read it as
# timezone-naive.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_scratch_cleanup: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = resolve_readable_path(spark, table_path(data_dir, name))
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    schema, conversions = plan_type_conversions(df)
    return (
        spark.read.schema(schema).parquet(path).withColumns(conversions)
        if conversions
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    return read_files(spark, [resolve_readable_path(spark, path)])


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files that share a schema, using their stored types.

    Spark does not support the nanosecond timestamps that pandas writes, so they are read as
    integers and converted to microsecond timestamps.
    """
    try:
        df = spark.read.parquet(*paths)
        if spark.conf.get(_NANOS_AS_LONG_SETTING).lower() != "true":
            return df
    except AnalysisException as error:
        if "TIMESTAMP(NANOS" not in str(error):
            raise
        with settings(spark, {_NANOS_AS_LONG_SETTING: "true"}):
            df = spark.read.parquet(*paths)
    schema, conversions = plan_type_conversions(df, _NANOSECOND_TYPES)
    return spark.read.schema(schema).parquet(*paths).withColumns(conversions)


def existing_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables with inferred schemas, skipping any missing from ``data_dir``."""
    fs = FileSystem(spark, data_dir)
    paths = {
        name: resolve_readable_path(spark, table_path(data_dir, name)) for name in names
    }
    return {
        name: read_files(spark, [path])
        for name, path in paths.items()
        if fs.exists(path)
    }


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its backup if an interrupted replacement left the table missing."""
    fs = FileSystem(spark, path)
    backup_path = f"{staging_path(path)}/{OUTGOING}/{WHOLE_TABLE}"
    return backup_path if not fs.exists(path) and fs.exists(backup_path) else path


def plan_type_conversions(
    df: DataFrame, type_overrides: Mapping[str, str] | None = None
) -> tuple[StructType, dict[str, Column]]:
    """Return a read schema for ``df``'s files and the expressions that convert to its types.

    pandas infers types from values, so it may store a timestamp as nanoseconds or a date, and a
    double as an integer. ``type_overrides`` maps stored Parquet types to target Spark types and
    takes precedence over ``df``'s schema.
    """
    files = df._jdf.inputFiles()
    stored_types = (
        FileSystem(df.sparkSession, files[0]).parquet_types(files[0])
        if len(files)
        else {}
    )
    schema, conversions = StructType(), {}
    for field in df.schema:
        stored_type = stored_types.get(field.name)
        target_type = (type_overrides or {}).get(
            stored_type, field.dataType.simpleString()
        )
        if (stored_type, target_type) in _CONVERSIONS:
            read_type, sql_template = _CONVERSIONS[stored_type, target_type]
            field = StructField(field.name, DataType.fromDDL(read_type))
            conversions[field.name] = F.expr(sql_template.format(quoted(field.name)))
        schema.add(field)
    return schema, conversions


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None, append: bool = False
) -> None:
    """Write a new Parquet table or append to one. Existing data is never overwritten."""
    with settings(df.sparkSession, _WRITE_SETTINGS):
        df.write.parquet(path, "append" if append else "errorifexists", partition_by)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics. The files are deleted when the enclosing ``scratch_scope`` exits or, without
    one, when the application ends.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "scratch")
    write_parquet(df, scratch_path)
    fs = FileSystem(spark, scratch_path)
    fs.discard_on_exit(scratch_path)
    if cleanup := _scratch_cleanup.get():
        cleanup.callback(fs.discard, scratch_path)
    materialized_df = spark.read.schema(df.schema).parquet(scratch_path)
    _scratch_folders[materialized_df] = scratch_path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read again."""
    for df in dfs:
        scratch_path = _scratch_folders.pop(df)
        FileSystem(df.sparkSession, scratch_path).discard(scratch_path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a DataFrame and compute the given SQL aggregates in the same job."""
    observation = Observation()
    metric_exprs = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    return materialize(df.observe(observation, *metric_exprs)), observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in the block. They must not be read afterwards."""
    with ExitStack() as cleanup:
        cleanup.callback(_scratch_cleanup.reset, _scratch_cleanup.set(cleanup))
        yield
