"""Load JSON records and saved response bodies into DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebell.functions.evaluation import evaluate_once
from closebell.functions.sql_text import quoted
from closebell.session import create_local_df
from closebell.sources.parquet import materialize


def read_records(
    spark: SparkSession, path: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Read JSON Lines files into a DataFrame with one column per key present in any record.

    If ``keys`` is given, only those are extracted, matched case-sensitively. Values are read as
    strings so that columns mixing quoted and unquoted numbers lose no data. Any non-blank line that
    is not a JSON object fails the job.
    """
    parsed_col = F.from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    lines_df = spark.read.text(path).where(F.col("value").rlike(r"\S"))
    records_df = lines_df.select(evaluate_once(parsed_col).alias("record"))
    if keys is None:
        keys_df = records_df.selectExpr("explode(map_keys(record))").distinct()
        keys = sorted(key for (key,) in keys_df.collect())
    if not keys:
        return records_df.select()
    observation = Observation()
    is_present = F.array(
        *(F.bool_or(F.map_contains_key("record", key)) for key in keys)
    )
    values = (F.col("record")[key].alias(f"_{i}") for i, key in enumerate(keys))
    df = materialize(
        records_df.observe(observation, is_present.alias("is_sent")).select(*values)
    )
    present_keys = {
        f"_{i}": key for i, key in enumerate(keys) if observation.get["is_sent"][i]
    }
    return df.select(*present_keys).toDF(*present_keys.values())


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Convert a few in-memory records to a DataFrame of string columns, like ``read_records``."""
    keys = list(dict.fromkeys(key for record in records for key in record))
    rows = (
        [None if x is None else str(x) for x in map(record.get, keys)]
        for record in records
    )
    return create_local_df(
        spark, rows, ", ".join(f"{quoted(key)} string" for key in keys)
    )


def read_saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read saved response bodies into a response table, treating each file as one request."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        "xxhash64(_metadata.file_path) AS request_id",
        "0 AS page_offset",
        "_metadata.file_modification_time AS fetched_at",
        "200 AS status",
        "value AS body",
    )
