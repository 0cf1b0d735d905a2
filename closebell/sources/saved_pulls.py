"""Read bar files written by single-machine scripts, each with its own inferred schema."""

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.bars import IngestError, to_bars
from closebell.operators.stacking import union_tables
from closebell.schemas import BAR_SCHEMA
from closebell.session import create_local_df
from closebell.sources.files import escape_glob_path
from closebell.sources.parquet import read_files

# Maps the data type of a file's date column to its layout name.
LAYOUTS = {"timestamp": "zoned", "timestamp_ntz": "zoneless", "date": "calendar"}


def read_saved_pulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files into the standard bar schema, tagging each row with its file's ``layout``.

    Files with the same schema share one scan, and columns are matched by name.
    """
    dfs = [create_local_df(spark, [], f"{BAR_SCHEMA}, layout string")]
    for paths in _group_files_by_schema(spark, str(input_dir)):
        raw_df = read_files(spark, paths)
        if not (layout := LAYOUTS.get(dict(raw_df.dtypes).get("date"))):
            raise IngestError(
                f"{paths[0]} has no date column of instants, times or days"
            )
        dfs.append(to_bars(raw_df).withColumn("layout", F.lit(layout)))
    return union_tables(dfs)


def _group_files_by_schema(spark: SparkSession, input_dir: str) -> list[list[str]]:
    """Group file paths by schema. Footers are read on executors since there may be millions."""

    def extract_schemas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = (
                pq.read_schema(pa.BufferReader(footer.as_py()))
                for footer in batch["footer"]
            )
            schema_strings = [
                str(list(zip(schema.names, map(str, schema.types))))
                for schema in schemas
            ]
            yield pa.record_batch({"path": batch["path"], "schema": schema_strings})

    # A Parquet file ends with the footer, its 4-byte little-endian length, and the magic bytes.
    length_hex_expr = " || ".join(
        f"hex(substring(content, {-offset}, 1))" for offset in range(5, 9)
    )
    footer_expr = (
        f"substring(content, -8 - int(conv({length_hex_expr}, 16, 10))) AS footer"
    )
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    files_df = files_df.selectExpr("_metadata.file_path AS path", footer_expr)
    files_by_schema = files_df.mapInArrow(
        extract_schemas, "path string, schema string"
    ).groupBy("schema")
    path_groups = files_by_schema.agg(F.collect_list("path")).collect()
    return [
        [escape_glob_path(unquote(path)) for path in paths] for _, paths in path_groups
    ]
