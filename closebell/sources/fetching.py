"""Run API requests in parallel and land the raw responses."""

import math
from collections.abc import Iterator
from time import monotonic

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebell.schemas import TABLE_SCHEMAS
from closebell.session import settings
from closebell.sources import service
from closebell.sources.files import FileSystem
from closebell.sources.parquet import (
    materialize,
    materialize_with_metrics,
    write_parquet,
)

# Pickle the client module by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(service)

_BATCH_SIZE_PER_CONNECTION = 32

# Each batch is a Spark job. It should be long enough to amortize job overhead, yet cheap to retry.
_TARGET_BATCH_SECONDS = 30
_MAX_BATCH_GROWTH = 4

# Small row groups bound reader memory: readers load thousands of rows at once regardless of body
# size, but never more than one row group.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 * 1024 * 1024)}


def land_responses(
    requests_df: DataFrame,
    pager: service.Pager,
    path: str,
    connections: int | None = None,
    wave_size: int | None = None,
) -> DataFrame:
    """Send requests, append all attempts to the response table at ``path`` and return the new rows.

    ``requests_df`` has the ``eod_requests`` schema, plus an optional starting ``page_offset``.
    Requests with no symbols or an empty date range are skipped. ``connections`` limits concurrent
    API calls and defaults to one per core.

    Responses are written before they are read, so downstream recomputation cannot repeat an API
    call. They are committed in batches: a crash repeats at most one batch, and a lost executor
    repeats only its share of one. Each batch has about ``wave_size`` requests. By default the first
    batch is small, and each later one is sized to take about 30 seconds at the previous batch's
    throughput, but is never smaller than the first.
    """
    spark = requests_df.sparkSession
    schema = StructType.fromDDL(TABLE_SCHEMAS["eod_responses"])
    first_id = 0
    if FileSystem(spark, path).exists(path):
        existing_df = spark.read.schema(schema).parquet(path)
        first_id = existing_df.selectExpr("coalesce(max(response_id) + 1, 0)").first()[
            0
        ]

    attempt_schema = StructType(
        [field for field in schema if field.name != "response_id"]
    )
    arrow_schema = to_arrow_schema(attempt_schema)

    def fetch_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for request in record_batch.to_pylist():
                for attempt in pager.fetch(request):
                    row = {"request_id": request["request_id"], **attempt._asdict()}
                    yield pa.RecordBatch.from_pylist([row], arrow_schema)

    connections = connections or spark.sparkContext.defaultParallelism
    bucket_size = wave_size or _BATCH_SIZE_PER_CONNECTION * connections
    next_id = first_id
    for batch_df in _iter_fetch_batches(
        _prepare_calls(requests_df), bucket_size, paced=not wave_size
    ):
        observation = Observation()
        attempts_df = (
            batch_df.repartition(connections, "request_id")
            .mapInArrow(fetch_partition, attempt_schema)
            .select(
                (F.monotonically_increasing_id() + next_id).alias("response_id"), "*"
            )
            .observe(
                observation,
                F.expr(f"coalesce(max(response_id) + 1, {next_id}) AS next_id"),
            )
        )
        with settings(spark, _SMALL_ROW_GROUP_OPTIONS):
            write_parquet(attempts_df, path, append=True)
        next_id = observation.get["next_id"]
    return (
        spark.read.schema(schema).parquet(path).where(F.col("response_id") >= first_id)
    )


def _iter_fetch_batches(
    calls_df: DataFrame, bucket_size: int, paced: bool
) -> Iterator[DataFrame]:
    """Hash calls into buckets of about ``bucket_size`` rows and yield each in exactly one batch.

    A batch is one bucket or, if ``paced``, as many as fit the target duration, based on how long
    the caller took to process the previous batch. Rows are stored sorted by bucket, so each batch's
    scan can skip the other buckets.
    """
    calls_df, metrics = materialize_with_metrics(calls_df, count="count(*)")
    num_buckets = max(math.ceil(metrics["count"] / bucket_size), 1)
    calls_df = calls_df.withColumn(
        "lot", F.pmod(F.xxhash64("request_id"), F.lit(num_buckets))
    )
    if num_buckets > 1:
        calls_df = materialize(calls_df.sort("lot"))
    offset, buckets_per_batch = 0, 1
    while offset < num_buckets:
        start_time = monotonic()
        yield calls_df.where(
            F.col("lot").between(offset, offset + buckets_per_batch - 1)
        ).drop("lot")
        offset += buckets_per_batch
        if paced:
            growth = min(
                _TARGET_BATCH_SECONDS / (monotonic() - start_time), _MAX_BATCH_GROWTH
            )
            buckets_per_batch = max(int(buckets_per_batch * growth), 1)


def _prepare_calls(requests_df: DataFrame) -> DataFrame:
    return requests_df.selectExpr(
        "request_id",
        "array_join(array_distinct(symbols), ',') AS symbols",
        "date_from",
        "date_to",
        "page_limit",
        "page_offset" if "page_offset" in requests_df.columns else "0 AS page_offset",
    ).where("symbols != '' AND date_from <= date_to")
