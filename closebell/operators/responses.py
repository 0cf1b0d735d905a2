"""Parse raw API responses into pages and records.

A response is *usable* if its status is 200 and its body is a JSON object whose ``data`` is an
array. Rows with the same ``response_id`` are duplicates. Jobs shuffle either the raw body or the
parsed fields they need, never both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.envelopes import (
    parse_data_records,
    is_json_object,
    string_struct_ddl,
)
from closebell.functions.evaluation import evaluate_once
from closebell.operators.ordering import first_per_key
from closebell.operators.skew import lookup_join
from closebell.schemas import BAR_COLUMNS

PAGE_KEY = ("request_id", "page_offset")

# Record schemas: bar fields only, all fields, or a placeholder when only counts are needed.
BAR_RECORD_TYPE = string_struct_ddl(BAR_COLUMNS)
MAP_RECORD_TYPE = "map<string, string>"
PLACEHOLDER_RECORD_TYPE = string_struct_ddl(["unused"])


def with_records(responses: DataFrame, record_type: str = BAR_RECORD_TYPE) -> DataFrame:
    """Add ``records``: the parsed ``data`` array, or null if the response is unusable."""
    records = F.when(F.expr("status = 200"), parse_data_records("body", record_type))
    return responses.withColumn("records", evaluate_once(records))


def with_record_count(responses: DataFrame) -> DataFrame:
    """Add ``record_count``, which is null unless the response is usable."""
    parsed = with_records(responses, PLACEHOLDER_RECORD_TYPE)
    return parsed.withColumn("record_count", F.array_size("records")).drop("records")


def failure_reason() -> Column:
    """Return an expression that classifies why an unusable response failed."""
    return (
        F.when(F.isnull("status"), "no_answer")
        .when(F.expr("status != 200"), "bad_status")
        .when(is_json_object("body"), "no_data")
        .otherwise("bad_body")
    )


def filter_to_known_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Keep responses whose ``request_id`` exists in ``requests``.

    Unknown requests are identified by ID alone. They are usually few, so no bodies are shuffled.
    """
    unknown_ids = (
        responses.select("request_id")
        .distinct()
        .join(requests, "request_id", "left_anti")
    )
    return lookup_join(responses, unknown_ids, ["request_id"], "left_anti")


def deduplicate_responses(
    responses: DataFrame, order: Column | str = "response_id"
) -> DataFrame:
    """Keep one row per ``response_id``, the first in ``order``."""
    return first_per_key(responses, ["response_id"], [order])


def parse_usable_responses(
    responses: DataFrame, record_type: str = BAR_RECORD_TYPE
) -> DataFrame:
    """Return deduplicated usable responses, with ``body`` replaced by parsed ``records``.

    Parsed records are larger than their JSON text, so they are built after the deduplication
    shuffle. Beforehand they are only counted, so a malformed duplicate cannot replace a valid one.
    """
    ok_responses = with_record_count(responses.where("status = 200"))
    deduplicated = deduplicate_responses(
        ok_responses, order=F.isnull("record_count")
    ).drop("record_count")
    return _parse_and_filter_usable(deduplicated, record_type)


def select_first_response_per_page(
    responses: DataFrame, record_type: str = BAR_RECORD_TYPE
) -> DataFrame:
    """Select the usable response with the lowest ID for each request and offset."""
    return first_per_key(
        _parse_and_filter_usable(responses, record_type), PAGE_KEY, ["response_id"]
    )


def _parse_and_filter_usable(responses: DataFrame, record_type: str) -> DataFrame:
    parsed = with_records(responses.where("status = 200"), record_type)
    return parsed.where("records IS NOT NULL").drop("body")


def explode_records(pages: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode ``records`` into one row per non-null ``record``, with its index as ``record_no``."""
    exploded = pages.selectExpr(
        *keep_columns, "posexplode(records) AS (record_no, record)"
    )
    return exploded.where("record IS NOT NULL")
