"""Resolve WARC "not modified" revisit records into full responses.

When a server answers a conditional request with 304, a crawler stores a revisit record without a
body. Its content is that of the latest earlier full response for the URL, provided that their
validators match (RFC 9111, section 4.3.4).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.warc import canonical_url, get_header
from closebell.operators.ordered_groups import OrderedGroups, running_max
from closebell.operators.skew import HotKeys
from closebell.sources.parquet import materialize

# The headers that a 304 may update. None of them describes the stored bytes or the connection.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_IS_FULL_RESPONSE = "warc_type = 'response' AND status = 200"
_IS_REVISIT = """
    warc_type = 'revisit' AND endswith(profile, '/server-not-modified')
    OR status = 304 AND warc_type IN ('revisit', 'response')"""


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Resolve every not-modified revisit in records with the ``warc.parse_records`` schema.

    Returns each revisit's ``record_id``, ``url``, ``canonical_url`` and ``captured_at``; the
    ``response_id`` and ``response_at`` of the latest strictly earlier response with status 200; and
    an ``outcome``:

    - ``resolved``: the ETags match, or the Last-Modified dates match if the revisit has no ETag.
      Payload digests must also match, and are sufficient if the revisit has no other validator.
    - ``validator_mismatch``: the revisit refers to a different version than that response.
    - ``no_validator``: there is no validator to identify the version.
    - ``no_earlier_response``: none exists, or the revisit has no timestamp or no absolute URL.

    ``headers`` and ``payload`` are set only for resolved revisits. They come from the response,
    regardless of size, with any ``updatable_headers`` on the revisit overriding the stored values.

    Timestamp ties between responses are broken by highest id, and responses with the same URL,
    timestamp and id are deduplicated. Duplicate revisits are each resolved. Empty input produces
    empty output, and extra columns are ignored.
    """
    records = records.selectExpr(
        "struct(captured_at AS at, record_id AS id) AS capture",
        "url",
        f"ifnull({_IS_FULL_RESPONSE}, false) AS is_full",
        f"ifnull({_IS_REVISIT}, false) AS is_revisit",
        "struct(ifnull(headers, array()) AS headers, payload_digest AS digest) AS message",
        "payload",
    ).withColumn("canonical_url", canonical_url(F.col("url")))
    joined = _attach_responses(_with_latest_response(records), records.where("is_full"))
    joined = joined.withColumn(
        "outcome", _classify_revisit(F.col("message"), F.col("stored"))
    )

    is_resolved = F.col("outcome") == "resolved"
    headers = _merge_headers(
        F.col("stored.headers"), F.col("message.headers"), updatable_headers
    )
    return joined.select(
        F.col("capture.id").alias("record_id"),
        "url",
        "canonical_url",
        F.col("capture.at").alias("captured_at"),
        F.col("latest.id").alias("response_id"),
        F.col("latest.at").alias("response_at"),
        "outcome",
        F.when(is_resolved, headers).alias("headers"),
        F.when(is_resolved, F.col("payload")).alias("payload"),
    )


def _with_latest_response(records: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier response, without carrying payloads.

    Frequently crawled URLs are split into time ranges to mitigate skew.
    """
    metadata = records.withColumn(
        "message", F.expr("IF(is_revisit, message, NULL)")
    ).drop("payload")
    events = (
        materialize(metadata)
        .where("is_full OR is_revisit")
        .selectExpr("*", "capture.*")
    )
    valid_capture = F.expr(
        "IF(is_full AND at IS NOT NULL AND canonical_url IS NOT NULL, capture, NULL)"
    )
    # Revisits sort before responses with the same timestamp, so only strictly earlier ones match.
    history = OrderedGroups.of(events, ["canonical_url"], ["at", "is_full", "id"])
    revisits = (
        history.with_columns(latest=running_max(valid_capture))
        .where("is_revisit")
        .rows()
    )
    return materialize(
        revisits.select("capture", "url", "canonical_url", "message", "latest")
    )


def _attach_responses(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Join in the ``stored`` message and ``payload``. This is the only time they are shuffled."""

    def with_join_keys(df: DataFrame, capture_col: str) -> DataFrame:
        return df.selectExpr(
            "*", f"{capture_col}.at AS at", f"ifnull({capture_col}.id, '') AS id"
        )

    revisits = with_join_keys(revisits, "latest")
    keys = ["canonical_url", "at", "id"]
    responses = with_join_keys(responses, "capture").selectExpr(
        *keys, "message AS stored", "payload"
    )
    if hot_keys := HotKeys.find(revisits, keys):
        revisits = revisits.withColumn("salt", hot_keys.one_salt(keys))
        responses = responses.withColumn("salt", hot_keys.every_salt(keys))
        keys = [*keys, "salt"]
    return revisits.join(responses.dropDuplicates(keys).hint("merge"), keys, "left")


def _classify_revisit(revisit: Column, stored: Column) -> Column:
    def get_header_pair(name: str) -> tuple[Column, Column]:
        return get_header(revisit["headers"], name), get_header(stored["headers"], name)

    (etag, stored_etag), (modified, stored_modified) = get_header_pair(
        "etag"
    ), get_header_pair("last-modified")
    # A strong ETag matches only the same strong ETag; a weak ETag matches either form.
    etag_matches = etag.isin(
        stored_etag, F.concat(F.lit("W/"), stored_etag)
    ).eqNullSafe(True)
    validators_match = F.least(
        F.when(etag.isNotNull(), etag_matches).when(
            modified.isNotNull(), modified.eqNullSafe(stored_modified)
        ),
        revisit["digest"] == stored["digest"],
    )
    outcome_map = F.expr("map(true, 'resolved', false, 'validator_mismatch')")
    outcome = F.ifnull(outcome_map[validators_match], F.lit("no_validator"))
    return F.when(stored.isNull(), "no_earlier_response").otherwise(outcome)


def _merge_headers(
    stored: Column, updates: Column, updatable_headers: Sequence[str]
) -> Column:
    def is_updatable(header: Column) -> Column:
        return (
            F.lower(header["name"])
            .isin([name.lower() for name in updatable_headers])
            .eqNullSafe(True)
        )

    def is_replaced(old: Column) -> Column:
        has_update = F.exists(
            updates, lambda new: F.lower(new["name"]) == F.lower(old["name"])
        )
        return is_updatable(old) & has_update.eqNullSafe(True)

    return F.concat(
        F.filter(stored, lambda old: ~is_replaced(old)), F.filter(updates, is_updatable)
    )
