"""Parse and validate a batch of responses into bars, quarantined records and failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from closebell.functions.dates import instant, written_day
from closebell.functions.numbers import parse_number
from closebell.operators.bars import IngestError
from closebell.operators.responses import (
    MAP_RECORD_TYPE,
    PAGE_KEY,
    failure_reason,
    select_first_response_per_page,
    explode_records,
    with_records,
)
from closebell.operators.skew import lookup_join
from closebell.operators.stacking import union_tables
from closebell.schemas import BAR_COLUMNS, BAR_VALUES
from closebell.sources.parquet import materialize

LINEAGE_COLUMNS = ("response_id", "record_no")

_RESPONSE_COLUMNS = ("response_id", *PAGE_KEY, "fetched_at", "status", "body", "reason")


class ParsedResponses:
    """Responses parsed once and materialized to shared scratch storage, which backs every output.

    Usable responses are deduplicated on the ``once_per`` columns, keeping the lowest response id.
    Records with a malformed date are quarantined, as are records with a missing date unless
    ``keep_undated`` is set.
    """

    def __init__(
        self,
        responses: DataFrame,
        once_per: Sequence[str] = PAGE_KEY,
        keep_undated: bool = True,
    ):
        self._source = responses
        undated_condition = "coalesce(date, '') = ''" if keep_undated else "false"
        self._accepted = F.expr(f"instant IS NOT NULL OR {undated_condition}")
        self._rows = materialize(_flatten_records(_parse_responses(responses)))
        # Deduplicate using ids to avoid shuffling page contents. Each failure gets its own group.
        keys = [*once_per, "failure_id"]
        first = F.expr("min(struct(response_id, row_id AS taken, holds.*)) AS first")
        groups = (
            self._rows.where("leads")
            .groupBy(keys)
            .agg(first, F.count("*").alias("entries"))
        )
        observation = Observation()
        groups = groups.observe(
            observation,
            F.expr("count(*) AS responses"),
            F.expr("count(failure_id) AS failures"),
            F.expr("coalesce(sum(first.records), 0) AS records"),
            F.expr("count_if(entries > 1) AS contested"),
            *(F.expr(f"count_if(first.{name}) AS {name}") for name in BAR_COLUMNS),
        )
        duplicate_groups = materialize(
            groups.where("entries > 1").select(*keys, "first.taken")
        )
        self._counts = observation.get
        if self._counts["contested"]:
            joined = lookup_join(self._rows, duplicate_groups, keys, "left")
            self._rows = joined.where("taken IS NULL OR taken = row_id")

    @property
    def response_count(self) -> int:
        return self._counts["responses"]

    @property
    def failure_count(self) -> int:
        return self._counts["failures"]

    @property
    def record_count(self) -> int:
        return self._counts["records"]

    def responses(self) -> DataFrame:
        """Return the deduplicated responses. Failed ones have a ``reason`` and their full body."""
        return self._rows.where("leads").select(*_RESPONSE_COLUMNS)

    def failed_responses(self) -> DataFrame:
        return self.responses().where("reason IS NOT NULL")

    def bars(self, calendar_dates: bool = False) -> DataFrame:
        """Return one bar per accepted record, with ``LINEAGE_COLUMNS`` first. Duplicates are kept.

        ``date`` is a timestamp or, with ``calendar_dates``, the date as written in the raw string.
        """
        date_col = written_day("date") if calendar_dates else F.col("instant")
        accepted = self._rows.where("is_record").where(self._accepted)
        return accepted.withColumn("date", date_col).select(
            *LINEAGE_COLUMNS, *BAR_COLUMNS
        )

    def quarantined_records(self) -> DataFrame:
        """Return the rejected records, with ``date`` as the raw string."""
        return (
            self._rows.where("is_record")
            .where(~self._accepted)
            .select(*LINEAGE_COLUMNS, *BAR_COLUMNS)
        )

    def require_bar_fields(self) -> None:
        """Raise if there are no records, or if a bar field is missing from all of them."""
        if not self.record_count:
            raise IngestError("The responses hold no records")
        all_null_fields = {name for name in BAR_COLUMNS if not self._counts[name]}
        if all_null_fields and (
            missing := all_null_fields - self._fields_sent(all_null_fields)
        ):
            raise IngestError(f"No record has the fields {', '.join(sorted(missing))}")

    def _fields_sent(self, names: set[str]) -> set[str]:
        """Return the ``names`` present in the raw bodies, which alone distinguish null from missing."""
        records = explode_records(
            select_first_response_per_page(self._source, MAP_RECORD_TYPE), []
        )
        fields = records.selectExpr("explode(map_keys(record)) AS field")
        return {
            row.field
            for row in fields.where(F.col("field").isin(names)).distinct().collect()
        }

    def require_no_losses(self, expected_first_pages: DataFrame) -> None:
        """Raise if an expected or attempted page has no usable response, or a date is unparseable."""
        required = union_tables(
            [self.failed_responses(), expected_first_pages.select(*PAGE_KEY)]
        )
        succeeded = (
            self.responses().where("reason IS NULL").select(*PAGE_KEY).distinct()
        )
        missing_pages = lookup_join(required, succeeded, PAGE_KEY, "left_anti")
        if page := missing_pages.orderBy(*PAGE_KEY, F.desc("response_id")).first():
            raise IngestError(
                f"No usable response for request {page.request_id} at offset {page.page_offset}: "
                f"status {page.status}, body {page.body!r}"
            )
        if record := self.quarantined_records().first():
            raise IngestError(
                f"Unreadable date {record.date!r} in response {record.response_id}"
            )


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each usable body with parsed ``records``, their count and per-field non-null flags."""
    is_failed = F.isnull("records")
    non_null_flags = ", ".join(
        f"exists(records, r -> r.{name} IS NOT NULL) {name}" for name in BAR_COLUMNS
    )
    return with_records(responses).withColumns(
        {
            "row_id": F.monotonically_increasing_id(),
            "reason": F.when(is_failed, failure_reason()),
            "body": F.when(is_failed, F.col("body")),
            "failure_id": F.when(is_failed, F.col("response_id")),
            "holds": F.expr(
                f"struct(array_size(array_compact(records)) AS records, {non_null_flags})"
            ),
        }
    )


def _flatten_records(parsed: DataFrame) -> DataFrame:
    """Explode records into typed rows. ``leads`` flags one row per response, even an empty one."""
    parent_columns = ("row_id", *_RESPONSE_COLUMNS, "failure_id", "holds")
    return (
        parsed.selectExpr(
            *parent_columns, "posexplode_outer(records) AS (record_no, record)"
        )
        .selectExpr(
            *parent_columns,
            "coalesce(record_no, 0) = 0 AS leads",
            "record IS NOT NULL AS is_record",
            "record_no",
            "record.*",
        )
        .withColumns({name: parse_number(name) for name in BAR_VALUES})
        .withColumn("instant", instant("date"))
    )
