"""Incrementally load responses into a bar table, processing each ``response_id`` exactly once."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.intake import ParsedResponses
from closebell.operators.skew import lookup_join
from closebell.operators.stacking import union_tables
from closebell.schemas import BAR_SCHEMA, RAW_BAR_SCHEMA, TABLE_SCHEMAS
from closebell.sources.parquet import materialize
from closebell.sources.partitioned import BatchLog

_LINEAGE_SCHEMA = "response_id bigint, record_no int"


class ResponseLoader:
    """Loader for the ``bars``, ``quarantine``, ``failed`` and ``ledger`` tables under ``root``.

    A load writes the first three under the next batch id, then commits by writing the ledger.
    Readers see only committed batches. If a load fails before committing, the next one reuses its
    batch id and overwrites it.

    Records with a malformed date are quarantined, as are undated ones unless ``keep_undated``.
    """

    def __init__(self, spark: SparkSession, root: str, keep_undated: bool = False):
        def open_log(name: str, schema: str) -> BatchLog:
            return BatchLog(spark, posixpath.join(root, name), schema)

        self._keep_undated = keep_undated
        self._bars = open_log("bars", f"{_LINEAGE_SCHEMA}, {BAR_SCHEMA}")
        self._quarantine = open_log(
            "quarantine", f"{_LINEAGE_SCHEMA}, {RAW_BAR_SCHEMA}"
        )
        self._failed = open_log(
            "failed", f"{TABLE_SCHEMAS['eod_responses']}, reason string"
        )
        self._ledger = open_log(
            "ledger", "response_id bigint, request_id bigint, usable boolean"
        )

    def load(self, responses: DataFrame) -> None:
        """Load the responses that are not yet in the ledger. A no-op if there are none."""
        if (ledger_entries := self.write(responses)) is not None:
            self.record(ledger_entries)

    def write(self, responses: DataFrame) -> DataFrame | None:
        """Stage a batch and return its ledger entries for ``record``, or None if nothing is new."""
        batch_id = self._ledger.next_batch_id()
        pending = self._unseen(responses) if batch_id else responses
        parsed = ParsedResponses(
            pending, once_per=["response_id"], keep_undated=self._keep_undated
        )
        if not parsed.response_count:
            return None
        self._bars.write(parsed.bars(), batch_id)
        self._quarantine.write(parsed.quarantined_records(), batch_id)
        self._failed.write(parsed.failed_responses(), batch_id)
        return parsed.responses().selectExpr(
            "response_id", "request_id", "reason IS NULL AS usable"
        )

    def record(self, ledger_entries: DataFrame) -> None:
        """Commit the staged batch to the ledger, making it visible to readers."""
        self._ledger.write(ledger_entries, self._ledger.next_batch_id())

    def bars(self) -> DataFrame:
        return self._bars.read(before=self._ledger.next_batch_id())

    def quarantined_records(self) -> DataFrame:
        return self._quarantine.read(before=self._ledger.next_batch_id())

    def failed_responses(self) -> DataFrame:
        return self._failed.read(before=self._ledger.next_batch_id())

    def summary(self) -> DataFrame:
        """Return the bar count, quarantined record count and date range per usable response."""
        usable = self._ledger.read().where("usable").select("response_id", "request_id")
        bars = self.bars().selectExpr("response_id", "date", "true AS is_bar")
        quarantined = self.quarantined_records().selectExpr(
            "response_id", "false AS is_bar"
        )
        combined = union_tables([usable, bars, quarantined])
        return combined.groupBy("response_id").agg(
            F.expr("max(request_id) AS request_id"),
            F.expr("count_if(is_bar) AS bars"),
            F.expr("count_if(NOT is_bar) AS quarantined"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
        )

    def _unseen(self, responses: DataFrame) -> DataFrame:
        """Return the responses that are not in the ledger.

        Only ids are compared at first. They mostly increase, so a lower bound prunes most old files.
        """
        ids = responses.select("response_id")
        recent_entries = self._ledger.read().where(
            F.col("response_id") >= _min_response_id(ids)
        )
        new_ids = materialize(
            ids.distinct().join(recent_entries, "response_id", "left_anti")
        )
        candidates = responses.where(F.col("response_id") >= _min_response_id(new_ids))
        return lookup_join(candidates, new_ids, ["response_id"], "left_semi")


def _min_response_id(ids: DataFrame) -> int | None:
    return ids.agg(F.min("response_id")).first()[0]
