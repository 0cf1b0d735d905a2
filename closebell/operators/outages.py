"""Detect price service outages. Rows with the same ``response_id`` are counted once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import shift_timestamp
from closebell.operators.skew import lookup_join
from closebell.operators.stacking import union_tables

RESPONSE_TIMEOUT = timedelta(hours=1)
BURST_GAP = timedelta(minutes=10)


def request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each request's attempts within ``RESPONSE_TIMEOUT`` and report if any returned 200."""
    requests = requests.select("request_id", "requested_at").distinct()
    attempts = responses.select("request_id", "response_id", "fetched_at", "status")
    deadline = shift_timestamp("requested_at", RESPONSE_TIMEOUT)
    is_within_timeout = F.col("fetched_at").between(F.col("requested_at"), deadline)
    matches = lookup_join(attempts, requests, ["request_id"]).where(is_within_timeout)
    return (
        union_tables([matches, requests])
        .groupBy("request_id", "requested_at")
        .agg(
            F.expr("count(DISTINCT response_id) AS attempts"),
            F.expr("min(IF(status = 200, fetched_at, NULL)) AS first_ok_at"),
        )
        .selectExpr(
            "*",
            """CASE WHEN first_ok_at IS NOT NULL THEN 'answered'
                    WHEN attempts > 0 THEN 'failed'
                    ELSE 'silent' END AS outcome""",
        )
    )


def failure_bursts(failures: DataFrame) -> DataFrame:
    """Sessionize failures by status into bursts with gaps of at most ``BURST_GAP``.

    Failures are bucketed into time slots of that length. All failures in a slot belong to the same
    burst, so only the slots need sorting, and their number is bounded by the time range.
    """
    failures = failures.withColumn("slot", _time_slot("fetched_at"))
    window = Window.partitionBy("status").orderBy("slot")
    is_same_burst = F.col("first") <= F.lag(shift_timestamp("last", BURST_GAP)).over(
        window
    )
    bursts = (
        failures.groupBy("status", "slot")
        .agg(F.expr("min(fetched_at) AS first"), F.expr("max(fetched_at) AS last"))
        .withColumn("start", F.when(is_same_burst, None).otherwise(F.col("first")))
        .select("status", "slot", F.max("start").over(window).alias("started_at"))
    )
    return (
        lookup_join(failures, bursts, ["status", "slot"])
        .groupBy("status", "started_at")
        .agg(
            F.expr("max(fetched_at) AS ended_at"),
            F.expr("count(DISTINCT response_id) AS failures"),
            F.expr("count(DISTINCT request_id) AS requests"),
        )
    )


def explode_burst_slots(bursts: DataFrame) -> DataFrame:
    """Explode each burst into one row per ``slot``, with the slot's start as ``fetched_at``."""
    slots = F.sequence(_time_slot("started_at"), _time_slot("ended_at"))
    exploded = bursts.withColumn("slot", F.explode(slots))
    return exploded.withColumn(
        "fetched_at", F.timestamp_seconds(F.col("slot") * BURST_GAP.seconds)
    )


def find_affected_bursts(bursts: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the bursts within ``BURST_GAP`` of any of the ``failures`` with the same status."""
    ranges = (
        failures.groupBy("status", _time_slot("fetched_at").alias("slot"))
        .agg(F.expr("min(fetched_at) AS first"), F.expr("max(fetched_at) AS last"))
        .withColumn("near", F.expr("explode(sequence(slot - 1, slot + 1))"))
        .selectExpr("status AS failed", "near", "first", "last")
    )
    join_condition = F.expr("status <=> failed AND slot = near")
    join_condition &= F.col("last") >= shift_timestamp("started_at", -BURST_GAP)
    join_condition &= F.col("first") <= shift_timestamp("ended_at", BURST_GAP)
    return (
        explode_burst_slots(bursts)
        .join(ranges, join_condition, "left_semi")
        .select(bursts.columns)
        .distinct()
    )


def filter_failures_in_bursts(bursts: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the failures in the slots of ``bursts``. Bursts of one status never share a slot."""
    slots = explode_burst_slots(bursts).select("status", "slot")
    bucketed = failures.withColumn("slot", _time_slot("fetched_at"))
    return lookup_join(bucketed, slots, ["status", "slot"], "left_semi").drop("slot")


def _time_slot(timestamp_col: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / BURST_GAP.seconds)
