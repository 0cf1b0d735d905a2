"""Merge and reconcile bar tables. Stored rows may contain duplicates or null keys."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import truncate_to_utc_day
from closebell.operators.bars import HAS_KEY, is_in_date_range
from closebell.operators.skew import lookup_join
from closebell.operators.stacking import union_tables
from closebell.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES


def upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, which must be unique per key, replacing all matching ``target`` rows.

    ``action`` marks each row as ``kept``, ``updated`` or ``inserted``. Columns that exist only in
    ``updates`` are null in the ``kept`` rows.
    """
    keys = updates.select(*BAR_KEY)
    unchanged = lookup_join(target, keys, BAR_KEY, "left_anti").withColumn(
        "action", F.lit("kept")
    )
    matched = lookup_join(
        target.select(*BAR_KEY), keys, BAR_KEY, "left_semi"
    ).distinct()
    merged = updates.join(
        matched.withColumn("action", F.lit("updated")), list(BAR_KEY), "left"
    )
    return union_tables([merged.fillna({"action": "inserted"}), unchanged])


def compute_daily_digests(bars: DataFrame) -> DataFrame:
    """Compute a change-detection ``digest`` per UTC day, with ``date`` truncated to midnight."""
    # xxhash64 skips nulls, so the null mask has to be hashed as well.
    row_hash = F.xxhash64(*BAR_COLUMNS, *map(F.isnull, BAR_COLUMNS)).cast("decimal(20)")
    return bars.groupBy(truncate_to_utc_day("date").alias("date")).agg(
        F.sum(row_hash).alias("digest")
    )


def replace_range(
    target: DataFrame, updates: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """For each symbol in ``updates``, overwrite its ``target`` rows from ``start`` to ``end``."""
    symbols = updates.groupBy("symbol").agg(F.expr("true AS refreshed"))
    is_stale = is_in_date_range(start, end) & F.col("refreshed")
    unchanged = lookup_join(target, symbols, ["symbol"], "left").where(
        ~is_stale.eqNullSafe(True)
    )
    return unchanged.drop("refreshed").unionByName(updates)


def find_missing_bars(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return distinct ``source`` bars whose key is not in ``target``, keeping conflicting versions."""
    existing_keys = target.select(*BAR_KEY).distinct()
    return lookup_join(
        source.where(HAS_KEY), existing_keys, BAR_KEY, "left_anti"
    ).distinct()


def reconcile(archive: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the keys whose sets of values differ between the two tables.

    Each symbol is compared only over the date range that the archive covers. NaN is treated as
    null, and exact duplicates do not count as a mismatch.
    """
    archive = archive.where(HAS_KEY)
    ranges = archive.groupBy("symbol").agg(
        F.expr("min(date) AS first_date"), F.expr("max(date) AS last_date")
    )
    in_range = lookup_join(bars, ranges, ["symbol"]).where(
        "date BETWEEN first_date AND last_date"
    )
    compare_exprs = [
        *BAR_KEY,
        *(f"nanvl({name}, NULL) AS {name}" for name in BAR_VALUES),
    ]
    return (
        archive.selectExpr(*compare_exprs, "true AS archived")
        .unionByName(in_range.selectExpr(*compare_exprs, "false AS archived"))
        .groupBy(*BAR_COLUMNS)
        .agg(
            F.expr("count_if(archived) AS in_archive"),
            F.expr("count_if(NOT archived) AS in_bars"),
        )
        .groupBy(*BAR_KEY)
        .agg(
            F.expr("sum(in_archive) AS archive_rows"),
            F.expr("sum(in_bars) AS bars_rows"),
            F.expr("bool_or(in_archive = 0 OR in_bars = 0) AS differs"),
        )
        .where("differs")
        .selectExpr(
            *BAR_KEY,
            """CASE WHEN bars_rows = 0 THEN 'only_archive'
                    WHEN archive_rows = 0 THEN 'only_bars'
                    ELSE 'differs' END AS status""",
            "archive_rows",
            "bars_rows",
        )
    )
