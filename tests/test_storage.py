from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pandas as pd
import pytest
from pyspark.sql import functions as F

from closebell.plans import browse, derive, validate
from closebell.session import new_scratch_path, settings, create_local_df
from closebell.sources import partitioned
from closebell.sources.files import FileSystem
from closebell.sources.parquet import (
    materialize,
    read_with_inferred_schema,
    release_materialized,
    scratch_scope,
)
from closebell.sources.partitioned import BatchLog, ChangeLog, TimePartitionedTable
from closebell.sources.publishing import publish
from closebell.streaming.quality_streams import stream_running_suite
from closebell.workspace import Workspace
from tests.support import (
    assert_same_table,
    utc_timestamp,
    make_bar,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def die_at_move(monkeypatch):
    """Simulate a process crash by failing every file move after a given number succeed."""

    def fail_after(allowed_moves: int) -> None:
        original_move = FileSystem.move
        remaining_moves = iter(range(allowed_moves))

        def failing_move(self, source, target):
            if next(remaining_moves, None) is None:
                raise OSError("killed")
            original_move(self, source, target)

        monkeypatch.setattr(FileSystem, "move", failing_move)

    return fail_after


def test_publish_overwrites_table_as_plain_parquet_with_utc_timestamps(spark, tmp_path):
    path = str(tmp_path / "new" / "folders" / "bars.parquet")
    publish(spark.range(5), path)
    publish(
        create_local_df(spark, [(utc_timestamp("2025-01-03"),)], "date timestamp"), path
    )
    assert pd.read_parquet(path).date.tolist() == [pd.Timestamp("2025-01-03", tz="UTC")]
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_publish_retains_previous_version(spark, tmp_path):
    publish(spark.range(2), str(tmp_path / "t"))
    publish(spark.range(9), str(tmp_path / "t"))
    (backup_path,) = tmp_path.glob(".t.work/retired/*/table")
    assert collect_sorted_tuples(backup_path) == [(0,), (1,)]


def test_publish_can_overwrite_its_source_table(spark, tmp_path):
    source_df = publish(spark.range(2), str(tmp_path / "t"))
    assert collect_sorted_tuples(
        publish(source_df.selectExpr("id + 5 AS id"), str(tmp_path / "t"))
    ) == [(5,), (6,)]


def test_failed_write_preserves_existing_table(spark, tmp_path):
    publish(spark.range(1), str(tmp_path / "t"))
    failing_df = spark.range(9).where("IF(id < 8, true, raise_error('halfway'))")
    with pytest.raises(Exception, match="halfway"):
        publish(failing_df, str(tmp_path / "t"))
    assert collect_sorted_tuples(tmp_path / "t") == [(0,)]


@pytest.mark.parametrize("moves, rows", [(0, 1), (1, 1), (2, 3)])
def test_interrupted_publish_leaves_complete_table(
    spark, tmp_path, monkeypatch, die_at_move, moves, rows
):
    path = str(tmp_path / "t")
    publish(spark.range(1), path)
    die_at_move(moves)
    with pytest.raises(OSError, match="killed"):
        publish(spark.range(3), path)
    assert read_with_inferred_schema(spark, path).count() == rows
    monkeypatch.undo()
    assert publish(spark.range(5), path).count() == 5


def make_period_table(spark, tmp_path, grain="month") -> TimePartitionedTable:
    table = TimePartitionedTable(
        spark, str(tmp_path / "t"), "moment timestamp, n int", "moment", grain
    )
    timestamps = [
        utc_timestamp("2025-01-31T23:59"),
        utc_timestamp("2025-02-01"),
        utc_timestamp("2025-03-03"),
        None,
    ]
    table.create(
        create_local_df(
            spark, [(timestamp, 1) for timestamp in timestamps], table.schema
        )
    )
    return table


@pytest.mark.usefixtures("far_from_utc")
@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_replace_overwrites_only_specified_partitions(spark, tmp_path, grain):
    table = make_period_table(spark, tmp_path, grain)
    table.replace(
        table.periods_between("2025-03-03", "2025-03-04"), table.read().limit(0)
    )
    null_timestamp_df = create_local_df(spark, [(None, 2)], table.schema)
    table.replace(table.periods_of(null_timestamp_df), null_timestamp_df)
    unchanged_rows = [
        (utc_timestamp("2025-01-31T23:59"), 1),
        (utc_timestamp("2025-02-01"), 1),
    ]
    assert collect_sorted_tuples(table.read()) == [(None, 2), *unchanged_rows]


@pytest.mark.parametrize("moves", range(1, 5))
def test_interrupted_partition_overwrite_loses_no_rows(
    spark, tmp_path, monkeypatch, die_at_move, moves
):
    table = make_period_table(spark, tmp_path)
    periods = [date(2025, 1, 1), date(2025, 2, 1)]
    die_at_move(moves)
    with pytest.raises(OSError, match="killed"):
        table.replace(periods, table.read(periods).withColumn("n", F.lit(2)))
    monkeypatch.undo()
    assert (
        len(set(collect_sorted_tuples(table.read(), "moment")))
        == table.read().count()
        == 4
    )


def test_read_rejects_mismatched_partition_grain(spark, tmp_path):
    table = make_period_table(spark, tmp_path)
    with pytest.raises(ValueError, match="not partitioned by day"):
        TimePartitionedTable(spark, table.path, table.schema, "moment", "day").read()


def test_retried_batch_overwrites_previous_attempt(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint")
    assert (log.next_batch_id(), log.read().count()) == (0, 0)
    log.write(spark.range(1), 0)
    log.write(spark.range(5, 9), 1)
    log.write(spark.range(7, 8), 1)
    assert (log.next_batch_id(), collect_sorted_tuples(log.read())) == (2, [(0,), (7,)])
    assert collect_sorted_tuples(log.read(before=1)) == [(0,)]


def test_change_log_reads_largest_compacted_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned, "FAN_IN", 2)
    log = ChangeLog(
        spark, str(tmp_path), "id bigint", lambda df: df.selectExpr("sum(id) id")
    )
    assert collect_sorted_tuples(log.current()) == [(None,)]
    for batch_id in (0, 1, 1, 2, 3, 4, 4, 5, 6):
        log.write(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
        assert collect_sorted_tuples(log.current()) == [(int("1" * (batch_id + 1)),)]
    scanned_dirs = {file.split("/")[-2] for file in log.current().inputFiles()}
    assert scanned_dirs == {"0-4", "4-6", "batch_id=6"} and log.read().count() == 7


def test_nanosecond_timestamps_preserve_timezone_awareness(spark, tmp_path):
    timestamps = pd.to_datetime(
        ["2025-01-03 01:02:03.000004999", "1969-12-31 23:59:59.999999999"]
    )
    path = str(tmp_path / "with space.parquet")
    pd.DataFrame(
        {"zoned": timestamps.tz_localize("UTC"), "local": timestamps, "n": 1}
    ).to_parquet(path)
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    for _ in range(2):
        df = read_with_inferred_schema(session, path)
        assert dict(df.dtypes) == {
            "zoned": "timestamp",
            "local": "timestamp_ntz",
            "n": "bigint",
        }
        expected_timestamps = [
            "1969-12-31T23:59:59.999999",
            "2025-01-03T01:02:03.000004",
        ]
        assert collect_sorted_tuples(df) == [
            (utc_timestamp(text), datetime.fromisoformat(text), 1)
            for text in expected_timestamps
        ]
    assert session.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"


@pytest.mark.usefixtures("far_from_utc")
@pytest.mark.parametrize("stored_as", ["zoned", "zone-less", "days"])
def test_reports_read_bars_written_by_pandas(spark, tmp_path, stored_as):
    bars = [make_bar(), make_bar("2025-01-03", adj_close=22.0, low=None)]
    native_dir = write_tables(tmp_path / "native", eod_bars=bars, tickers=[])
    pandas_dir = write_tables(tmp_path / "pandas", tickers=[])
    pandas_df = pd.DataFrame(bars)
    dates = {"zoned": pandas_df.date, "zone-less": pandas_df.date.dt.tz_localize(None)}
    pandas_df["date"] = dates.get(stored_as, pandas_df.date.dt.date)
    pandas_df.to_parquet(f"{pandas_dir}/eod_bars.parquet")
    reports = [browse.preview_bars, browse.bars_in_date_range, browse.distinct_symbols]
    reports += [derive.daily_returns, validate.failure_report, stream_running_suite]
    for report in reports:
        assert_same_table(report(spark, pandas_dir), report(spark, native_dir))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlsplit(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_df = materialize(outer_df)
        assert exists_on_disk(inner_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(inner_df)
    with pytest.raises(KeyError):
        release_materialized(outer_df.select("id"))
    release_materialized(outer_df)
    assert not exists_on_disk(outer_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "scratch"
        )


def test_settings_are_restored(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.closebell.trial": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.closebell.trial", None) is None


def test_only_relative_output_paths_resolve_under_data_raw(spark):
    workspace = Workspace(spark, "/home")
    assert workspace.raw("a.parquet") == "/home/data/raw/a.parquet"
    assert workspace.raw("/other/a.parquet") == "/other/a.parquet"
    assert workspace.raw("hdfs://other/a.parquet") == "hdfs://other/a.parquet"
    for name in ("", ".", "../", "/"):
        with pytest.raises(ValueError):
            workspace.raw(name)
