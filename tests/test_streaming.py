"""Streaming results must match batch results regardless of input order, batching or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from closebell.sources import partitioned
from closebell.sources.partitioned import BatchLog, TimePartitionedTable
from closebell.specs import load_spec_sql
from closebell.streaming import bar_streams, quality_streams, service_health
from closebell.streaming.runtime import TriggerConfig
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    utc_timestamp,
    make_bar,
    make_delivery,
    run_duckdb,
    append_table_file,
    make_request,
    make_response,
    make_api_record,
    collect_sorted_tuples,
    write_tables,
)

STREAMS = {
    "streamed_bars": (bar_streams.stream_ingest_responses, ["eod_responses"]),
    "distinct_bars": (bar_streams.stream_dedupe_records, ["eod_records"]),
    "current_bars": (bar_streams.stream_upsert_bars, ["eod_records"]),
    "quality_windows": (quality_streams.stream_quality_windows, ["eod_records"]),
    "running_suite_results": (quality_streams.stream_running_suite, ["eod_bars"]),
    "symbol_freshness": (quality_streams.stream_symbol_freshness, ["eod_records"]),
    "request_outcomes": (
        service_health.stream_request_outcomes,
        ["eod_requests", "eod_responses"],
    ),
    "failure_bursts": (service_health.stream_failure_bursts, ["eod_responses"]),
}


def delete_last_commit(workdir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after processing a batch."""
    (commits_dir,) = workdir.glob("*/checkpoint/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_after_restart_and_replay(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(partitioned, "FAN_IN", 2)
    job, input_tables = STREAMS[name]
    tables = generate_edge_case_tables(seed=2)
    input_dir = tmp_path / "in"
    workdir = tmp_path / "out"
    data_dir = write_tables(input_dir, tickers=tables["tickers"])
    for chunk_indices in ([0, 1], [2]):
        for table in input_tables:
            shuffled_rows = Random(0).sample(tables[table], len(tables[table]))
            for chunk_index in chunk_indices:
                append_table_file(input_dir, table, shuffled_rows[chunk_index::3])
        result = job(spark, data_dir, str(workdir), TriggerConfig(files_per_batch=1))
        assert_same_table(result, run_duckdb(data_dir, load_spec_sql(name)))
        delete_last_commit(workdir)


@pytest.mark.parametrize(
    "name, owner, step",
    [
        ("streamed_bars", bar_streams.ResponseLoader, "record"),
        ("current_bars", BatchLog, "write"),
        ("quality_windows", BatchLog, "write"),
        ("running_suite_results", BatchLog, "write"),
        ("request_outcomes", BatchLog, "write"),
        ("symbol_freshness", TimePartitionedTable, "append"),
        ("failure_bursts", TimePartitionedTable, "read_near"),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch, name, owner, step
):
    def inject_failure(*args, **kwargs):
        raise OSError("stopped")

    job, _ = STREAMS[name]
    monkeypatch.setattr(owner, step, inject_failure)
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(spark, odd_dir, str(tmp_path))
    monkeypatch.undo()
    assert_same_table(
        job(spark, odd_dir, str(tmp_path)), run_duckdb(odd_dir, load_spec_sql(name))
    )


def test_late_failure_merges_only_adjacent_bursts(spark, tmp_path):
    def make_failure(time_of_day: str, status: int = 500) -> dict:
        timestamp = utc_timestamp(f"2025-01-02T{time_of_day}")
        return make_response(
            int(timestamp.timestamp()) + status,
            None,
            fetched_at=timestamp,
            status=status,
        )

    initial_failures = [
        make_failure(time_of_day)
        for time_of_day in ("08:00", "09:00", "09:10", "09:20", "09:40")
    ]
    initial_failures += [
        make_failure(time_of_day, 429) for time_of_day in ("08:55", "09:05")
    ]
    for rows, expected_sizes in (
        (initial_failures, [1, 1, 2, 3]),
        ([make_failure("09:30")], [1, 2, 5]),
    ):
        append_table_file(tmp_path, "eod_responses", rows)
        bursts = service_health.stream_failure_bursts(
            spark, str(tmp_path), str(tmp_path)
        )
        assert collect_sorted_tuples(bursts, "failures") == [
            (size,) for size in expected_sizes
        ]
        assert_same_table(
            bursts, run_duckdb(str(tmp_path), load_spec_sql("failure_bursts"))
        )


def test_response_joins_request_across_partitions_in_either_arrival_order(
    spark, tmp_path
):
    request_fields = {"requested_at": utc_timestamp("2025-01-31T23:30")}
    response_fields = {"fetched_at": utc_timestamp("2025-02-01T00:30")}
    for request_id, expected_outcomes in (
        (1, ["silent"]),
        (2, ["answered", "answered"]),
    ):
        append_table_file(
            tmp_path, "eod_requests", [make_request(request_id, **request_fields)]
        )
        append_table_file(
            tmp_path,
            "eod_responses",
            [make_response(request_id, [], 3 - request_id, **response_fields)],
        )
        outcomes_df = service_health.stream_request_outcomes(
            spark, str(tmp_path), str(tmp_path)
        )
        assert [
            outcome for (outcome,) in collect_sorted_tuples(outcomes_df, "outcome")
        ] == expected_outcomes


def test_results_are_stored_after_every_batch(spark, tmp_path):
    for _ in range(3):
        append_table_file(tmp_path, "eod_bars", [make_bar()])
    data_dir = write_tables(tmp_path, tickers=[{"symbol": "AAA"}])
    quality_streams.stream_running_suite(
        spark, data_dir, data_dir, TriggerConfig(files_per_batch=1)
    )
    results_df = spark.read.parquet(f"{data_dir}/running_suite/results").where(
        "ordinal = 16"
    )
    assert collect_sorted_tuples(results_df, "batch_id", "unexpected_count") == [
        (0, 0),
        (1, 2),
        (2, 3),
    ]


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    data_dir = str(tmp_path)
    trigger = TriggerConfig(every="100 milliseconds")
    append_table_file(tmp_path, "eod_records", [make_delivery(1, "2025-01-03")])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            bar_streams.stream_upsert_bars, spark, data_dir, data_dir, trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_table_file(
                tmp_path,
                "eod_records",
                [make_delivery(2, "2025-01-04"), make_delivery(3, "2025-01-02")],
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_tuples(future.result(), "record_id") == [(2,)]


def test_rejected_rows_are_quarantined(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        eod_responses=[
            make_response(1, [make_api_record(None), make_api_record("soon")]),
            make_response(2, "", status=500),
        ],
        eod_records=[
            make_delivery(1, "2025-01-03"),
            make_delivery(2, "2025-01-03", "soon"),
        ],
    )
    bar_streams.stream_ingest_responses(spark, data_dir, data_dir)
    bar_streams.stream_upsert_bars(spark, data_dir, data_dir)
    assert collect_sorted_tuples(
        tmp_path / "streamed_responses/quarantine", "date"
    ) == [("soon",)]
    assert collect_sorted_tuples(tmp_path / "streamed_responses/failed", "reason") == [
        ("bad_status",)
    ]
    assert collect_sorted_tuples(tmp_path / "current_bars/quarantine", "record_id") == [
        (2,)
    ]


def count_rows_written(workdir: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in workdir.rglob("part-*.parquet")
    )


def make_hourly_row(table_name: str, hour: int, row_id: int) -> dict:
    """Build an input row keyed by `row_id`, with any event time `hour` hours after 2025-01-01."""
    timestamp = utc_timestamp("2025-01-01") + timedelta(hours=hour)
    symbol = f"S{row_id}"
    return {
        "eod_bars": make_bar(symbol=symbol),
        "eod_records": make_delivery(row_id, "2025-01-01", symbol=symbol)
        | {"received_at": timestamp},
        "eod_requests": make_request(row_id, requested_at=timestamp),
        "eod_responses": make_response(
            row_id, None, row_id, fetched_at=timestamp, status=500
        ),
    }[table_name]


@pytest.mark.parametrize(
    "name, rows",
    [
        ("current_bars", 1),
        ("quality_windows", 1),
        ("running_suite_results", 8),
        ("symbol_freshness", 2),
        ("request_outcomes", 3),
        ("failure_bursts", 3),
    ],
)
def test_late_data_writes_only_changed_rows(spark, tmp_path, name, rows):
    (job, input_tables), workdir, row_counts = STREAMS[name], tmp_path / "out", []
    data_dir = write_tables(
        tmp_path / "in", tickers=[{"symbol": "S1"}, {"symbol": "S299"}]
    )
    for batch in ([(hour, hour) for hour in range(300)], [(3, 300)]):
        for table in input_tables:
            append_table_file(
                tmp_path / "in",
                table,
                [make_hourly_row(table, *hour_and_id) for hour_and_id in batch],
            )
        result = job(spark, data_dir, str(workdir))
        row_counts.append(count_rows_written(workdir))
    assert row_counts[1] - row_counts[0] == rows
    assert_same_table(result, run_duckdb(data_dir, load_spec_sql(name)))


def test_upsert_skips_duplicate_and_older_deliveries(spark, tmp_path):
    for row in (
        make_delivery(2, "2025-01-04"),
        make_delivery(2, "2025-01-04"),
        make_delivery(3, "2025-01-03"),
    ):
        append_table_file(tmp_path, "eod_records", [row])
    bar_streams.stream_upsert_bars(
        spark, str(tmp_path), str(tmp_path), TriggerConfig(files_per_batch=1)
    )
    assert collect_sorted_tuples(tmp_path / "current_bars/bars", "record_id") == [(2,)]


def test_stored_stale_flag_updates_as_event_time_advances(spark, tmp_path):
    data_dir = write_tables(tmp_path, tickers=[])
    steps = [
        ("2025-01-28", "A", [("A", False)]),
        ("2025-02-02", "B", [("A", False), ("B", False)]),
        ("2025-02-02T00:00:01", "B", [("A", True), ("B", False)]),
        ("2025-02-09", "A", [("A", False), ("B", True)]),
    ]
    for record_id, (received_at, symbol, expected_flags) in enumerate(steps):
        append_table_file(
            tmp_path,
            "eod_records",
            [make_delivery(record_id, received_at, symbol=symbol)],
        )
        quality_streams.stream_symbol_freshness(spark, data_dir, data_dir)
        freshness_df = quality_streams.read_symbol_freshness(spark, data_dir)
        assert collect_sorted_tuples(freshness_df, "symbol", "stale") == expected_flags
