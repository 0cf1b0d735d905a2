"""Fetch tests that run without network access, using a fake service URL and access key."""

import io
import itertools
import json
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext, cloudpickle

from closebell.operators.bars import IngestError
from closebell.plans import fetch, ingest
from closebell.sources import fetching, service
from closebell.sources.parquet import read_table
from closebell.sources.service import ACCESS_KEY_VARIABLE, HttpTransport, Pager
from tests.support import (
    make_request,
    make_api_record,
    collect_sorted_tuples,
    write_tables,
)

SERVICE_URL = "https://prices.invalid/v2"
FAKE_ACCESS_KEY = "made up/key"
REQUEST = {**make_request(1, page_limit=2), "symbols": "AAA,BBB", "page_offset": 0}


def make_fake_transport(
    record_count: int, down_from: int | None = None
) -> service.Transport:
    """Serve ``record_count`` records per request, returning HTTP 500 from offset ``down_from``."""
    records = [make_api_record(volume=i) for i in range(record_count)]

    def transport(params):
        offset = params["offset"]
        if down_from is not None and offset >= down_from:
            return 500, "down"
        return 200, json.dumps({"data": records[offset : offset + params["limit"]]})

    return transport


def make_pager_without_backoff(transport: service.Transport, **options) -> Pager:
    return Pager(transport, first_pause_seconds=0, **options)


@pytest.fixture
def access_key(monkeypatch):
    monkeypatch.setenv(ACCESS_KEY_VARIABLE, FAKE_ACCESS_KEY)


@pytest.mark.usefixtures("access_key")
def test_request_url_includes_access_key_and_query_params(monkeypatch):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append(urlsplit(url))
        return addinfourl(io.BytesIO(b'{"data": []}'), {}, url, 200)

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    (attempt,) = Pager(HttpTransport(SERVICE_URL)).fetch(REQUEST)
    assert (attempt.status, attempt.body) == (200, '{"data": []}')
    assert [call.path for call in calls] == ["/v2/eod"]
    assert dict(parse_qsl(calls[0].query)) == {
        "access_key": FAKE_ACCESS_KEY,
        "symbols": "AAA,BBB",
        "date_from": "2025-01-01",
        "date_to": "2025-01-10",
        "sort": "ASC",
        "limit": "2",
        "offset": "0",
    }


@pytest.mark.usefixtures("access_key")
def test_access_key_does_not_leak_into_responses_or_serialized_tasks(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(
            url, 401, "", {}, io.BytesIO(f"{FAKE_ACCESS_KEY} in {url}".encode())
        )

    def raise_url_error(url, timeout):
        raise URLError(f"cannot reach {url}")

    transport = HttpTransport(SERVICE_URL)
    assert b"made up" not in cloudpickle.dumps(Pager(transport))
    monkeypatch.setattr(service, "urlopen", raise_http_error)
    assert transport({}) == (401, f"*** in {SERVICE_URL}/eod?access_key=***")
    monkeypatch.setattr(service, "urlopen", raise_url_error)
    assert transport({}) == (None, None)


def test_missing_access_key_or_invalid_url_fails_fast(monkeypatch):
    monkeypatch.delenv(ACCESS_KEY_VARIABLE, raising=False)
    with pytest.raises(RuntimeError, match=ACCESS_KEY_VARIABLE):
        HttpTransport(SERVICE_URL)({})
    with pytest.raises(ValueError):
        HttpTransport("prices.invalid")


@pytest.mark.parametrize(
    "count, offsets", [(0, [0]), (1, [0]), (2, [0, 2]), (5, [0, 2, 4])]
)
def test_pagination_stops_at_first_partial_page(count, offsets):
    assert [
        attempt.page_offset
        for attempt in Pager(make_fake_transport(count)).fetch(REQUEST)
    ] == offsets
    assert (
        len(list(Pager(make_fake_transport(count), all_pages=False).fetch(REQUEST)))
        == 1
    )
    assert (
        len(list(Pager(make_fake_transport(count)).fetch(REQUEST | {"page_limit": 0})))
        == 1
    )


def test_transient_errors_are_retried_with_exponential_backoff(monkeypatch):
    delays = []
    responses = iter([(429, ""), (None, None), (200, '{"da'), (200, '{"data": []}')])
    monkeypatch.setattr(service, "sleep", delays.append)
    attempts = Pager(lambda _: next(responses)).fetch(REQUEST)
    assert [attempt.status for attempt in attempts] == [429, None, 200, 200]
    assert delays == [1, 2, 4]


@pytest.mark.parametrize("status, attempts", [(401, 1), (422, 1), (500, 4)])
def test_retries_are_bounded_and_permanent_errors_are_not_retried(status, attempts):
    assert (
        len(list(make_pager_without_backoff(lambda _: (status, "")).fetch(REQUEST)))
        == attempts
    )


def test_interrupted_fetch_resumes_from_next_offset(spark, tmp_path):
    requests = [
        make_request(1, page_limit=2),
        make_request(2, page_limit=9),
        make_request(3, symbols=[]),
    ]
    data_dir = write_tables(tmp_path, eod_requests=requests)
    requests_df = read_table(spark, data_dir, "eod_requests")
    interrupted_df = fetch.fetch_requests(
        requests_df,
        make_pager_without_backoff(make_fake_transport(5, down_from=2)),
        data_dir,
    )
    assert collect_sorted_tuples(interrupted_df) == [
        (1, 1, 2, False, 2),
        (2, 1, 5, True, None),
        (3, 0, 0, False, 0),
    ]
    resumed_df = fetch.fetch_requests(
        requests_df, make_pager_without_backoff(make_fake_transport(5)), data_dir
    )
    assert collect_sorted_tuples(resumed_df)[0] == (1, 3, 5, True, None)

    responses_path = tmp_path / "eod_responses.parquet"
    expected_pages = [
        (1, 0, 200),
        (1, 2, 200),
        *[(1, 2, 500)] * 4,
        (1, 4, 200),
        (2, 0, 200),
    ]
    assert (
        collect_sorted_tuples(responses_path, "request_id", "page_offset", "status")
        == expected_pages
    )
    assert len(set(collect_sorted_tuples(responses_path, "response_id"))) == len(
        expected_pages
    )
    assert ingest.ingest_eod_job(spark, data_dir).count() == 10


def test_request_plan_is_fetched_once_and_can_be_ingested(spark, tmp_path):
    data_dir = write_tables(tmp_path, tickers=[{"symbol": "AAA"}, {"symbol": "BBB"}])
    for start in ("2025-01-01", "2024-01-01"):
        fetch.fetch_requests(
            fetch.request_plan(spark, data_dir, start),
            Pager(make_fake_transport(3)),
            data_dir,
        )
    assert (
        len(collect_sorted_tuples(tmp_path / "eod_requests.parquet", "request_id")) == 2
    )
    assert len(collect_sorted_tuples(tmp_path / "eod_responses.parquet")) == 2
    assert ingest.ingest_eod_job(spark, data_dir, strict=True).count() == 6


def test_pull_writes_all_pages_or_nothing(spark, tmp_path):
    def run_pull(transport, **options):
        pager = make_pager_without_backoff(transport)
        return fetch.pull_from_service(spark, pager, str(tmp_path), limit=2, **options)

    assert collect_sorted_tuples(
        run_pull(make_fake_transport(5), offset=1), "volume"
    ) == [(1,), (2,), (3,), (4,)]
    with pytest.raises(IngestError, match="status 500"):
        run_pull(make_fake_transport(9, down_from=6))
    assert len(collect_sorted_tuples(tmp_path / "data/raw/eod_data.parquet")) == 4


@pytest.mark.usefixtures("as_if_large")
def test_plans_split_symbols_into_disjoint_groups_of_100(spark, tmp_path):
    symbols = sorted(f"S{i}" for i in range(250))
    tickers = [{"symbol": symbol} for symbol in reversed(symbols)]
    data_dir = write_tables(tmp_path, tickers=tickers, eod_bars=[])
    expected_groups = [(i, ",".join(symbols[i * 100 :][:100])) for i in range(3)]
    for build_plan in (fetch.request_plan, fetch.catch_up_requests):
        plan_df = build_plan(spark, data_dir, "2025-02-01", "2025-02-05")
        assert collect_sorted_tuples(plan_df, "group_no", "symbols") == expected_groups


def make_page_capped_transport(
    record_count: int, max_page_size: int, down_from: int | None = None
) -> service.Transport:
    """Serve at most ``max_page_size`` records per page and report that limit in the response."""
    base_transport = make_fake_transport(record_count, down_from)

    def transport(params):
        status, body = base_transport({**params, "limit": max_page_size})
        return status, body.replace(
            "{", f'{{"pagination": {{"limit": {max_page_size}}}, ', 1
        )

    return transport


def test_fetches_all_records_when_service_caps_page_size(spark, tmp_path):
    data_dir = write_tables(tmp_path, eod_requests=[make_request(1, page_limit=20)])
    requests_df = read_table(spark, data_dir, "eod_requests")
    interrupted_df = fetch.fetch_requests(
        requests_df,
        make_pager_without_backoff(make_page_capped_transport(25, 10, down_from=10)),
        data_dir,
    )
    assert collect_sorted_tuples(interrupted_df) == [(1, 1, 10, False, 10)]
    resumed_df = fetch.fetch_requests(
        requests_df, Pager(make_page_capped_transport(25, 10)), data_dir
    )
    assert collect_sorted_tuples(resumed_df) == [(1, 3, 25, True, None)]
    assert (
        fetch.pull_from_service(
            spark, Pager(make_page_capped_transport(25, 10)), limit=20
        ).count()
        == 25
    )


def test_rerun_after_crash_refetches_only_last_batch(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def crash_on_fortieth_call(params):
        with call_log_path.open("a") as call_log:
            call_log.write(".")
        if len(call_log_path.read_text()) == 40:
            raise RuntimeError("crashed")
        return 200, '{"data": []}'

    data_dir = write_tables(tmp_path, eod_requests=[make_request(i) for i in range(40)])
    fetch_args = (
        read_table(spark, data_dir, "eod_requests"),
        Pager(crash_on_fortieth_call),
        data_dir,
    )
    with pytest.raises(Exception, match="crashed"):
        fetch.fetch_requests(*fetch_args, connections=1, wave_size=10)
    saved_count = len(collect_sorted_tuples(tmp_path / "eod_responses.parquet"))
    assert (
        fetch.fetch_requests(*fetch_args, connections=1).where("complete").count() == 40
    )
    assert saved_count >= 25 and len(call_log_path.read_text()) == 80 - saved_count


def test_large_pull_uses_multiple_tasks_and_string_is_treated_as_one_symbol(spark):
    def echo_partition_id(params):
        partition_id = TaskContext.get().partitionId()
        records = [
            make_api_record(symbol=symbol, volume=partition_id)
            for symbol in params["symbols"].split(",")
        ]
        return 200, json.dumps({"data": records})

    symbols = [f"S{i}" for i in range(250)]
    pager = Pager(echo_partition_id)
    bars_df = fetch.pull_from_service(spark, pager, symbols=symbols, start="2022-01-01")
    assert (
        bars_df.count() == 4 * 250
        and len(set(collect_sorted_tuples(bars_df, "volume"))) > 1
    )
    assert collect_sorted_tuples(
        fetch.pull_from_service(spark, pager, symbols="AB"), "symbol"
    ) == [("AB",)]


def count_fetch_waves(spark, tmp_path, request_count: int, **options) -> int:
    """Fetch two-page requests and count the batches. One connection writes one file per batch."""
    requests = [make_request(i, page_limit=2) for i in range(request_count)]
    data_dir = write_tables(tmp_path, eod_requests=requests)
    requests_df = read_table(spark, data_dir, "eod_requests")
    progress_df = fetch.fetch_requests(
        requests_df, Pager(make_fake_transport(3)), data_dir, connections=1, **options
    )
    assert collect_sorted_tuples(progress_df) == [
        (i, 2, 3, True, None) for i in range(request_count)
    ]

    responses_path = tmp_path / "eod_responses.parquet"
    expected_pages = list(itertools.product(range(request_count), (0, 2)))
    assert (
        collect_sorted_tuples(responses_path, "request_id", "page_offset")
        == expected_pages
    )
    assert len(set(collect_sorted_tuples(responses_path, "response_id"))) == len(
        expected_pages
    )
    return len(list(responses_path.glob("*.parquet")))


def test_fast_service_needs_few_batches(spark, tmp_path):
    assert count_fetch_waves(spark, tmp_path, 640) <= 5


def test_explicit_batch_size_disables_adaptive_sizing(spark, tmp_path):
    assert count_fetch_waves(spark, tmp_path, 80, wave_size=20) == 4


def test_batch_size_shrinks_when_service_slows_down(spark, monkeypatch):
    durations, batch_sizes = [], []
    monkeypatch.setattr(fetching, "monotonic", lambda: sum(durations))
    for batch_df in fetching._iter_fetch_batches(
        spark.range(800).toDF("request_id"), 100, paced=True
    ):
        batch_sizes.append(batch_df.count())
        durations.append(600 if durations else 1)
    assert sum(batch_sizes) == 800 and [round(size / 100) for size in batch_sizes] == [
        1,
        4,
        1,
        1,
        1,
    ]


def test_batch_does_not_scan_all_requests(spark):
    batch_df = next(
        fetching._iter_fetch_batches(
            spark.range(400_000).toDF("request_id"), 100, paced=False
        )
    )
    assert batch_df.collect()
    scan = batch_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 40_000
