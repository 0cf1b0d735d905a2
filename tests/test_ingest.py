import json

import pandas as pd
import pytest

from closebell.operators.bars import IngestError, to_bars
from closebell.operators.loading import ResponseLoader
from closebell.plans import fetch, ingest
from closebell.schemas import BAR_TYPES
from closebell.sources.json_files import read_records, records_to_df
from closebell.sources.parquet import read_table
from tests.support import (
    utc_timestamp,
    make_bar,
    make_delivery,
    make_request,
    make_response,
    collect_rows,
    make_api_record,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def run_ingest(spark, tmp_path):
    def run(responses, requests=(make_request(1),), **options):
        tables = {"eod_responses": responses, "eod_requests": list(requests)}
        data_dir = write_tables(tmp_path / "in", **tables)
        return ingest.ingest_eod_job(spark, data_dir, str(tmp_path), **options)

    return run


def test_record_is_written_as_typed_bar_under_data_raw(run_ingest, tmp_path):
    bars_df = run_ingest([make_response(1, [make_api_record(exchange="X")])])
    assert bars_df.dtypes == list(BAR_TYPES.items())
    assert collect_rows(tmp_path / "data/raw/eod_data.parquet") == [make_bar()]


def test_stored_bars_are_sorted_by_date_and_symbol_with_nulls_last(
    run_ingest, tmp_path
):
    keys = [
        ("2025-01-02", "B"),
        ("2025-01-02", "a"),
        ("2025-01-02", None),
        ("2025-01-03", "A"),
    ]
    keys.append((None, "A"))
    run_ingest(
        [make_response(1, [make_api_record(*key) for key in reversed(keys)])],
        output="named",
    )
    assert collect_rows(tmp_path / "data/raw/named") == [make_bar(*key) for key in keys]


def test_failed_responses_and_malformed_dates_are_quarantined_and_reported(
    run_ingest, tmp_path, log
):
    throttled_response = make_response(1, "slow down", status=429)
    bars_df = run_ingest(
        [
            throttled_response,
            throttled_response,
            make_response(
                2, [make_api_record(), make_api_record("soon"), make_api_record("")]
            ),
        ]
    )
    quarantine_dir = tmp_path / "quarantine/eod_data.parquet"
    assert collect_sorted_tuples(bars_df, "date") == [
        (None,),
        (utc_timestamp("2025-01-02"),),
    ]
    assert collect_sorted_tuples(
        quarantine_dir / "records", "response_id", "record_no", "date"
    ) == [(2, 1, "soon")]
    assert collect_sorted_tuples(quarantine_dir / "responses", "status", "body") == [
        (429, "slow down")
    ]
    assert "status 429: 'slow down'" in log()


@pytest.mark.parametrize(
    "responses, options, message",
    [
        ([make_response(1, [])], {}, "no records"),
        (
            [make_response(1, [{"date": "2025-01-02", "open": 1}])],
            {},
            "fields adj_close, close, high",
        ),
        (
            [make_response(1, [make_api_record("soon")])],
            {"strict": True},
            "Unreadable date 'soon'",
        ),
        (
            [make_response(1, "down", status=500)],
            {"strict": True},
            "offset 0: status 500, body 'down'",
        ),
        (
            [
                make_response(1, [make_api_record()]),
                make_response(2, "{}", page_offset=9),
            ],
            {"strict": True},
            "offset 9",
        ),
        ([], {"strict": True}, "request 1 at offset 0"),
    ],
)
def test_failed_run_is_logged_and_preserves_existing_table(
    run_ingest, tmp_path, log, responses, options, message
):
    run_ingest([make_response(1, [make_api_record()])])
    with pytest.raises(IngestError, match=message):
        run_ingest(responses, **options)
    assert "Ingest failed" in log()
    assert collect_rows(tmp_path / "data/raw/eod_data.parquet") == [make_bar()]


def test_strict_mode_accepts_retried_page_and_all_null_field(run_ingest):
    responses = [
        make_response(1, None, status=None),
        make_response(2, [make_api_record(adj_close=None)]),
    ]
    assert collect_rows(run_ingest(responses, strict=True)) == [
        make_bar(adj_close=None)
    ]


def test_exploratory_ingest_reports_data_profile(spark, tmp_path, log):
    records = [
        make_api_record("2025-03-06T20:00:00-0500"),
        make_api_record(symbol="BBB", high=None),
    ]
    data_dir = write_tables(tmp_path / "in", eod_responses=[make_response(1, records)])
    ingest.ingest_trade_dates_job(spark, data_dir, str(tmp_path))
    trade_dates = collect_sorted_tuples(
        tmp_path / "data/raw/stock_data.parquet", "date"
    )
    assert [str(trade_date) for (trade_date,) in trade_dates] == [
        "2025-01-02",
        "2025-03-06",
    ]
    assert collect_sorted_tuples(tmp_path / "reports/symbols") == [("AAA",), ("BBB",)]
    assert "2 rows in 8 columns" in log() and "high double: 1 filled" in log()


def test_pull_filters_by_symbol_and_date_range_and_paginates(spark, tmp_path):
    date_strings = [
        "2025-02-02",
        "2025-02-02T20:00:00-0500",
        "2025-02-04",
        "2025-02-06T00:30:00+0100",
    ]
    records = [
        make_delivery(i, "2025-03-01", date_string)
        for i, date_string in enumerate(date_strings)
    ]
    records.append(make_delivery(9, "2025-03-01", date_strings[2], "B"))
    data_dir = write_tables(tmp_path, eod_records=records)
    pull_options = {
        "symbols": ["AAA", "AAA"],
        "start": "2025-02-03",
        "end": "2025-02-05",
        "limit": 2,
    }
    pages = [
        ingest.pull_symbols_job(spark, data_dir, offset=offset, **pull_options)
        for offset in (0, 2)
    ]
    assert [row["date"] for row in collect_rows(pages[0])] == [
        utc_timestamp("2025-02-03T01:00"),
        utc_timestamp("2025-02-04"),
    ]
    assert collect_sorted_tuples(pages[1], "date") == [
        (utc_timestamp("2025-02-05T23:30"),)
    ]


def test_normalize_records_rejects_malformed_dates_only_in_strict_mode(spark, tmp_path):
    data_dir = write_tables(tmp_path, eod_records=[make_delivery(1, "2025-03-01", "")])
    assert collect_rows(ingest.normalize_records(spark, data_dir, strict=True)) == [
        make_bar(None)
    ]
    write_tables(tmp_path, eod_records=[make_delivery(1, "2025-03-01", "soon")])
    assert collect_rows(ingest.normalize_records(spark, data_dir)) == [make_bar(None)]
    with pytest.raises(Exception, match="Unreadable date: soon"):
        ingest.normalize_records(spark, data_dir, strict=True)


def test_required_column_check_is_case_sensitive(spark, odd_dir):
    records_df = read_table(spark, odd_dir, "eod_records").withColumnRenamed(
        "close", "Close"
    )
    with pytest.raises(IngestError, match="columns close"):
        to_bars(records_df)


def test_ingests_json_records_with_differing_keys(spark, tmp_path):
    records = [
        make_api_record(open="10", note={"a": 1}),
        {"symbol": "B", "date": "2025-01-03", "low": "N/A"},
    ]
    (tmp_path / "records.json").write_text("\n".join(map(json.dumps, records)))
    bars_df = ingest.ingest_json_records(spark, str(tmp_path / "records.json"))
    assert collect_sorted_tuples(bars_df) == [
        tuple(make_bar().values()),
        (utc_timestamp("2025-01-03"), "B", *[None] * 6),
    ]
    assert collect_sorted_tuples(
        to_bars(records_to_df(spark, records))
    ) == collect_sorted_tuples(bars_df)


def test_ingests_saved_pages_as_bars(spark, tmp_path):
    for symbol in "AB":
        body = json.dumps({"data": [make_api_record(symbol=symbol)]}, indent=2)
        (tmp_path / f"{symbol}.json").write_text(body)
    bars_df = ingest.ingest_saved_pages(spark, str(tmp_path), strict=True)
    assert collect_sorted_tuples(bars_df, "symbol") == [("A",), ("B",)]


def test_uncommitted_load_is_invisible_and_reload_is_idempotent(spark, tmp_path):
    initial_responses = [
        make_response(5, [make_api_record(), make_api_record(None)]),
        make_response(6, "gone", status=500),
    ]
    data_dir = write_tables(tmp_path / "in", eod_responses=initial_responses)
    output_dir = tmp_path / "loaded"
    loader = ResponseLoader(spark, str(output_dir))
    loader.write(read_table(spark, data_dir, "eod_responses"))
    assert loader.bars().count() == 0

    for responses in (
        initial_responses,
        [
            *initial_responses,
            *initial_responses,
            make_response(2, [make_api_record()]),
            make_response(7, []),
        ],
    ):
        write_tables(tmp_path / "in", eod_responses=responses)
        ingest.incremental_ingest_job(spark, data_dir, str(tmp_path))
    files_before = sorted(output_dir.rglob("*"))
    summary_df = ingest.incremental_ingest_job(spark, data_dir, str(tmp_path))
    assert sorted(output_dir.rglob("*")) == files_before
    counts = collect_sorted_tuples(summary_df, "response_id", "bars", "quarantined")
    assert counts == [(2, 1, 0), (5, 1, 1), (7, 0, 0)]
    assert collect_sorted_tuples(loader.failed_responses(), "response_id", "body") == [
        (6, "gone")
    ]


def test_each_accepted_page_is_saved_once(spark, tmp_path):
    accepted_response = make_response(2, [make_api_record()])
    other_responses = [
        make_response(1, None),
        make_response(3, [make_api_record()]),
        make_response(4, [], page_offset=2),
    ]
    tables = {
        "eod_requests": [make_request(1, page_limit=1)],
        "eod_responses": [accepted_response, accepted_response, *other_responses],
    }
    progress_df = fetch.fetch_all_pages(
        spark, write_tables(tmp_path / "in", **tables), str(tmp_path)
    )
    assert collect_sorted_tuples(progress_df) == [(1, 1, 1, False, 1)]
    assert collect_rows(tmp_path / "pages.parquet") == [accepted_response]


def test_failed_run_preserves_existing_quarantine_and_reports_separately(
    run_ingest, tmp_path
):
    run_ingest([make_response(1, [make_api_record(), make_api_record("soon")])])
    with pytest.raises(IngestError, match="no records"):
        run_ingest([make_response(2, "down", status=500)])
    quarantine_dir = tmp_path / "quarantine/eod_data.parquet"
    assert collect_sorted_tuples(quarantine_dir / "records", "date") == [("soon",)]
    assert collect_sorted_tuples(quarantine_dir / "responses") == []
    assert collect_sorted_tuples(quarantine_dir / "failed_run/responses", "body") == [
        ("down",)
    ]


def test_duplicate_json_keys_do_not_break_page_or_error_parsing(
    run_ingest, spark, tmp_path
):
    record_json = json.dumps(make_api_record()).replace("{", '{"close": 1, ')
    page_body = f'{{"a": 1, "a": 2, "data": [7, {json.dumps(record_json)}, "\\u007b}}", {record_json}]}}'
    error_body = '{"a": 1, "a": 2, "error": {"code": "busy"}}'
    assert collect_rows(
        run_ingest([make_response(1, error_body), make_response(2, page_body)])
    ) == [make_bar()]
    failures_df = fetch.failed_responses(spark, str(tmp_path / "in"))
    assert collect_sorted_tuples(
        failures_df, "response_id", "reason", "error_code"
    ) == [(1, "no_data", "busy")]


def test_json_keys_are_case_sensitive(spark, tmp_path):
    records = [make_api_record(note="a"), make_api_record(Note="b", Close=0)]
    path = tmp_path / "records.json"
    path.write_text("\n\n".join(map(json.dumps, records)))
    assert collect_rows(ingest.ingest_json_records(spark, str(path))) == [
        make_bar(),
        make_bar(),
    ]
    assert read_records(spark, str(path)).columns == sorted(
        [*BAR_TYPES, "note", "Note", "Close"]
    )


def test_refetched_bar_matches_regardless_of_date_format(spark, tmp_path):
    pages = [
        [make_api_record("2025-01-02"), make_api_record("soon")],
        [make_api_record("2025-01-02T00:00:00+0000"), make_api_record("later")],
    ]
    data_dir = write_tables(
        tmp_path, eod_responses=[make_response(*page) for page in enumerate(pages)]
    )
    changes_df = fetch.refetched_page_changes(spark, data_dir)
    assert collect_sorted_tuples(changes_df, "same_bars", "new_bars", "gone_bars") == [
        (1, 1, 1)
    ]


@pytest.mark.usefixtures("far_from_utc")
def test_saved_pulls_with_different_schemas_are_combined_and_validated(
    spark, tmp_path, log
):
    bars_pdf = pd.DataFrame(
        [
            make_bar("2025-01-03", "BZLQ"),
            make_bar(symbol="BZLQ"),
            make_bar(None, "STRAY"),
        ]
    )
    (pulls_dir := tmp_path / "pulls").mkdir()
    bars_pdf.astype({"volume": float}).to_parquet(pulls_dir / "one [1].parquet")
    bars_pdf[:1].to_parquet(pulls_dir / "two%20")
    tz_naive_pdf = bars_pdf[:2].assign(date=bars_pdf.date.dt.tz_localize(None))
    tz_naive_pdf.iloc[:, ::-1].to_parquet(pulls_dir / "three")
    bars_pdf[1:].assign(date=bars_pdf.date.dt.date).to_parquet(pulls_dir / "four")
    combined_df = ingest.combine_saved_pulls(
        spark, str(pulls_dir), workdir=str(tmp_path)
    )
    counts = collect_sorted_tuples(
        combined_df, "date", "zoned_rows", "zoneless_rows", "calendar_rows"
    )
    assert counts == [
        (None, 1, 0, 1),
        (utc_timestamp("2025-01-02"), 1, 1, 1),
        (utc_timestamp("2025-01-03"), 2, 1, 0),
    ]
    stored_rows = collect_rows(tmp_path / "data/raw/combined_pulls.parquet")
    assert stored_rows == [
        make_bar(symbol="BZLQ"),
        make_bar("2025-01-03", "BZLQ"),
        make_bar(None, "STRAY"),
    ]
    assert "16 of 18 rules passed" in log() and 'such as [{"symbol":"STRAY",' in log()
