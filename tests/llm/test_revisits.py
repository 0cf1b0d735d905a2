"""Tests for WARC parsing and revisit resolution, using synthetic archive records."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from closebell.llm.revisits import resolve_revisits
from closebell.llm.warc import canonical_url, parse_records
from closebell.session import create_local_df
from tests.llm.corpus import with_colliding_columns
from tests.support import utc_timestamp, collect_rows, collect_sorted_tuples

URL = "http://example.org/a"
REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"


def record(
    name: str,
    offset_seconds: int | None,
    http_message: str,
    url: str = URL,
    **fields: str,
) -> bytes:
    timestamp = (
        "never"
        if offset_seconds is None
        else f"{utc_timestamp('2025-01-01') + timedelta(0, offset_seconds):%FT%TZ}"
    )
    block = http_message.encode("latin-1")
    fields = {"Record-ID": name, "Date": timestamp, "Target-URI": url, **fields}
    warc_headers = "".join(
        f"WARC-{key.replace('_', '-')}: {value}\r\n" for key, value in fields.items()
    )
    return (
        f"WARC/1.1\r\n{warc_headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_response_record(
    name: str,
    offset_seconds: int | None,
    *headers: str,
    body=None,
    status=200,
    **kwargs,
) -> bytes:
    http_message = "\r\n".join(
        [f"HTTP/1.1 {status} OK", *headers, "", name if body is None else body]
    )
    return record(name, offset_seconds, http_message, Type="response", **kwargs)


def make_revisit_record(
    name: str, offset_seconds: int | None, *headers: str, **kwargs
) -> bytes:
    http_message = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""])
    profile = REVISIT_PROFILE_PREFIX + "server-not-modified"
    return record(
        name, offset_seconds, http_message, Type="revisit", Profile=profile, **kwargs
    )


def parse_archive(spark, records):
    return parse_records(
        create_local_df(spark, zip(records), "record binary").repartition(4)
    )


@pytest.mark.usefixtures("far_from_utc")
def test_parses_record_and_preserves_payload_bytes(spark):
    raw_record = make_response_record(
        "r", 5, 'ETag:  "a:b"', "X-Long: one", " two", body="\xff\r\n\r\n\xe9\r\n"
    )
    assert collect_rows(parse_archive(spark, [raw_record])) == [
        {
            "record_id": "r",
            "warc_type": "response",
            "profile": None,
            "url": URL,
            "captured_at": utc_timestamp("2025-01-01T00:00:05"),
            "payload_digest": None,
            "status": 200,
            "headers": [
                {"name": "ETag", "value": '"a:b"'},
                {"name": "X-Long", "value": "one two"},
            ],
            "payload": b"\xff\r\n\r\n\xe9\r\n",
        }
    ]


def test_canonicalizes_urls_without_merging_distinct_ones(spark):
    expected_by_url = {
        "HTTP://Example.ORG:80": "http://example.org/",
        "https://example.org:443/A?b=2&utm_source=x&a=1#top": "https://example.org/A?a=1&b=2",
        "https://example.org:80/a/?&": "https://example.org:80/a/",
        "http://Ann@Example.org:/%7eann/%41%2f%c3%a9": "http://Ann@example.org/~ann/A%2F%C3%A9",
        "http://example.org/%/%zz%4?%62=%26&a=%2541": "http://example.org/%/%zz%4?a=%2541&b=%26",
        "http://example.org/a/./b/../../../c//d/..": "http://example.org/c//",
        "http://example.org/a/%2E%2e/..b/.": "http://example.org/..b/",
        **dict.fromkeys(["/relative", "", None]),
    }
    urls_df = create_local_df(spark, zip(expected_by_url), "url string")
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect())
        == expected_by_url
    )


def test_cache_validators_determine_outcome(spark):
    etag = 'ETag: "1"'
    weak_etag = 'etag: W/"1"'
    last_modified = "Last-Modified: Monday"
    cases = {
        "strong": ([etag], [etag], {}, "resolved"),
        "weak": ([etag], [weak_etag], {}, "resolved"),
        "strong-for-weak": ([weak_etag], [etag], {}, "validator_mismatch"),
        "tag-before-date": (
            [etag, last_modified],
            ['ETag: "2"', last_modified],
            {},
            "validator_mismatch",
        ),
        "unknown-tag": ([last_modified], [etag], {}, "validator_mismatch"),
        "date": ([etag, last_modified], [last_modified], {}, "resolved"),
        "other-date": (
            [last_modified],
            ["Last-Modified: Friday"],
            {},
            "validator_mismatch",
        ),
        "digest": ([], [], {"Payload_Digest": "sha1:A"}, "resolved"),
        "other-digest": (
            [etag],
            [etag],
            {"Payload_Digest": "sha1:B"},
            "validator_mismatch",
        ),
        "nothing": ([etag], [], {}, "no_validator"),
    }
    records = []
    for name, (response_headers, revisit_headers, fields, _) in cases.items():
        records.append(
            make_response_record(
                "full", 1, *response_headers, url=URL + name, Payload_Digest="sha1:A"
            )
        )
        records.append(
            make_revisit_record(name, 2, *revisit_headers, url=URL + name, **fields)
        )
    rows = collect_rows(resolve_revisits(parse_archive(spark, records)))
    assert {row["record_id"]: row["outcome"] for row in rows} == {
        case_name: case[3] for case_name, case in cases.items()
    }
    assert all(
        (row["payload"] == b"full") == (row["outcome"] == "resolved") for row in rows
    )


def test_only_permitted_headers_are_merged(spark):
    response_headers = [
        'ETag: "1"',
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "Expires: soon",
    ]
    revisit_headers = [
        'etag: "1"',
        "Content-Length: 0",
        "VARY: c",
        "Age: 5",
        "Set-Cookie: x",
    ]
    records_df = parse_archive(
        spark,
        [
            make_response_record("full", 1, *response_headers),
            make_revisit_record("again", 2, *revisit_headers),
        ],
    )
    (row,) = collect_rows(resolve_revisits(records_df))
    merged_headers = [
        f"{header['name']}: {header['value']}" for header in row["headers"]
    ]
    assert merged_headers == [
        "Content-Length: 4",
        "Expires: soon",
        'etag: "1"',
        "VARY: c",
        "Age: 5",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_resolves_to_latest_prior_response_with_skewed_urls(spark):
    rng, etag = Random(0), 'ETag: "1"'

    def generate_capture(index: int) -> tuple[int, str, str]:
        return rng.randrange(40), f"n{index}", URL + str(max(rng.randrange(-20, 20), 0))

    responses = [generate_capture(n) for n in range(60)]
    revisits = [generate_capture(n) for n in range(60, 600)]
    records = [
        make_response_record(name, offset_seconds, etag, url=url)
        for offset_seconds, name, url in responses
    ]
    records += [
        make_revisit_record(name, offset_seconds, etag, url=f"{url}#part")
        for offset_seconds, name, url in revisits
    ]
    expected = []
    for offset_seconds, name, url in revisits:
        latest = max(
            (
                response
                for response in responses
                if response[2] == url and response[0] < offset_seconds
            ),
            default=None,
        )
        expected.append((name, latest and latest[1], latest and latest[1].encode()))
    resolved_df = resolve_revisits(parse_archive(spark, records))
    assert collect_sorted_tuples(
        resolved_df, "record_id", "response_id", "payload"
    ) == sorted(expected)


def test_handles_edge_case_records(spark):
    etag, large_body = 'ETag: "1"', "x" * 3_000_000
    edge_cases = [
        None,
        b"",
        b"not a record",
        *[make_response_record("long", 1, etag, body=large_body)] * 2,
    ]
    edge_cases += [
        make_response_record("missing", 2, etag, status=404),
        make_response_record("timeless", None, etag),
    ]
    edge_cases += [
        *[make_revisit_record("twice", 3, etag)] * 2,
        make_response_record("empty", 4, etag, body=""),
    ]
    edge_cases += [
        make_response_record("plain-304", 5, etag, status=304),
        make_revisit_record("no-time", None, etag),
    ]
    edge_cases += [
        make_response_record("lost", 1, etag, url=""),
        make_revisit_record("no-url", 5, etag, url=""),
    ]
    edge_cases.append(
        record(
            "same",
            6,
            "",
            Type="revisit",
            Profile=REVISIT_PROFILE_PREFIX + "identical-payload-digest",
        )
    )
    records_df = with_colliding_columns(
        parse_archive(spark, edge_cases), "outcome", "canonical_url", "match"
    )
    assert collect_sorted_tuples(
        resolve_revisits(records_df), "record_id", "outcome", "payload"
    ) == [
        ("no-time", "no_earlier_response", None),
        ("no-url", "no_earlier_response", None),
        ("plain-304", "resolved", b""),
        *[("twice", "resolved", large_body.encode())] * 2,
    ]
    assert resolve_revisits(records_df.limit(0)).count() == 0
