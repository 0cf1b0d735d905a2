"""Generate small random tables from low-cardinality values so ties and edge cases are common.

All data is synthetic, including the deliberately malformed response bodies and dates.
"""

import json
from datetime import date, timedelta
from random import Random

from closebell.plans.validate import RULE_TARGETS
from closebell.quality import rules
from closebell.schemas import BAR_VALUES
from tests.support import INF, NAN, utc_timestamp, make_request, make_response

HOT_SYMBOL = "BZLQ"
TICKERS = [
    HOT_SYMBOL,
    "KLQV",
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "É",
    "￮",
    "\U0001f600",
    "O'X",
]
INVALID_SYMBOLS = [None, "", "aaa", " AAA", "AAA ", "ＢＢＢ", "AAA,BBB", "ZZZ"]

# These dates cover a year boundary, weekends, a DST transition and a leap day.
DAYS = [
    *(date(2024, 12, 20) + timedelta(days) for days in range(45)),
    date(2024, 2, 29),
    date(2025, 3, 9),
]
TIMES = ["", "T00:00:00+0000", "T00:00:00-0000", "T20:00:00-0500", "T00:30:00+0100"]
BAD_DATES = [
    *(
        None,
        "",
        " ",
        "n/a",
        "2025-02-30",
        "2025-1-02",
        "0000-00-00",
        "31/01/2025",
        " 2025-01-02",
    ),
    *(
        "2025-01-02\n",
        "2025-01-02T00:00:00Z",
        "2025-01-02T25:00:00+0000",
        "２０２５-01-02",
    ),
]
BAD_BODIES = [
    *(
        None,
        "",
        "  ",
        "<html>502</html>",
        "null",
        "[]",
        '[{"data": []}]',
        "{}",
        '{"data": null}',
    ),
    *(
        '{"data": {}}',
        '{"data": "[]"}',
        '{"Data": []}',
        '{"data": [{"open": 1',
        '{"data": []} x',
    ),
    *("{'data': []}", '{"error": {"code": "try_later"}}', '{"error": "flat"}'),
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -1.0, 1000.0, 0.01]
EDGE_CASE_JSON_NUMBERS = [
    None,
    "N/A",
    "",
    "12.5",
    "1e2",
    "NaN",
    "5d",
    True,
    [1],
    {"close": 1},
    -3,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, skewed so one symbol has about a third of them."""
    rng = Random(seed)
    bars = _with_duplicates(rng, [_random_bar(rng) for _ in range(900)])
    records = _with_duplicates(rng, [_random_feed_record(rng, i) for i in range(700)])
    return {
        "eod_bars": bars,
        "eod_archive": [_random_archive_bar(rng, row) for row in rng.sample(bars, 150)],
        "eod_records": records,
        "eod_requests": [_random_request(rng, request_id) for request_id in range(14)],
        "eod_responses": _with_duplicates(
            rng, [_random_response(rng, i) for i in range(260)]
        ),
        "tickers": [_random_ticker(rng, symbol) for symbol in TICKERS],
        "market_holidays": [
            {"exchange": exchange, "holiday": day}
            for exchange in ("X", "Y")
            for day in rng.sample(DAYS, 8)
        ],
        "record_reviews": [
            {
                "record_id": record_id,
                "reviewed_at": utc_timestamp(day),
                "is_bad": rng.random() < 0.3,
            }
            for record_id, day in zip(
                range(600, 720), ["2025-04-14", "2025-04-15"] * 60
            )
        ],
        "lineitem": [_random_order_line(rng) for _ in range(60)],
        "quality_rules": [_random_rule(rng, rule_id) for rule_id in range(150)],
    }


def _choose_with_edge_cases(
    rng: Random, typical_values: list, edge_cases: list, edge_case_rate: float = 0.1
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_symbol(rng: Random) -> str | None:
    return _choose_with_edge_cases(
        rng, [HOT_SYMBOL] * 4 + TICKERS[:-1], INVALID_SYMBOLS
    )


def _random_timestamp(rng: Random):
    start = rng.choice(["2024-12-31T23:00", "2025-01-31T23:30", "2025-03-09T05:00"])
    minutes = rng.choice([0, 0, 5, 10, 20, 30, 50, 60, 70, 120])
    return utc_timestamp(start) + timedelta(
        minutes=minutes, microseconds=rng.choice([0, 0, 0, 1])
    )


def _random_bar_values(rng: Random) -> dict:
    typical_values = {
        "open": [10.0, 11.0],
        "high": [12.0, 12.0, 9.0],
        "low": [9.0],
        "close": [11.0],
    }
    typical_values |= {"volume": range(100, 900, 20), "adj_close": [10.5, 11.0, 11.5]}
    return {
        name: _choose_with_edge_cases(rng, typical_values[name], EDGE_CASE_NUMBERS)
        for name in BAR_VALUES
    }


def _to_int_or_none(value: float | None) -> int | None:
    return int(value) if value is not None and abs(value) < INF else None


def _random_date_string(rng: Random) -> str | None:
    return _choose_with_edge_cases(
        rng, [f"{rng.choice(DAYS)}{rng.choice(TIMES)}"], BAD_DATES, 0.15
    )


def _random_bar(rng: Random) -> dict:
    time = _choose_with_edge_cases(rng, ["00:00"], ["02:30", "23:59:59.999999"])
    timestamp = _choose_with_edge_cases(
        rng, [utc_timestamp(f"{rng.choice(DAYS)}T{time}")], [None], 0.05
    )
    return {"date": timestamp, "symbol": _random_symbol(rng), **_random_bar_values(rng)}


def _random_archive_bar(rng: Random, stored_bar: dict) -> dict:
    row = _choose_with_edge_cases(
        rng, [stored_bar], [stored_bar | _random_bar_values(rng), _random_bar(rng)], 0.4
    )
    naive_timestamp = row["date"] and row["date"].replace(tzinfo=None)
    return row | {"date": naive_timestamp, "volume": _to_int_or_none(row["volume"])}


def _random_feed_record(rng: Random, index: int) -> dict:
    bar_values = _random_bar_values(rng) | {
        "volume": _choose_with_edge_cases(rng, [100], [None, 0, -5, 9, 10**18], 0.3)
    }
    return {
        "record_id": index * 7 % 701,
        "received_at": _random_timestamp(rng),
        "date": _choose_with_edge_cases(
            rng, [_random_date_string(rng)], ["2025-01-02"], 0.4
        ),
        "symbol": _random_symbol(rng),
        **bar_values,
        "exchange": rng.choice(["X", "Y", "", None]),
        "split_factor": _choose_with_edge_cases(
            rng, [1.0], [2.0, 0.5, *EDGE_CASE_NUMBERS], 0.2
        ),
        "dividend": _choose_with_edge_cases(
            rng, [0.0], [0.5, 11.0, *EDGE_CASE_NUMBERS], 0.2
        ),
    }


def _random_request(rng: Random, request_id: int) -> dict:
    return make_request(
        request_id,
        [_random_symbol(rng) for _ in range(rng.randrange(5))],
        requested_at=_random_timestamp(rng),
        date_from=rng.choice(DAYS),
        date_to=rng.choice(DAYS),
        page_limit=rng.choice([2, 2, 2, 4, 1, 0, -2]),
    )


def _random_api_record(rng: Random) -> object:
    fields = {
        name: _choose_with_edge_cases(rng, [9, 10.25, 1e-7], EDGE_CASE_JSON_NUMBERS)
        for name in BAR_VALUES
    }
    fields |= {
        "date": _random_date_string(rng),
        "symbol": _random_symbol(rng),
        "exchange": "X",
    }
    extra_fields = [
        {"remark": 'a\n"close": 1'},
        {"previous": {"open": 1}},
        {"Open": 5, "é": None},
    ]
    fields |= _choose_with_edge_cases(rng, [{}], extra_fields, 0.2)
    record = dict(
        rng.sample(sorted(fields.items()), len(fields) - rng.choice([0, 0, 1]))
    )
    return _choose_with_edge_cases(
        rng, [record], [None, 7, "text", '{"open": 1}', [record], {}]
    )


def _random_response(rng: Random, index: int) -> dict:
    envelope = {
        "data": [
            _random_api_record(rng) for _ in range(rng.choice([0, 1, 2, 2, 2, 4, 5]))
        ]
    }
    body = json.dumps(envelope, indent=rng.choice([None, 1]), ensure_ascii=index % 2)
    return make_response(
        index * 3 % 263,
        _choose_with_edge_cases(rng, [body], BAD_BODIES, 0.25),
        _choose_with_edge_cases(rng, range(2, 16), [2], 0.3),
        page_offset=rng.choice([0, 0, 2, 2, 4, 6, 8, 1, -2]),
        fetched_at=_random_timestamp(rng),
        status=_choose_with_edge_cases(rng, [200], [None, 203, 429, 429, 500], 0.3),
    )


def _random_ticker(rng: Random, symbol: str) -> dict:
    return {
        "symbol": symbol,
        "exchange": rng.choice(["X", "X", "Y", "Z", None]),
        "listed_on": _choose_with_edge_cases(rng, [None], DAYS, 0.6),
        "delisted_on": _choose_with_edge_cases(rng, [None], DAYS, 0.4),
        "renamed_to": _choose_with_edge_cases(
            rng, [None], [*TICKERS, "ZZZ", "aaa"], 0.7
        ),
    }


def _random_order_line(rng: Random) -> dict:
    return {
        "l_orderkey": rng.randrange(30),
        "l_linenumber": rng.choice([1, 2, None]),
        "l_quantity": _choose_with_edge_cases(rng, [1.0, 5.0], EDGE_CASE_NUMBERS, 0.4),
        "l_extendedprice": _choose_with_edge_cases(
            rng, [5.0, 50.0], EDGE_CASE_NUMBERS, 0.4
        ),
        "l_returnflag": rng.choice(["A", "N", "R", "a", "", None]),
        "l_shipdate": _choose_with_edge_cases(
            rng, [utc_timestamp("1995-01-01").replace(tzinfo=None)], [None]
        ),
    }


def _random_rule(rng: Random, rule_id: int) -> dict:
    rule_class, valid_column_lists = rng.choice(
        [
            (rules.ColumnSet, [["symbol", "date", *BAR_VALUES], ["date"]]),
            (rules.NotNull, [["symbol"], ["close"], ["volume"]]),
            (rules.OfType, [["symbol"], ["date"], ["volume"]]),
            (rules.GreaterThan, [["high", "low"], ["volume", "low"]]),
            (rules.UniqueKey, [["symbol"], ["date", "symbol", "close"]]),
            (rules.RowCount, [None]),
            (rules.InSet, [["symbol"]]),
        ]
    )
    return {
        "rule_id": rule_id,
        "suite_name": f"suite {rule_id % 40}",
        "target_table": _choose_with_edge_cases(rng, RULE_TARGETS, ["elsewhere"]),
        "expectation_type": _choose_with_edge_cases(
            rng, [rule_class.kind], ["expect_luck"], 0.05
        ),
        "column_names": _choose_with_edge_cases(
            rng, valid_column_lists, [None, [None], ["Symbol"], ["vwap", "low"]]
        ),
        "type_name": _choose_with_edge_cases(
            rng, ["string", "double", "timestamp", "bigint"], [None]
        ),
        "min_value": rng.choice([None, 1, 150, 151]),
        "max_value": rng.choice([None, None, 150]),
        "value_set": rng.choice([TICKERS, [*TICKERS, *INVALID_SYMBOLS], [], None]),
    }
