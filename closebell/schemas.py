"""Schemas for bars and input tables, and default ingestion parameters."""

from datetime import date

BAR_KEY = ("date", "symbol")
BAR_VALUES = ("open", "high", "low", "close", "volume", "adj_close")
BAR_COLUMNS = BAR_KEY + BAR_VALUES
BAR_TYPES = {
    "date": "timestamp",
    "symbol": "string",
    **dict.fromkeys(BAR_VALUES, "double"),
}
BAR_SCHEMA = ", ".join(f"{name} {type_name}" for name, type_name in BAR_TYPES.items())
RAW_BAR_SCHEMA = BAR_SCHEMA.replace("date timestamp", "date string")

TABLE_SCHEMAS = {
    "eod_bars": BAR_SCHEMA,
    "eod_requests": """
        request_id bigint, requested_at timestamp, symbols array<string>,
        date_from date, date_to date, page_limit int""",
    "eod_responses": """
        response_id bigint, request_id bigint, page_offset int, fetched_at timestamp,
        status int, body string""",
    "eod_records": """
        record_id bigint, received_at timestamp, date string, symbol string,
        open double, high double, low double, close double, volume bigint, adj_close double,
        exchange string, split_factor double, dividend double, remark string""",
    "tickers": """
        symbol string, issuer string, exchange string,
        listed_on date, delisted_on date, renamed_to string""",
    "market_holidays": "exchange string, holiday date",
    "quality_rules": """
        rule_id bigint, suite_name string, target_table string, expectation_type string,
        column_names array<string>, type_name string, min_value bigint, max_value bigint,
        value_set array<string>, value_table string, value_column string, tolerance double""",
    "record_reviews": "record_id bigint, reviewed_at timestamp, is_bad boolean",
}

# Default request parameters.
DEFAULT_SYMBOLS = ("BZLQ", "KLQV", "NUXQ", "ORVZ", "QWENZ", "TQMB", "VRNQ")
DEFAULT_START = date(2025, 1, 1)
DEFAULT_END = date(2025, 1, 10)
DEFAULT_PAGE_LIMIT = 1000

# Date range of a full historical load.
HISTORY_START = date(2020, 1, 1)
HISTORY_END = date(2025, 11, 2)
