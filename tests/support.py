"""Helpers for building small tables and comparing results."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebell.operators.skew import MIN_HOT_ROWS_SETTING
from closebell.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf

# Simulate large inputs by disabling automatic broadcast joins and lowering the hot key threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_HOT_ROWS_SETTING: "3",
}
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/St_Johns"}

SCHEMAS = {
    **TABLE_SCHEMAS,
    "eod_archive": """
        date timestamp_ntz, open double, high double, low double, close double, volume bigint,
        symbol string, adj_close double""",
    "lineitem": """
        l_orderkey bigint, l_linenumber int, l_quantity double, l_extendedprice double,
        l_returnflag string, l_shipdate timestamp_ntz""",
}

_DEFAULT_BAR_VALUES = {
    "open": 10.0,
    "high": 12.0,
    "low": 9.0,
    "close": 11.0,
    "volume": 100,
    "adj_close": 11.0,
}


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO date or datetime string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_bar(
    day: str | None = "2025-01-02", symbol: str | None = "AAA", **overrides
) -> dict:
    """Build a stored bar from valid defaults and any ``overrides``."""
    return {
        "date": day and utc_timestamp(day),
        "symbol": symbol,
        **_DEFAULT_BAR_VALUES,
        **overrides,
    }


def make_api_record(
    day: str | None = "2025-01-02", symbol: str | None = "AAA", **overrides
) -> dict:
    """Build a raw API record from valid defaults and any ``overrides``."""
    return {"date": day, "symbol": symbol, **_DEFAULT_BAR_VALUES, **overrides}


def make_delivery(
    record_id: int, received: str, day="2025-01-02", symbol="AAA", **overrides
) -> dict:
    """Build a feed record."""
    return {
        "record_id": record_id,
        "received_at": utc_timestamp(received),
        **make_api_record(day, symbol, **overrides),
    }


def make_steady_feed(spark: SparkSession, deliveries_per_bar: int = 1) -> DataFrame:
    """Build a 100-day feed for 400 symbols, with occasional splits and dividends."""
    return spark.range(40_000 * deliveries_per_bar).selectExpr(
        "id AS record_id",
        "timestamp_seconds(id) AS received_at",
        "string(DATE '2025-01-01' + int(id DIV 400 % 100)) AS date",
        "'S' || id % 400 AS symbol",
        *(
            f"10D + id % 7 AS {name}"
            for name in ("open", "high", "low", "close", "adj_close")
        ),
        "100L AS volume",
        "IF(id % 101 = 0, 2D, 1D) AS split_factor",
        "IF(id % 53 = 0, 0.5D, 0D) AS dividend",
    )


def make_response(
    response_id: int, body: list | str | None, request_id: int = 1, **overrides
) -> dict:
    """Build a response, with status 200 by default. A list body is wrapped in a JSON envelope."""
    return {
        "response_id": response_id,
        "request_id": request_id,
        "page_offset": 0,
        "fetched_at": utc_timestamp("2025-01-03"),
        "status": 200,
        "body": json.dumps({"data": body}) if isinstance(body, list) else body,
        **overrides,
    }


def make_request(request_id: int, symbols=("AAA",), **overrides) -> dict:
    """Build a request that covers the first ten days of 2025 by default."""
    return {
        "request_id": request_id,
        "requested_at": utc_timestamp("2025-01-03"),
        "symbols": list(symbols),
        "date_from": utc_timestamp("2025-01-01").date(),
        "date_to": utc_timestamp("2025-01-10").date(),
        "page_limit": 1000,
        **overrides,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as a single Parquet file and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def append_table_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet part file to a table directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".landing")
    (table_dir / ".landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def collect_rows(table: DataFrame | pa.Table | Path | str) -> list[dict]:
    """Collect the rows of a DataFrame, Arrow table or Parquet path, with timestamps in UTC."""
    if isinstance(table, (Path, str)):
        table = pq.read_table(table)
    return _cast_to_utc(table).to_pylist()


def collect_sorted_tuples(
    table: DataFrame | pa.Table | Path | str, *columns: str
) -> list[tuple]:
    """Collect rows as tuples of ``columns`` (all by default), sorted with nulls first."""
    tuples = [
        tuple(row[name] for name in columns or row) for row in collect_rows(table)
    ]
    return sorted(tuples, key=_sort_key)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = _cast_to_utc(actual)
    expected = _cast_to_utc(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted_tuples(actual), collect_sorted_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _cast_to_utc(table: DataFrame | pa.Table) -> pa.Table:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    utc_type = pa.timestamp("us", "UTC")
    types = [
        utc_type if getattr(dtype, "tz", None) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _sort_key(row: tuple) -> list:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
