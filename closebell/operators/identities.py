"""Entity resolution for symbols: follow ticker renames and group symbols with duplicate bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.numbers import is_finite
from closebell.operators.bars import HAS_KEY
from closebell.operators.graphs import resolve_chain_ends, connected_components
from closebell.operators.series import with_trade_date
from closebell.operators.skew import lookup_join
from closebell.sources.parquet import materialize

_OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")


def resolve_current_symbols(tickers: DataFrame) -> DataFrame:
    """Return each ticker's ``current_symbol`` after all renames and the number of ``hops`` to it.

    ``status`` is ``resolved`` if that symbol is in ``tickers``, ``dangling`` if it is not, and
    ``loop`` if the renames lead into a cycle.
    """
    renames = tickers.where("renamed_to IS NOT NULL")
    chain_ends = resolve_chain_ends(
        renames.selectExpr("symbol AS node", "renamed_to AS successor")
    )
    known_symbols = tickers.selectExpr("symbol AS chain_end", "true AS listed")
    renamed = lookup_join(chain_ends, known_symbols, ["chain_end"], "left").selectExpr(
        "node AS symbol",
        """CASE WHEN chain_end IS NULL THEN 'loop'
                WHEN listed THEN 'resolved'
                ELSE 'dangling' END AS status""",
        "chain_end AS current_symbol",
        "int(hops) AS hops",
    )
    unchanged = tickers.where("renamed_to IS NULL").selectExpr(
        "symbol", "'resolved' AS status", "symbol AS current_symbol", "0 AS hops"
    )
    return renamed.unionByName(unchanged)


def with_current_symbol(bars: DataFrame, symbol_mapping: DataFrame) -> DataFrame:
    """Add ``current_symbol`` to every bar, or null if the symbol cannot be resolved."""
    return lookup_join(
        bars, symbol_mapping.select("symbol", "current_symbol"), ["symbol"], "left"
    )


def build_firm_histories(
    symbol_mapping: DataFrame, relabelled_bars: DataFrame
) -> DataFrame:
    """Add each firm's history length and start date to ``resolve_current_symbols`` output.

    A firm's history consists of the days on which any of its symbols has a bar.
    """
    histories = (
        with_trade_date(relabelled_bars.where("current_symbol IS NOT NULL"))
        .groupBy("current_symbol")
        .agg(
            F.expr("count(DISTINCT trade_date) AS days"),
            F.expr("min(trade_date) AS start"),
        )
    )
    return lookup_join(
        symbol_mapping, histories, ["current_symbol"], "left"
    ).selectExpr(
        *symbol_mapping.columns,
        "IF(status = 'loop', NULL, coalesce(days, 0)) AS history_days",
        "start AS history_start",
    )


def find_duplicate_symbol_groups(bars: DataFrame) -> DataFrame:
    """Group symbols that share a traded bar (same timestamp and OHLCV), directly or transitively.

    Symbols that share a bar are linked to the smallest of them rather than pairwise, so the edge
    count is linear in the number of symbols instead of quadratic.
    """
    match_cols = ["date", *_OHLCV_COLUMNS]
    traded_bars = (
        bars.where(f"{HAS_KEY} AND high > low AND volume > 0")
        .where(is_finite(*_OHLCV_COLUMNS))
        .select(*match_cols, "symbol")
    )
    shared_bars = (
        traded_bars.groupBy(*match_cols)
        .agg(F.expr("min(symbol) AS least"), F.expr("max(symbol) AS greatest"))
        .where("least != greatest")
        .drop("greatest")
    )
    matches = materialize(
        lookup_join(traded_bars, shared_bars, match_cols)
        .drop(*_OHLCV_COLUMNS)
        .distinct()
    )
    edges = (
        matches.where("symbol != least")
        .selectExpr("symbol AS a", "least AS b")
        .distinct()
    )
    members = connected_components(edges).selectExpr(
        "node AS symbol", "root AS group_symbol"
    )
    group_sizes = members.groupBy("group_symbol").agg(F.expr("count(*) AS group_size"))
    shared_day_counts = matches.groupBy("symbol").agg(
        F.expr("count(DISTINCT date) AS shared_days")
    )
    return lookup_join(members, group_sizes, ["group_symbol"]).join(
        shared_day_counts, "symbol"
    )
