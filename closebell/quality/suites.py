"""Named rule suites, including the library's built-in suites."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from closebell.quality.rules import (
    ColumnSet,
    GreaterThan,
    InSet,
    InTable,
    NotNull,
    OfType,
    RowCount,
    RowRule,
    Rule,
    UniqueKey,
)
from closebell.schemas import BAR_COLUMNS, BAR_KEY, BAR_TYPES

STANDARD_SUITE_NAME = "stock_data_expectation_suite"

# Bar columns that must not be null, and the order in which a suite checks column types.
REQUIRED_COLUMNS = ("date", "symbol", "open", "close", "volume")
TYPED_COLUMNS = (
    "date",
    "symbol",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
)

COMPLETENESS_RULES = tuple(NotNull(name) for name in REQUIRED_COLUMNS)
PRICE_ORDER_RULE = GreaterThan("high", "low")
UNIQUE_BAR_KEY_RULE = UniqueKey(BAR_KEY)
KNOWN_SYMBOL_RULE = InTable("symbol", "tickers", "symbol")


@dataclass(frozen=True)
class Suite:
    """A named collection of rules, deduplicated and kept in declaration order."""

    name: str
    rules: Iterable[Rule]

    def __post_init__(self):
        object.__setattr__(self, "rules", tuple(dict.fromkeys(self.rules)))

    @property
    def numbered(self) -> dict[int, Rule]:
        """All rules, keyed by 1-based ordinal."""
        return dict(enumerate(self.rules, start=1))

    @property
    def row_rules(self) -> dict[int, RowRule]:
        """The row-level rules, keyed by ordinal."""
        return {
            i: rule for i, rule in self.numbered.items() if isinstance(rule, RowRule)
        }

    @property
    def kinds(self) -> list[str]:
        return sorted({rule.kind for rule in self.rules})


def build_bar_suite(
    name: str = STANDARD_SUITE_NAME,
    column_types: Mapping[str, str] = BAR_TYPES,
    symbols: Iterable[str] | None = None,
) -> Suite:
    """Build the standard 18-rule bar suite. Allowed ``symbols`` default to those in ``tickers``."""
    return Suite(
        name,
        [
            ColumnSet(BAR_COLUMNS),
            *COMPLETENESS_RULES,
            *(OfType(column, column_types[column]) for column in TYPED_COLUMNS),
            PRICE_ORDER_RULE,
            UNIQUE_BAR_KEY_RULE,
            RowCount(at_least=1),
            KNOWN_SYMBOL_RULE if symbols is None else InSet("symbol", symbols),
        ],
    )


def build_archive_suite(name: str = "archive_suite") -> Suite:
    """Build the standard suite for the legacy schema: timezone-naive dates and integer volumes."""
    return build_bar_suite(
        name, {**BAR_TYPES, "date": "timestamp_ntz", "volume": "bigint"}
    )


def build_order_line_suite(name: str = "order_line_suite") -> Suite:
    """Build a suite for an order line table, using the same rule types as for price data."""
    return Suite(
        name,
        [
            NotNull("l_shipdate"),
            NotNull("l_quantity"),
            OfType("l_quantity", "double"),
            OfType("l_linenumber", "bigint"),
            GreaterThan("l_extendedprice", "l_quantity"),
            UniqueKey(["l_orderkey", "l_linenumber"]),
            RowCount(at_least=1),
            InSet("l_returnflag", ["A", "N", "R"]),
        ],
    )
