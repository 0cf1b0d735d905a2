"""Data quality rule types.

A value is *missing* if it is null or NaN. Column names and values use exact, case-sensitive
matching. Rules are value objects, so identical declarations compare equal.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from closebell.functions.sql_text import nan_as_null, quoted, string_literal

Tables = Mapping[str, DataFrame]


class Rule(ABC):
    """Base class for data quality rules on a table."""

    kind: ClassVar[str]

    @property
    @abstractmethod
    def checked_columns(self) -> tuple[str, ...]:
        """The columns required to evaluate the rule."""

    @property
    def column_name(self) -> str | None:
        """The column name shown in reports, or None unless this is a single-column rule."""
        return None

    def obstacle(self, schema: StructType, tables: Tables) -> str | None:
        """Return the reason the rule cannot run against this schema, or None if it can."""
        if missing_columns := [
            name for name in self.checked_columns if name not in schema.names
        ]:
            return f"The table has no column {', '.join(map(repr, missing_columns))}"
        return self._type_obstacle(
            [schema[name].dataType for name in self.checked_columns], tables
        )

    def _type_obstacle(self, types: list[DataType], tables: Tables) -> str | None:
        return None


class SchemaRule(Rule):
    """A rule evaluated against the schema alone, without scanning data."""

    @abstractmethod
    def inspect(self, schema: StructType) -> tuple[bool, str]:
        """Return whether the rule passes, along with the observed value."""


@dataclass(frozen=True)
class RowRule(Rule):
    """A row-level rule: each row passes, fails or is exempt.

    By default a single violation fails the rule. ``tolerance`` is the fraction of evaluated rows
    allowed to fail.
    """

    tolerance: float = field(default=0.0, kw_only=True)

    def exempt(self, schema: StructType) -> str:
        """Return a SQL predicate for rows to skip: those whose checked values are all missing."""
        return " AND ".join(f"{value} IS NULL" for value in self.values(schema))

    def values(self, schema: StructType) -> list[str]:
        """Return SQL expressions for the checked columns, with NaN converted to null."""
        return [nan_as_null(schema[name]) for name in self.checked_columns]


class LocalRule(RowRule):
    """A row-level rule evaluated on each row independently."""

    @abstractmethod
    def broken(self, schema: StructType) -> str:
        """Return a SQL predicate for rows that violate the rule. It never evaluates to null."""


class KeyRule(RowRule):
    """A row-level rule evaluated once per distinct combination of checked values."""

    @abstractmethod
    def judge(self, keys_df: DataFrame, tables: Tables) -> DataFrame:
        """Add a ``broken`` flag to distinct keys (``key_0``, ``key_1``, ... and ``copies``)."""


@dataclass(frozen=True)
class _SingleColumnMixin(Rule):
    column: str

    @property
    def checked_columns(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def column_name(self) -> str:
        return self.column


@dataclass(frozen=True)
class ColumnSet(SchemaRule):
    """Check that the table has exactly these columns, in any order."""

    kind = "expect_table_columns_to_match_set"
    checked_columns = ()
    names: Iterable[str]

    def __post_init__(self):
        object.__setattr__(self, "names", frozenset(self.names))

    def inspect(self, schema: StructType) -> tuple[bool, str]:
        actual_columns = set(schema.names)
        columns_by_label = {
            "": schema.names,
            "missing: ": sorted(self.names - actual_columns),
            "extra: ": sorted(actual_columns - self.names),
        }
        details = (
            label + ", ".join(names)
            for label, names in columns_by_label.items()
            if names
        )
        return actual_columns == self.names, "; ".join(details)


@dataclass(frozen=True)
class OfType(_SingleColumnMixin, SchemaRule):
    """Check that a column has exactly this Spark SQL type; ``bigint`` does not match ``double``."""

    kind = "expect_column_values_to_be_of_type"
    type_name: str

    def inspect(self, schema: StructType) -> tuple[bool, str]:
        actual_type = schema[self.column].dataType.simpleString()
        return actual_type == self.type_name, actual_type


@dataclass(frozen=True)
class RowCount(Rule):
    """Check that the row count is within inclusive bounds. None means unbounded."""

    kind = "expect_table_row_count_to_be_between"
    checked_columns = ()
    at_least: int | None = None
    at_most: int | None = None

    def holds_for(self, count_sql: str) -> str:
        """Return a SQL predicate that checks a row count expression against the bounds."""
        lower = f"{count_sql} >= {self.at_least or 0:d}"
        return (
            lower
            if self.at_most is None
            else f"{lower} AND {count_sql} <= {self.at_most:d}"
        )


@dataclass(frozen=True)
class NotNull(_SingleColumnMixin, LocalRule):
    """Check that no value is missing. Empty strings and infinities do not count as missing."""

    kind = "expect_column_values_to_not_be_null"

    def exempt(self, schema: StructType) -> str:
        return "false"

    def broken(self, schema: StructType) -> str:
        (value,) = self.values(schema)
        return f"{value} IS NULL"


@dataclass(frozen=True)
class GreaterThan(LocalRule):
    """Check that one column is strictly greater than another. Rows missing just one value fail."""

    kind = "expect_column_pair_values_a_to_be_greater_than_b"
    greater: str
    lesser: str

    @property
    def checked_columns(self) -> tuple[str, ...]:
        return (self.greater, self.lesser)

    def _type_obstacle(self, types: list[DataType], tables: Tables) -> str | None:
        return _check_comparable_types(*types)

    def broken(self, schema: StructType) -> str:
        greater, lesser = self.values(schema)
        return f"NOT coalesce({greater} > {lesser}, {self.exempt(schema)})"


@dataclass(frozen=True)
class InSet(_SingleColumnMixin, LocalRule):
    """Check values against a small allowed set, stored as strings and cast to the column's type."""

    kind = "expect_column_values_to_be_in_set"
    allowed: Iterable[object]

    def __post_init__(self):
        allowed_strings = frozenset(
            str(value) for value in self.allowed if value is not None
        )
        object.__setattr__(self, "allowed", allowed_strings)

    def _type_obstacle(self, types: list[DataType], tables: Tables) -> str | None:
        return _check_scalar_types(types)

    def broken(self, schema: StructType) -> str:
        (value,) = self.values(schema)
        type_name = schema[self.column].dataType.simpleString()
        literals = [
            f"try_cast({string_literal(x)} AS {type_name})"
            for x in sorted(self.allowed)
        ]
        return f"NOT coalesce({value} IN ({', '.join(literals) or 'NULL'}), {value} IS NULL)"


@dataclass(frozen=True)
class InTable(_SingleColumnMixin, KeyRule):
    """Check that every value exists in a column of a lookup table, which may be of any size."""

    kind = InSet.kind
    table: str
    table_column: str

    def _type_obstacle(self, types: list[DataType], tables: Tables) -> str | None:
        if (
            self.table not in tables
            or self.table_column not in tables[self.table].columns
        ):
            return f"The allowed values, {self.table}.{self.table_column}, are not available"
        return _check_comparable_types(
            types[0], tables[self.table].schema[self.table_column].dataType
        )

    def judge(self, keys_df: DataFrame, tables: Tables) -> DataFrame:
        allowed_df = tables[self.table].selectExpr(
            f"{quoted(self.table_column)} AS allowed"
        )
        return (
            keys_df.join(allowed_df.distinct(), F.expr("key_0 = allowed"), "left")
            .withColumn("broken", F.isnull("allowed"))
            .drop("allowed")
        )


@dataclass(frozen=True)
class UniqueKey(KeyRule):
    """Check that a key is unique.

    All rows with a duplicate key fail, including the first. Missing key values compare equal.
    """

    kind = "expect_compound_columns_to_be_unique"
    columns: Iterable[str]

    def __post_init__(self):
        object.__setattr__(self, "columns", tuple(self.columns))

    @property
    def checked_columns(self) -> tuple[str, ...]:
        return self.columns

    def _type_obstacle(self, types: list[DataType], tables: Tables) -> str | None:
        return (
            _check_scalar_types(types) if types else "A key needs at least one column"
        )

    def judge(self, keys_df: DataFrame, tables: Tables) -> DataFrame:
        return keys_df.withColumn("broken", F.expr("copies > 1"))


@dataclass(frozen=True)
class InvalidRule(Rule):
    """Placeholder for an invalid stored declaration. Fails with ``reason`` instead of running."""

    checked_columns = ()
    declared_kind: str
    reason: str

    @property
    def kind(self) -> str:
        return self.declared_kind

    def obstacle(self, schema: StructType, tables: Tables) -> str:
        return self.reason


def _check_scalar_types(types: Iterable[DataType]) -> str | None:
    for data_type in types:
        if not isinstance(data_type, AtomicType) or isinstance(data_type, VariantType):
            return f"Values of type {data_type.simpleString()} cannot be compared"
    return None


def _check_comparable_types(left: DataType, right: DataType) -> str | None:
    type_families = (NumericType, (DateType, TimestampType, TimestampNTZType))
    if left == right or any(
        isinstance(left, t) and isinstance(right, t) for t in type_families
    ):
        return _check_scalar_types([left])
    return f"Type {left.simpleString()} cannot be compared with {right.simpleString()}"
