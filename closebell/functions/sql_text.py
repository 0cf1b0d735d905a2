"""SQL escaping for column names and values that come from callers or from data."""

from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Build a SQL string literal, hex-encoding the value unless it is ASCII alphanumeric."""
    if text.isascii() and text.isalnum():
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def nan_as_null(field: StructField) -> str:
    """Build SQL that replaces NaN with null in a column, since both denote a missing value."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"nanvl({quoted(field.name)}, NULL)"
    return quoted(field.name)
