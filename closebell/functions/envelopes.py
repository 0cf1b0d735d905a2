"""Parse the JSON envelope of service responses.

A success body is ``{"data": [record, ...]}`` and an error body is ``{"error": {"code": ...}}``. If
an object has duplicate keys, the last value is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.functions.sql_text import quoted

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def string_struct_ddl(field_names: Sequence[str]) -> str:
    """Build the DDL for a struct with the given fields, all typed as strings."""
    return "struct<" + ", ".join(f"{name}: string" for name in field_names) + ">"


def parse_data_records(body_col: str, record_schema: str) -> Column:
    """Parse the ``data`` array; null unless the body is a JSON object containing one.

    Non-object elements become nulls, preserving positions. ``from_json`` rejects an array with
    such elements, so those bodies fall back to parsing each element separately.
    """
    body_col = quoted(body_col)
    # Mask leading braces in strings: otherwise the string "{}" and the object {} parse identically.
    masked_body = rf"""regexp_replace({body_col}, r'"(?=[{{]|\\u007[bB])', '"_')"""
    fallback_sql = f"""
        zip_with(
            {_parse_body_sql(body_col, "data: array<string>")}.data,
            {_parse_body_sql(masked_body, "data: array<string>")}.data,
            (element, look) -> IF(
                startswith(look, '{{'), from_json(element, '{record_schema}', {_STRICT_JSON_OPTIONS}), NULL
            ))"""
    return F.expr(
        f"coalesce({_parse_body_sql(body_col, f'data: array<{record_schema}>')}.data, {fallback_sql})"
    )


def is_json_object(body_col: str) -> Column:
    """Return whether the entire body is a single JSON object."""
    return F.expr(f"{_parse_body_sql(quoted(body_col), 'unused: string')} IS NOT NULL")


def error_code(body_col: str) -> Column:
    """Extract ``error.code`` as a string; null unless the body is a JSON object containing it."""
    code = F.expr(
        f"{_parse_body_sql(quoted(body_col), 'error: struct<code: string>')}.error.code"
    )
    return F.when(is_json_object(body_col), code)


def json_type(variant_col: str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    return F.expr(f"""
        CASE substring_index(coalesce(schema_of_variant({quoted(variant_col)}), 'VOID'), '<', 1)
            WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VOID' THEN 'null'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array'
            ELSE 'number'
        END""")


def _parse_body_sql(body_sql: str, fields_ddl: str) -> str:
    """Build SQL that parses the given fields from a body, rejecting trailing content.

    Spark's parsers ignore anything after the first JSON value. The body is therefore wrapped in a
    two-element array, where trailing content causes a syntax error or changes the array size.
    """
    parsed_sql = f"from_json(concat('[', {body_sql}, ',null]'), 'array<struct<{fields_ddl}>>', {_STRICT_JSON_OPTIONS})"
    return (
        f"transform(array({parsed_sql}), pair -> IF(size(pair) = 2, pair[0], NULL))[0]"
    )
