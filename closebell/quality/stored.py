"""Serialize, load and run suites stored as one row per rule in the ``quality_rules`` schema."""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from closebell.operators.stacking import union_tables
from closebell.quality.results import run_rules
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
    Tables,
    UniqueKey,
    InvalidRule,
)
from closebell.quality.suites import Suite
from closebell.schemas import TABLE_SCHEMAS
from closebell.session import create_local_df

_ARGUMENT_COLUMNS = (
    "column_names",
    "type_name",
    "min_value",
    "max_value",
    "value_set",
    "value_table",
    "value_column",
    "tolerance",
)


def suite_to_table(spark: SparkSession, suite: Suite, target_table: str) -> DataFrame:
    """Convert a suite to a DataFrame, using each rule's ordinal as its ``rule_id``."""
    rows = [
        (
            ordinal,
            suite.name,
            target_table,
            rule.kind,
            *map(_serialize_rule_arguments(rule).get, _ARGUMENT_COLUMNS),
        )
        for ordinal, rule in suite.numbered.items()
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["quality_rules"])


def load_suite(rules_df: DataFrame, name: str) -> Suite:
    """Load the suite called ``name`` from a rule table."""
    rows = _collect_declarations(rules_df.where(F.col("suite_name") == name))
    if not rows:
        raise LookupError(f"No suite is saved as {name!r}")
    return Suite(name, map(_parse_rule, rows))


def run_declared_rules(
    rules_df: DataFrame,
    tables: Tables,
    value_tables: Callable[..., Tables] = lambda *_: {},
) -> DataFrame:
    """Run each declared rule against its target table and return one result per ``rule_id``.

    Suites on the same table share scans, and duplicate rules are evaluated once.
    ``value_tables`` loads, by name, any allowed-value lookup tables missing from ``tables``.
    """
    spark = rules_df.sparkSession
    rows = _collect_declarations(rules_df)
    rules_by_table: dict[str, dict[int, Rule]] = defaultdict(dict)
    missing_table_rules: dict[int, Rule] = {}
    for row in rows:
        if row.target_table in tables:
            rules_by_table[row.target_table][row.rule_id] = _parse_rule(row)
        else:
            reason = f"There is no table {row.target_table!r}"
            missing_table_rules[row.rule_id] = InvalidRule(row.expectation_type, reason)
    tables_to_load = {row.asDict().get("value_table") for row in rows} - {None, *tables}
    all_tables = {**value_tables(*tables_to_load), **tables}
    results = [
        run_rules(tables[name], rules, all_tables)
        for name, rules in rules_by_table.items()
    ]
    if missing_table_rules or not results:
        results.append(run_rules(spark.range(0), missing_table_rules))
    suite_rows = [(row.rule_id, row.suite_name) for row in rows]
    suites_df = create_local_df(spark, suite_rows, "rule_id bigint, suite_name string")
    return suites_df.join(union_tables(results), "rule_id")


def summarize_rule_types(rules_df: DataFrame) -> DataFrame:
    """Count the rules and distinct referenced columns per suite and rule type."""
    return (
        rules_df.selectExpr(
            "suite_name",
            "expectation_type",
            "posexplode_outer(column_names) AS (place, name)",
        )
        .groupBy("suite_name", "expectation_type")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS rule_count"),
            F.expr("count(DISTINCT name) AS column_count"),
        )
    )


def _collect_declarations(rules_df: DataFrame) -> list[Row]:
    """Collect rule declarations to the driver, sorted by ``rule_id``.

    Rules are configuration: the driver needs all of them to build the query plan's expressions.
    """
    return sorted(rules_df.collect(), key=lambda row: row.rule_id)


def _serialize_rule_arguments(rule: Rule) -> dict[str, object]:
    common_args = {"column_names": list(rule.checked_columns)}
    if isinstance(rule, RowRule):
        common_args["tolerance"] = rule.tolerance
    match rule:
        case ColumnSet():
            return {"column_names": sorted(rule.names)}
        case RowCount():
            return {"min_value": rule.at_least, "max_value": rule.at_most}
        case OfType():
            return common_args | {"type_name": rule.type_name}
        case InSet():
            return common_args | {"value_set": sorted(rule.allowed)}
        case InTable():
            return common_args | {
                "value_table": rule.table,
                "value_column": rule.table_column,
            }
    return common_args


def _parse_rule(row: Row) -> Rule:
    rule = _parse_strict_rule(row)
    tolerance = row.asDict().get("tolerance")
    return (
        replace(rule, tolerance=tolerance)
        if tolerance and isinstance(rule, RowRule)
        else rule
    )


def _parse_strict_rule(row: Row) -> Rule:
    args = {name: value for name, value in row.asDict().items() if value is not None}
    columns = None if None in args.get("column_names", []) else args.get("column_names")
    match row.expectation_type, columns, args:
        case RowCount.kind, _, _:
            return RowCount(args.get("min_value"), args.get("max_value"))
        case ColumnSet.kind, [*names], _:
            return ColumnSet(names)
        case UniqueKey.kind, [*names], _:
            return UniqueKey(names)
        case GreaterThan.kind, [greater, lesser], _:
            return GreaterThan(greater, lesser)
        case NotNull.kind, [column], _:
            return NotNull(column)
        case OfType.kind, [column], {"type_name": type_name}:
            return OfType(column, type_name)
        case InSet.kind, [column], {"value_set": allowed}:
            return InSet(column, allowed)
        case (
            InTable.kind,
            [column],
            {"value_table": table, "value_column": table_column},
        ):
            return InTable(column, table, table_column)
    return InvalidRule(
        row.expectation_type, "The kind is unknown or its arguments do not fit it"
    )
