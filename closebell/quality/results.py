"""Evaluate rules against a DataFrame, producing one result per rule.

Schema rules read no rows. All local rules and row counts share a single scan. Each key rule scans
only its own columns and pre-aggregates them before the shuffle. When a string column is looked up
in another table, a small number of local rules can share that scan instead of needing their own.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from closebell.operators.stacking import union_tables
from closebell.quality.rules import (
    InTable,
    KeyRule,
    LocalRule,
    RowCount,
    RowRule,
    Rule,
    SchemaRule,
    Tables,
)
from closebell.quality.suites import Suite
from closebell.session import create_local_df

logger = logging.getLogger(__name__)

COUNT_COLUMNS = ("element_count", "missing_count", "unexpected_count")
COUNT_SCHEMA = ", ".join(f"{name} bigint" for name in ("ordinal", *COUNT_COLUMNS))

_DECLARATION_SCHEMA = """
    rule_id bigint, expectation_type string, column_name string, ordinal bigint,
    tolerance double, verdict boolean, found string, error string"""

# Each local rule that shares a lookup's scan adds two counters per distinct value.
_MAX_RULES_IN_LOOKUP = 8


def run_suite(df: DataFrame, suite: Suite, tables: Tables | None = None) -> DataFrame:
    """Return the results of ``run_rules`` with the ``suite_name`` and each rule's ``ordinal``."""
    results = run_rules(df, suite.numbered, tables)
    return results.select(
        F.lit(suite.name).alias("suite_name"), F.expr("int(rule_id) AS ordinal"), "*"
    ).drop("rule_id")


def run_rules(
    df: DataFrame, rules: Mapping[int, Rule], tables: Tables | None = None
) -> DataFrame:
    """Return one result per ``rule_id``. ``tables`` holds the lookup tables for ``InTable`` rules.

    For row rules, ``element_count`` counts all rows, ``missing_count`` exempt rows and
    ``unexpected_count`` violating rows; ``unexpected_percent`` excludes exempt rows.
    Other rules report an ``observed_value``. A rule that cannot run fails with an ``error`` and
    does not stop the others. ``details`` is a human-readable summary of the result.
    """
    schema, tables = df.schema, tables or {}
    ordinals: dict[Rule, int] = {}
    declarations = []
    for rule_id, rule in rules.items():
        ordinal, success, observed_value = None, None, None
        if error := rule.obstacle(schema, tables):
            success = False
        elif isinstance(rule, SchemaRule):
            success, observed_value = rule.inspect(schema)
        else:
            ordinal = ordinals.setdefault(rule, len(ordinals))
        tolerance = rule.tolerance if isinstance(rule, RowRule) else None
        declarations.append(
            (
                rule_id,
                rule.kind,
                rule.column_name,
                ordinal,
                tolerance,
                success,
                observed_value,
                error,
            )
        )

    counts = count_violations(
        df, {ordinal: rule for rule, ordinal in ordinals.items()}, tables
    )
    declarations_df = create_local_df(
        df.sparkSession, declarations, _DECLARATION_SCHEMA
    )
    return _format_results(declarations_df.join(F.broadcast(counts), "ordinal", "left"))


def _format_results(metrics: DataFrame) -> DataFrame:
    evaluated_count = "(element_count - missing_count)"
    within_tolerance = f"try_divide(unexpected_count, {evaluated_count}) <= tolerance"
    return (
        metrics.selectExpr("*", "tolerance IS NOT NULL AS per_row")
        .selectExpr(
            "rule_id",
            "expectation_type",
            "column_name",
            f"coalesce(verdict, {within_tolerance}, unexpected_count = 0) AS success",
            *(f"IF(per_row, {name}, NULL) AS {name}" for name in COUNT_COLUMNS),
            "IF(per_row, NULL, coalesce(found, element_count || ' rows')) AS observed_value",
            "error",
        )
        .selectExpr(
            "*",
            f"try_divide(100D * unexpected_count, {evaluated_count}) AS unexpected_percent",
        )
        .selectExpr(
            "*",
            f"""coalesce(
                error,
                'found ' || observed_value,
                unexpected_count || ' of ' || {evaluated_count} || ' judged rows break it') AS details""",
        )
    )


def count_violations(
    df: DataFrame, rules: Mapping[int, Rule], tables: Tables
) -> DataFrame:
    """Return exactly one ``COUNT_SCHEMA`` row per rule. All rules must be runnable."""
    non_key_rules = {
        ordinal: rule
        for ordinal, rule in rules.items()
        if not isinstance(rule, KeyRule)
    }
    lookup_ordinal = _find_shared_scan_lookup(rules, df.schema)
    counts = [
        _aggregate_rule_counts(
            keys,
            {ordinal: rules[ordinal]}
            | (non_key_rules if ordinal == lookup_ordinal else {}),
        )
        for ordinal, keys in evaluate_key_rules(df, rules, tables).items()
    ]
    if non_key_rules and lookup_ordinal is None:
        totals = df.selectExpr(
            "count(*) AS copies", *_local_rule_aggregates(rules, df.schema)
        )
        counts.append(_aggregate_rule_counts(totals, non_key_rules))
    if not counts:
        return create_local_df(df.sparkSession, [], COUNT_SCHEMA)
    return union_tables(counts)


def evaluate_key_rules(
    df: DataFrame, rules: Mapping[int, Rule], tables: Tables
) -> dict[int, DataFrame]:
    """Run ``evaluate_keys`` for each key rule. One lookup may also compute local rule counts."""
    lookup_ordinal = _find_shared_scan_lookup(rules, df.schema)
    aggregates = _local_rule_aggregates(rules, df.schema)
    return {
        ordinal: evaluate_keys(
            df, rule, tables, aggregates if ordinal == lookup_ordinal else ()
        )
        for ordinal, rule in rules.items()
        if isinstance(rule, KeyRule)
    }


def _find_shared_scan_lookup(
    rules: Mapping[int, Rule], schema: StructType
) -> int | None:
    """Return the ordinal of the lookup rule whose scan the local rules can share, if any.

    Only string columns qualify, since a number may match several allowed values of another type.
    """
    if (
        sum(isinstance(rule, LocalRule) for rule in rules.values())
        > _MAX_RULES_IN_LOOKUP
    ):
        return None
    for ordinal, rule in rules.items():
        if isinstance(rule, InTable) and schema[rule.column].dataType == StringType():
            return ordinal
    return None


def _local_rule_aggregates(rules: Mapping[int, Rule], schema: StructType) -> list[str]:
    """Build SQL aggregates that count the exempt and violating rows for each local rule."""
    aggregates = []
    for ordinal, rule in rules.items():
        if isinstance(rule, LocalRule):
            aggregates.append(f"count_if({rule.exempt(schema)}) AS exempt_{ordinal}")
            aggregates.append(f"count_if({rule.broken(schema)}) AS broken_{ordinal}")
    return aggregates


def _aggregate_rule_counts(
    group_counts: DataFrame, rules: Mapping[int, Rule]
) -> DataFrame:
    """Sum per-group row counts (``copies``) and counters into one ``COUNT_SCHEMA`` row per rule."""
    count_structs = ", ".join(_rule_counts_sql(*item) for item in rules.items())
    return group_counts.selectExpr(f"inline(array({count_structs}))").toDF(
        "ordinal", *COUNT_COLUMNS
    )


def _rule_counts_sql(ordinal: int, rule: RowRule | RowCount) -> str:
    row_count = "coalesce(sum(copies), 0)"
    if isinstance(rule, RowCount):
        return f"struct({ordinal}L, {row_count}, 0L, IF({rule.holds_for(row_count)}, 0L, 1L))"
    if isinstance(rule, KeyRule):
        exempt_count = "IF(exempt, copies, 0)"
        violation_count = "IF(broken, copies, 0)"
    else:
        exempt_count = f"exempt_{ordinal}"
        violation_count = f"broken_{ordinal}"
    return f"struct({ordinal}L, {row_count}, coalesce(sum({exempt_count}), 0), coalesce(sum({violation_count}), 0))"


def key_expressions(rule: KeyRule, schema: StructType) -> dict[str, str]:
    """Map the key column names that ``KeyRule.judge`` expects to their SQL expressions."""
    return {f"key_{index}": expr for index, expr in enumerate(rule.values(schema))}


def evaluate_keys(
    df: DataFrame, rule: KeyRule, tables: Tables, extra_aggregates: Sequence[str] = ()
) -> DataFrame:
    """Return a rule's distinct keys with row counts (``copies``) and ``exempt``/``broken`` flags.

    ``extra_aggregates`` are additional aliased SQL aggregates to compute per key.
    """
    key_exprs = key_expressions(rule, df.schema)
    grouped = df.groupBy(
        *(F.expr(expr).alias(name) for name, expr in key_exprs.items())
    )
    key_counts = grouped.agg(
        F.expr("count(*) AS copies"), *map(F.expr, extra_aggregates)
    )
    is_exempt = " AND ".join(f"{name} IS NULL" for name in key_exprs)
    return rule.judge(key_counts, tables).selectExpr(
        *key_counts.columns,
        f"{is_exempt} AS exempt",
        f"broken AND NOT ({is_exempt}) AS broken",
    )


def summarise(results: DataFrame) -> DataFrame:
    """Return each suite's passed and total rule counts, and whether all rules passed."""
    return results.groupBy("suite_name").agg(
        F.expr("count_if(success) AS passed_rules"),
        F.expr("count(*) AS total_rules"),
        F.expr("bool_and(success) AS all_passed"),
    )


def log_results(results: DataFrame) -> None:
    """Log a suite's overall status and each of its failed rules."""
    rows = sorted(results.collect(), key=lambda result: result.ordinal)
    failed = [result for result in rows if not result.success]
    status = "some failed" if failed else "all passed"
    logger.info("%d of %d rules passed: %s", len(rows) - len(failed), len(rows), status)
    for result in failed:
        column = result.column_name or "N/A"
        details = ", such as ".join(
            filter(None, [result.details, result.asDict().get("examples")])
        )
        logger.info("Failed %s on %s: %s", result.expectation_type, column, details)
