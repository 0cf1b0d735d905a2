"""Row-level rule evaluation for quarantining rows, collecting examples and scoring groups."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.functions.evaluation import evaluate_once
from closebell.functions.sql_text import quoted
from closebell.operators.skew import lookup_join
from closebell.operators.stacking import union_tables
from closebell.quality.results import evaluate_keys, key_expressions, evaluate_key_rules
from closebell.quality.rules import KeyRule, LocalRule, RowRule, Tables
from closebell.quality.suites import Suite
from closebell.sources.parquet import materialize

EXAMPLES_PER_RULE = 20


def violates_any(df: DataFrame, rules: Iterable[LocalRule]) -> Column:
    """Return a boolean column that is true where a row violates any of the given local rules."""
    return F.expr(" OR ".join(rule.broken(df.schema) for rule in rules))


def flag_rows(df: DataFrame, rules: Mapping[str, RowRule], tables: Tables) -> DataFrame:
    """Add a boolean violation column for each rule, named by its key in ``rules``."""
    schema = df.schema
    for rule in rules.values():
        if error := rule.obstacle(schema, tables):
            raise ValueError(error)
    flagged = df
    for name, rule in rules.items():
        if isinstance(rule, KeyRule):
            flagged = _flag_key_violations(
                flagged, name, rule, evaluate_keys(df, rule, tables)
            )
    local_rules = {
        name: rule for name, rule in rules.items() if isinstance(rule, LocalRule)
    }
    return flagged.selectExpr(
        "*",
        *(
            f"{rule.broken(schema)} AS {quoted(name)}"
            for name, rule in local_rules.items()
        ),
    )


def _flag_key_violations(
    df: DataFrame, flag_column: str, rule: KeyRule, evaluated_keys: DataFrame
) -> DataFrame:
    """Flag rows by joining back only the violating keys, which are usually few."""
    key_exprs = key_expressions(rule, df.schema)
    keyed_df = df.selectExpr(
        "*", *(f"{expr} AS _{name}" for name, expr in key_exprs.items())
    )
    violating_keys = evaluated_keys.where("broken").selectExpr(
        *(f"{name} AS _{name}" for name in key_exprs), "true AS _broken"
    )
    join_keys = [f"_{name}" for name in key_exprs]
    return (
        lookup_join(keyed_df, violating_keys, join_keys, "left")
        .withColumn(flag_column, F.isnotnull("_broken"))
        .drop("_broken", *join_keys)
    )


def with_broken_rules(df: DataFrame, suite: Suite, tables: Tables) -> DataFrame:
    """Add ``broken_rules``: the ordinals of the row rules each row violates, in ascending order."""
    return _with_violated_ordinals(df, suite.row_rules, tables)


def _with_violated_ordinals(
    df: DataFrame, rules: Mapping[int, RowRule], tables: Tables
) -> DataFrame:
    rules_by_flag = {f"_breaks_{ordinal}": rule for ordinal, rule in rules.items()}
    empty_array = "CAST(array() AS array<int>)"
    ordinal_arrays = [
        f"IF(_breaks_{ordinal}, array({ordinal}), {empty_array})" for ordinal in rules
    ]
    return (
        flag_rows(df, rules_by_flag, tables)
        .withColumn(
            "broken_rules",
            F.expr(f"concat({', '.join(ordinal_arrays) or empty_array})"),
        )
        .drop(*rules_by_flag)
    )


def collect_violation_examples(
    df: DataFrame,
    suite: Suite,
    tables: Tables,
    example_columns: list[str],
    limit: int = EXAMPLES_PER_RULE,
) -> DataFrame:
    """Return the first ``limit`` violating rows per runnable rule, ordered by ``example_columns``.

    Each ``example`` is a struct of those columns, and ``unexpected_count`` is the rule's total
    violation count. The rules are evaluated once to produce both.
    """
    violations = materialize(
        _find_violations(
            df, _get_runnable_rules(suite, df, tables), tables, example_columns
        )
    )
    counts = violations.groupBy("ordinal").agg(F.expr("count(*) AS unexpected_count"))
    return _limit_per_rule(violations, limit).join(counts, "ordinal")


def with_examples(
    results: DataFrame, df: DataFrame, suite: Suite, tables: Tables
) -> DataFrame:
    """Add ``examples``: the first few violating rows or keys for each row rule, as JSON."""
    rules = _get_runnable_rules(suite, df, tables)
    checked_columns = {name for rule in suite.rules for name in rule.checked_columns}
    example_columns = [name for name in df.columns if name in checked_columns]
    local_rules = {
        ordinal: rule for ordinal, rule in rules.items() if isinstance(rule, LocalRule)
    }
    violation_dfs = [
        _find_violating_keys(keys, ordinal, rules[ordinal], df.schema)
        for ordinal, keys in evaluate_key_rules(df, rules, tables).items()
    ]
    if local_rules:
        violation_dfs.append(_find_violations(df, local_rules, tables, example_columns))
    if not violation_dfs:
        return results.withColumn("examples", F.lit(None).cast("string"))
    json_exprs = ("ordinal", "struct(example_no, to_json(example) AS text) AS example")
    examples = (
        union_tables(
            _limit_per_rule(violations, EXAMPLES_PER_RULE).selectExpr(*json_exprs)
            for violations in violation_dfs
        )
        .groupBy("ordinal")
        .agg(F.expr("array_join(sort_array(collect_list(example)).text, ',') AS texts"))
        .selectExpr("ordinal", "'[' || texts || ']' AS examples")
    )
    # Safe to broadcast: there is at most one row per rule.
    joined = results.join(F.broadcast(examples), "ordinal", "left")
    return joined.select(*results.columns, "examples")


def _get_runnable_rules(
    suite: Suite, df: DataFrame, tables: Tables
) -> dict[int, RowRule]:
    rules = suite.row_rules.items()
    return {
        ordinal: rule for ordinal, rule in rules if not rule.obstacle(df.schema, tables)
    }


def _find_violations(
    df: DataFrame,
    rules: Mapping[int, RowRule],
    tables: Tables,
    example_columns: list[str],
) -> DataFrame:
    """Return the rule ``ordinal`` and an ``example`` struct for each row and rule it violates."""
    return (
        _with_violated_ordinals(df, rules, tables)
        .select(
            F.explode_outer("broken_rules"), F.struct(*map(quoted, example_columns))
        )
        .toDF("ordinal", "example")
        .where("ordinal IS NOT NULL")
    )


def _find_violating_keys(
    evaluated_keys: DataFrame, ordinal: int, rule: KeyRule, schema: StructType
) -> DataFrame:
    key_aliases = dict(zip(rule.checked_columns, key_expressions(rule, schema)))
    example = F.struct(
        *(F.col(key_alias).alias(name) for name, key_alias in key_aliases.items())
    )
    # Block filter pushdown and column pruning so the shuffle that counts the keys can be reused.
    keys = evaluated_keys.select(evaluate_once(F.struct("*")).alias("judged")).select(
        "judged.*"
    )
    return keys.where("broken").select(
        F.lit(ordinal).alias("ordinal"), example.alias("example")
    )


def _limit_per_rule(violations: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` violations per rule.

    Each task applies the limit locally, so the shuffle stays small even if every row fails a rule.
    """
    field_names = violations.schema["example"].dataType.names
    sort_order = [F.asc_nulls_last(f"example.{quoted(name)}") for name in field_names]
    row_number = F.row_number().over(Window.partitionBy("ordinal").orderBy(*sort_order))
    return violations.withColumn("example_no", row_number).where(
        F.col("example_no") <= limit
    )
