"""Propose a data quality suite from historical data.

Historical data is dirty too, so a rule is proposed if nearly all rows satisfy it, with a tolerance
of about twice the observed violation rate. Candidate rules are selected from a table profile, then
evaluated together in one run to get exact violation counts.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from closebell.functions.dates import utc_day
from closebell.functions.sql_text import nan_as_null, quoted
from closebell.operators.sizing import limit_fan_in
from closebell.quality.results import count_violations, run_suite
from closebell.quality.rules import (
    ColumnSet,
    GreaterThan,
    InTable,
    NotNull,
    OfType,
    RowCount,
    RowRule,
    Tables,
    UniqueKey,
)
from closebell.quality.stored import suite_to_table
from closebell.quality.suites import Suite
from closebell.session import create_local_df
from closebell.sources.parquet import materialize_with_metrics

# Maximum fraction of historical rows that may violate a proposed rule. Unique keys have a higher
# limit because redelivered rows are the most common data quality issue.
MAX_VIOLATION_RATE = 0.05
MAX_KEY_VIOLATION_RATE = 0.15

# Two columns are only compared if their typical values are within this factor of each other.
_MAX_SCALE_RATIO = 2.0
_DISTINCT_COUNT_TOLERANCE = 0.02
_KEY_TYPES = (StringType, IntegralType, DateType, TimestampType, TimestampNTZType)


def split_by_time(
    df: DataFrame, timestamp_col: str, holdout_fraction: float
) -> tuple[DataFrame, DataFrame]:
    """Split rows by day into a training set and a holdout set.

    About the latest ``holdout_fraction`` of rows are held out. Null timestamps go to training.
    """
    day = F.expr(f"floor(unix_seconds({quoted(timestamp_col)}) / 86400)")
    cutoff_day = (
        limit_fan_in(df).agg(F.percentile(day, 1 - holdout_fraction)).first()[0]
    )
    is_holdout = (day > cutoff_day).eqNullSafe(True)
    return df.where(~is_holdout), df.where(is_holdout)


@dataclass(frozen=True)
class SuiteProposal:
    """A proposed suite, its allowed-value tables, and each key's expected uniqueness by chance.

    ``chance_unique`` maps a key rule's ordinal to the fraction of rows that would be unique if its
    columns were sampled at random from their values. Near 1, the key may be unique by coincidence.
    """

    suite: Suite
    value_tables: Tables
    chance_unique: dict[int, float]


def propose_suite(
    history: DataFrame, name: str, timestamp_col: str | None = None
) -> SuiteProposal:
    """Propose null, type, key, column-pair and value-set rules that all or nearly all rows satisfy.

    ``timestamp_col`` names the arrival timestamp column, if there is one.
    """
    rules = [ColumnSet(history.columns), *itertools.starmap(OfType, history.dtypes)]
    profile, value_tables = _TableProfile(history), {}
    if profile.rows:
        candidates = [
            NotNull(column) for column in history.columns if profile.is_filled(column)
        ]
        candidates += _propose_pair_rules(profile)
        for column, values in _find_stable_value_sets(history, profile, timestamp_col):
            value_tables[f"{name}_{column}"] = values
            candidates.append(InTable(column, f"{name}_{column}", "value"))
        candidates += _propose_key_rules(history, profile)
        rules += [
            RowCount(at_least=1),
            *_calibrate_rules(history, candidates, value_tables),
        ]
    suite = Suite(name, rules)
    key_rules = {
        ordinal: rule
        for ordinal, rule in suite.numbered.items()
        if isinstance(rule, UniqueKey)
    }
    chance_unique = {
        ordinal: profile.chance_unique(rule.columns)
        for ordinal, rule in key_rules.items()
    }
    return SuiteProposal(suite, value_tables, chance_unique)


def backtest(
    proposal: SuiteProposal, target_table: str, holdout: DataFrame
) -> DataFrame:
    """Return the suite as a rule table with each rule's holdout violation rate and pass status."""
    spark = holdout.sparkSession
    results = run_suite(holdout, proposal.suite, proposal.value_tables).selectExpr(
        "ordinal AS rule_id",
        "unexpected_percent AS held_out_percent",
        "success AS holds",
    )
    schema = "rule_id int, chance_unique double"
    chance_unique = create_local_df(spark, proposal.chance_unique.items(), schema)
    rules = suite_to_table(spark, proposal.suite, target_table)
    return rules.join(results, "rule_id").join(chance_unique, "rule_id", "left")


class _TableProfile:
    """A table's row count and each column's non-null count, distinct count and magnitude."""

    def __init__(self, df: DataFrame):
        summaries = (
            f"{self._summary(field)} AS _{i}" for i, field in enumerate(df.schema)
        )
        self.rows, *column_stats = (
            limit_fan_in(df).selectExpr("count(*)", *summaries).first()
        )
        self.columns = dict(zip(df.columns, column_stats))
        self._types = {field.name: field.dataType for field in df.schema}

    @staticmethod
    def _summary(field: StructField) -> str:
        value = nan_as_null(field)
        is_key_type = isinstance(field.dataType, _KEY_TYPES)
        finite_abs = f"IF(abs({value}) < double('inf'), abs({value}), NULL)"
        log_scale = (
            f"avg(ln({finite_abs}))"
            if isinstance(field.dataType, FractionalType)
            else "NULL"
        )
        distinct_count = _approx_distinct_sql([field.name]) if is_key_type else "NULL"
        return f"struct(count({value}) AS filled, {distinct_count} AS distinct, {log_scale} AS log_size)"

    def is_filled(self, column: str) -> bool:
        return self.columns[column].filled >= (1 - MAX_VIOLATION_RATE) * self.rows

    def filled(self, types: type | tuple[type, ...]) -> list[str]:
        matching_cols = (
            name for name, dtype in self._types.items() if isinstance(dtype, types)
        )
        return [name for name in matching_cols if self.is_filled(name)]

    def chance_unique(self, columns: Sequence[str]) -> float:
        combinations = math.prod(self.columns[name].distinct for name in columns)
        return math.exp(-(self.rows - 1) / combinations)


def _approx_distinct_sql(columns: Sequence[str]) -> str:
    return f"hll_sketch_estimate(hll_sketch_agg(xxhash64({', '.join(map(quoted, columns))}), 14))"


def _propose_pair_rules(profile: _TableProfile) -> Iterator[RowRule]:
    log_scales = {
        name: profile.columns[name].log_size for name in profile.filled(FractionalType)
    }
    candidate_cols = [
        name for name, log_scale in log_scales.items() if log_scale is not None
    ]
    for left, right in itertools.permutations(candidate_cols, 2):
        if abs(log_scales[left] - log_scales[right]) < math.log(_MAX_SCALE_RATIO):
            yield GreaterThan(left, right)


def _find_stable_value_sets(
    history: DataFrame, profile: _TableProfile, timestamp_col: str | None
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each string column in which unseen values are rare, along with its distinct values.

    Each day is compared with all earlier days. Without ``timestamp_col``, only the first row with
    a given value counts as unseen.
    """
    day = utc_day(timestamp_col) if timestamp_col else F.lit(0)
    first_day_count = (
        "min_by(count, struct(day IS NULL, day))" if timestamp_col else "1L"
    )
    for column in profile.filled(StringType):
        daily_counts = history.groupBy(
            F.col(quoted(column)).alias("value"), day.alias("day")
        ).count()
        values = daily_counts.where("value IS NOT NULL").groupBy("value")
        values = values.agg(F.expr(f"{first_day_count} AS rows_when_new"))
        values, metrics = materialize_with_metrics(values, new="sum(rows_when_new)")
        if metrics["new"] <= MAX_VIOLATION_RATE * profile.rows:
            yield column, values


def _propose_key_rules(history: DataFrame, profile: _TableProfile) -> Iterator[RowRule]:
    """Yield minimal candidate keys of one or two columns, using approximate distinct counts."""
    min_distinct = (
        1 - MAX_KEY_VIOLATION_RATE - _DISTINCT_COUNT_TOLERANCE
    ) * profile.rows
    cardinality = {
        name: profile.columns[name].distinct for name in profile.filled(_KEY_TYPES)
    }
    yield from (
        UniqueKey([name])
        for name, count in cardinality.items()
        if count >= min_distinct
    )
    pairs = [
        (left, right)
        for left, right in itertools.combinations(cardinality, 2)
        if max(cardinality[left], cardinality[right])
        < min_distinct
        <= cardinality[left] * cardinality[right]
    ]
    if pairs:
        counts = (
            limit_fan_in(history).selectExpr(*map(_approx_distinct_sql, pairs)).first()
        )
        yield from (
            UniqueKey(pair)
            for pair, count in zip(pairs, counts)
            if count >= min_distinct
        )


def _calibrate_rules(
    history: DataFrame, candidates: list[RowRule], tables: Tables
) -> Iterator[RowRule]:
    """Yield candidates with low violation rates, with tolerances that allow for sampling noise."""
    counts = count_violations(history, dict(enumerate(candidates)), tables)
    for rule, (_, total_rows, exempt_rows, violations) in zip(
        candidates, sorted(counts.collect())
    ):
        if isinstance(rule, InTable):
            # The value set was built from these rows, so none violate it. Count the rows whose
            # value was unseen on arrival instead.
            (violations,) = tables[rule.table].agg(F.sum("rows_when_new")).first()
        evaluated_rows = max(total_rows - exempt_rows, 1)
        if violations <= evaluated_rows * (
            MAX_KEY_VIOLATION_RATE
            if isinstance(rule, UniqueKey)
            else MAX_VIOLATION_RATE
        ):
            yield replace(
                rule,
                tolerance=(2 * violations + 3 * math.sqrt(violations)) / evaluated_rows,
            )
