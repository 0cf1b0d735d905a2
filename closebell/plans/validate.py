"""Jobs and reports that validate tables against suites of data quality rules."""

import logging
import posixpath
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from closebell.operators.estimates import is_sampled
from closebell.operators.profiles import log_profile
from closebell.operators.skew import lookup_join
from closebell.quality import bar_reports, feed_reports, stored
from closebell.quality.results import log_results, run_suite, summarise
from closebell.quality.rows import with_examples
from closebell.quality.rules import Tables
from closebell.quality.suites import (
    STANDARD_SUITE_NAME,
    Suite,
    build_archive_suite,
    build_bar_suite,
    build_order_line_suite,
)
from closebell.schemas import BAR_COLUMNS
from closebell.sources.parquet import (
    existing_tables,
    materialize,
    read_with_inferred_schema,
    read_table,
    read_tables,
    scratch_scope,
    table_path,
)
from closebell.sources.publishing import publish
from closebell.workspace import Workspace

logger = logging.getLogger(__name__)

# Tables that a stored rule can target.
RULE_TARGETS = ("eod_bars", "eod_archive", "eod_records", "tickers")


def validate_table(
    spark: SparkSession,
    path: str,
    suite: Suite,
    workspace: Workspace,
    tables: Tables,
    examples: bool = True,
) -> DataFrame:
    """Validate a Parquet table as stored, save the suite and its results, and log the results.

    Failed rules are reported in the results and do not raise. With ``examples``, an extra scan
    adds examples of the violating values to each.
    """
    df = read_with_inferred_schema(spark, path)
    table_name = posixpath.basename(path.rstrip("/")).removesuffix(".parquet")
    folder = quote(suite.name, safe="")
    declarations = stored.suite_to_table(spark, suite, table_name)
    publish(declarations.coalesce(1), workspace.path("suites", folder))
    results = run_suite(df, suite, tables)
    if examples:
        results = with_examples(results, df, suite, tables)
    results = publish(results.coalesce(1), workspace.path("results", folder))
    log_results(results)
    return results


def validate_eod_job(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    input_path: str | None = None,
    suite_name: str = STANDARD_SUITE_NAME,
    examples: bool = True,
) -> DataFrame:
    """Validate the stored bars, or the table at ``input_path``, against the 18 standard rules."""
    results = validate_table(
        spark,
        input_path or table_path(data_dir, "eod_bars"),
        build_bar_suite(suite_name),
        Workspace(spark, workdir),
        existing_tables(spark, data_dir, "tickers"),
        examples,
    )
    return results.drop("suite_name", "observed_value", "error", "examples")


def validate_variant_job(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Validate the archive against the rules for its legacy schema and log its profile."""
    path = table_path(data_dir, "eod_archive")
    suite = build_archive_suite()
    logger.info(
        "Suite %s has these kinds of rule: %s", suite.name, ", ".join(suite.kinds)
    )
    log_profile(read_with_inferred_schema(spark, path))
    tables = existing_tables(spark, data_dir, "tickers")
    results = validate_table(spark, path, suite, Workspace(spark, workdir), tables)
    return results.select("ordinal", "success", "unexpected_count")


def validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a table of order lines with the same rule types used for bars."""
    results = run_suite(
        read_with_inferred_schema(spark, table_path(data_dir, "lineitem")),
        build_order_line_suite(),
    )
    return results.select("ordinal", "success", "missing_count", "unexpected_count")


def run_stored_suites(
    spark: SparkSession, data_dir: str, rules_dir: str | None = None
) -> DataFrame:
    """Run each stored rule on its target table, marking rules that cannot run as ``errored``.

    Reads ``quality_rules`` and its allowed-value tables from ``rules_dir`` (default ``data_dir``).
    """
    return _run_stored_rules(spark, data_dir, rules_dir or data_dir).selectExpr(
        "rule_id",
        "suite_name",
        "success",
        "error IS NOT NULL AS errored",
        "unexpected_count",
    )


def suite_summaries(
    spark: SparkSession, data_dir: str, rules_dir: str | None = None
) -> DataFrame:
    """Run each stored suite and report how many of its rules passed and whether all did."""
    return summarise(_run_stored_rules(spark, data_dir, rules_dir or data_dir))


def _run_stored_rules(spark: SparkSession, data_dir: str, rules_dir: str) -> DataFrame:
    return stored.run_declared_rules(
        read_table(spark, rules_dir, "quality_rules"),
        existing_tables(spark, data_dir, *RULE_TARGETS),
        value_tables=partial(existing_tables, spark, rules_dir),
    )


def suite_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule types in each stored suite and the number of columns they cover."""
    return stored.summarize_rule_types(read_table(spark, data_dir, "quality_rules"))


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count and first 20 violating bars for each failed standard row rule."""
    return bar_reports.collect_failure_examples(
        *read_tables(spark, data_dir, "eod_bars", "tickers")
    )


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rate of invalid bars alongside the rate for the preceding four weeks."""
    return bar_reports.compute_quality_trend(
        *read_tables(spark, data_dir, "eod_bars", "tickers")
    )


@scratch_scope()
def quarantine_bars_job(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Split the stored bars into clean and quarantine tables, write both and return their union."""
    workspace = Workspace(spark, workdir)
    name = "clean_bars.parquet"
    bars, tickers = read_tables(spark, data_dir, "eod_bars", "tickers")
    flagged = materialize(bar_reports.flag_bar_violations(bars, tickers))
    invalid_bars = publish(
        flagged.where("broken_rules != ''"), workspace.quarantine(name, "bars")
    )
    valid_bars = publish(
        flagged.where("broken_rules = ''").select(*BAR_COLUMNS), workspace.path(name)
    )
    return (
        valid_bars.selectExpr("*", "'' AS broken_rules")
        .unionByName(invalid_bars)
        .selectExpr("*", "broken_rules != '' AS quarantined")
    )


@scratch_scope()
def publish_valid_symbols_job(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Publish the bars of symbols with no violations and return the scorecard for all symbols."""
    workspace = Workspace(spark, workdir)
    bars, tickers = read_tables(spark, data_dir, "eod_bars", "tickers")
    scorecard = materialize(bar_reports.build_symbol_scorecard(bars, tickers))
    valid_symbols = scorecard.where("published").select("symbol")
    valid_bars = lookup_join(bars, valid_symbols, ["symbol"], "left_semi")
    publish(valid_bars, workspace.path("published_bars.parquet"))
    return publish(scorecard, workspace.path("reports", "scorecard"))


def sampled_rule_rates(
    spark: SparkSession, data_dir: str, workdir: str | None = None, share: float = 0.1
) -> DataFrame:
    """Write a deterministic sample of delivered records and use it to estimate violation rates."""
    records, tickers = read_tables(spark, data_dir, "eod_records", "tickers")
    sampled_records = records.where(is_sampled(share)).distinct()
    stored_sample = publish(
        sampled_records, Workspace(spark, workdir).path("sampled_records.parquet")
    )
    return feed_reports.estimate_violation_rates(records, stored_sample, tickers)
