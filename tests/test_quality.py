import unicodedata
from collections import Counter

import pandas as pd
import pytest

from closebell.plans import audit, validate
from closebell.quality.results import run_suite
from closebell.quality.rows import with_broken_rules
from closebell.quality.rules import (
    ColumnSet,
    GreaterThan,
    InSet,
    InTable,
    NotNull,
    OfType,
    RowCount,
    UniqueKey,
)
from closebell.quality.stored import load_suite
from closebell.quality.suites import Suite, build_bar_suite
from closebell.schemas import BAR_COLUMNS
from closebell.session import create_local_df
from closebell.sources.parquet import read_table, table_path
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_bar,
    collect_rows,
    make_api_record,
    collect_sorted_tuples,
    write_tables,
)


def get_rule_results(df, *rules, **tables) -> list[dict]:
    results = collect_rows(run_suite(df, Suite("trial", rules), tables))
    return sorted(results, key=lambda result: result["ordinal"])


def get_failed_ordinals(results) -> list[int]:
    return [
        ordinal
        for ordinal, success in collect_sorted_tuples(results, "ordinal", "success")
        if not success
    ]


@pytest.mark.parametrize(
    "rule, schema, kept, exempt, breaking",
    [
        (NotNull("a"), "a double", [(0.0,), (INF,)], [], [(None,), (NAN,)]),
        (NotNull("a.b `c"), "`a.b ``c` string", [("",), ("NaN",)], [], [(None,)]),
        (
            GreaterThan("a", "b"),
            "a double, b bigint",
            [(2.0, 1), (INF, 1)],
            [(None, None), (NAN, None)],
            [(1.0, 1), (0.0, 1), (NAN, 1), (1.0, None)],
        ),
        (
            UniqueKey(["a", "b"]),
            "a string, b double",
            [("x", 1.0), ("X", 1.0)],
            [(None, None), (None, NAN)],
            [("x", 2.0), ("x", 2.0), ("x", None), ("x", NAN)],
        ),
        (
            InSet("a", ["x", "it's", None]),
            "a string",
            [("it's",)],
            [(None,)],
            [("X",), ("",)],
        ),
        (
            InSet("a", [1, 2.5, "text"]),
            "a double",
            [(1.0,), (2.5,)],
            [(NAN,)],
            [(3.0,)],
        ),
        (InSet("a", []), "a string", [], [(None,)], [("x",)]),
        (
            InTable("a", "allowed", "name"),
            "a string",
            [("x",)] * 2,
            [(None,)],
            [("X",)] * 2,
        ),
    ],
)
def test_row_rules_classify_valid_missing_and_invalid_rows(
    spark, rule, schema, kept, exempt, breaking
):
    df = create_local_df(spark, kept + exempt + breaking, schema)
    allowed_df = create_local_df(spark, [("x",), ("x",), (None,)], "name string")
    (result,) = get_rule_results(df, rule, allowed=allowed_df)
    assert (result["missing_count"], result["unexpected_count"]) == (
        len(exempt),
        len(breaking),
    )
    assert result["unexpected_percent"] == pytest.approx(
        100 * len(breaking) / len(kept + breaking)
    )
    flagged_df = with_broken_rules(df, Suite("trial", [rule]), {"allowed": allowed_df})
    assert_same_rows(
        collect_sorted_tuples(flagged_df.where("broken_rules = array(1)"), *df.columns),
        breaking,
    )
    valid_df = create_local_df(spark, kept + exempt, schema)
    assert (
        get_rule_results(valid_df, rule, allowed=allowed_df)[0]["success"]
        and not result["success"]
    )


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_lookup_rule_does_not_affect_other_rule_counts(spark, copies):
    rows = [
        ("x", 2.0, 1.0),
        ("x", NAN, None),
        ("", 1.0, 1.0),
        (None, None, 1.0),
        (None, INF, 0.0),
    ]
    df = create_local_df(
        spark, rows * copies, "name string, copies double, key_0 double"
    )
    allowed_df = create_local_df(
        spark, [("x",), ("x",), (None,), ("unused",)], "name string"
    )
    rules = [
        NotNull("name"),
        NotNull("copies"),
        GreaterThan("copies", "key_0"),
        RowCount(1, 5),
    ]
    *other_results, lookup_result = get_rule_results(
        df, *rules, InTable("name", "allowed", "name"), allowed=allowed_df
    )
    assert other_results == get_rule_results(df, *rules)
    assert [result["unexpected_count"] for result in other_results] == [
        2 * copies
    ] * 3 + [None]
    assert other_results[-1]["success"] == (copies == 1)
    assert (lookup_result["missing_count"], lookup_result["unexpected_count"]) == (
        2 * copies,
        copies,
    )


def test_multiple_lookup_matches_do_not_inflate_row_count(spark):
    df = create_local_df(spark, [(2.0**53,)], "a double")
    allowed_df = create_local_df(spark, [(2**53,), (2**53 + 1,)], "a bigint")
    not_null_result, _ = get_rule_results(
        df, NotNull("a"), InTable("a", "allowed", "a"), allowed=allowed_df
    )
    assert not_null_result["element_count"] == 1


def test_rule_passes_when_failure_rate_is_within_tolerance(spark):
    df = spark.range(10).selectExpr("IF(id < 3, NULL, id) AS a")
    results = get_rule_results(
        df, NotNull("a", tolerance=0.29), NotNull("a", tolerance=0.3)
    )
    assert [(result["success"], result["unexpected_count"]) for result in results] == [
        (False, 3),
        (True, 3),
    ]


def test_table_rules(spark):
    expected_success = {
        ColumnSet(["n", "id"]): True,
        ColumnSet(["id"]): False,
        ColumnSet(["ID", "n"]): False,
        OfType("id", "bigint"): True,
        OfType("n", "bigint"): False,
        RowCount(3, 3): True,
        RowCount(): True,
        RowCount(at_least=4): False,
        RowCount(at_most=2): False,
    }
    results = get_rule_results(
        spark.range(3).selectExpr("id", "1 AS n"), *expected_success
    )
    assert [result["success"] for result in results] == list(expected_success.values())
    assert results[2]["details"] == "found id, n; missing: ID; extra: id"


def test_invalid_rules_report_errors_without_affecting_valid_rules(spark):
    df = spark.range(3).selectExpr("id", "'x' AS text", "map(1, 1) AS pairs")
    invalid_rules = [
        NotNull("ID"),
        OfType("gone", "int"),
        GreaterThan("id", "text"),
        UniqueKey(["pairs"]),
    ]
    invalid_rules += [UniqueKey([]), InSet("pairs", []), InTable("id", "gone", "id")]
    *error_results, valid_result = get_rule_results(
        df, *invalid_rules, UniqueKey(["id"])
    )
    assert all(result["error"] and not result["success"] for result in error_results)
    assert valid_result["success"] and not valid_result["error"]


def test_standard_suite_has_18_rules_of_7_kinds_after_deduplication():
    suite = Suite(
        "twice",
        [*build_bar_suite().rules, NotNull("symbol"), ColumnSet(sorted(BAR_COLUMNS))],
    )
    assert (len(suite.rules), len(suite.kinds)) == (18, 7)


def test_pandas_table_passes_only_after_type_normalisation(spark, tmp_path):
    data_dir = write_tables(tmp_path, tickers=[{"symbol": "AAA"}])
    path = str(tmp_path / "frame.parquet")
    session = spark.newSession()
    pandas_df = pd.DataFrame(
        [make_api_record("2023-01-01"), make_api_record("2023-01-02")]
    )
    pandas_df.to_parquet(path)
    assert get_failed_ordinals(
        validate.validate_eod_job(session, data_dir, input_path=path)
    ) == [7, 14]
    pandas_df.astype({"date": "datetime64[ns, UTC]", "volume": float}).to_parquet(path)
    assert (
        get_failed_ordinals(
            validate.validate_eod_job(session, data_dir, input_path=path)
        )
        == []
    )


def test_validation_saves_suite_and_reports_failures(spark, tmp_path, log):
    bars = [make_bar(), make_bar("2025-01-03", high=9.0, open=None)]
    data_dir = write_tables(tmp_path / "in", eod_bars=bars, tickers=[{"symbol": "AAA"}])
    validate.validate_eod_job(spark, data_dir, str(tmp_path), suite_name="mine")
    assert "16 of 18 rules passed: some failed" in log()
    assert "expect_column_values_to_not_be_null on open: 1 of 2" in log()
    assert 'on N/A: 1 of 2 judged rows break it, such as [{"date":"2025-01-03' in log()
    assert load_suite(
        spark.read.parquet(f"{tmp_path}/suites/mine"), "mine"
    ) == build_bar_suite("mine")


def test_missing_tickers_table_fails_only_ticker_rule(spark, tmp_path):
    data_dir = write_tables(tmp_path, eod_bars=[make_bar()])
    assert get_failed_ordinals(validate.validate_eod_job(spark, data_dir)) == [18]


def test_clean_table_passes_suite(spark, odd_dir, tmp_path):
    validate.quarantine_bars_job(spark, odd_dir, str(tmp_path))
    clean_path = str(tmp_path / "clean_bars.parquet")
    assert (
        get_failed_ordinals(
            validate.validate_eod_job(spark, odd_dir, input_path=clean_path)
        )
        == []
    )


def test_publishes_only_symbols_with_all_bars_valid(spark, tmp_path):
    valid_bars = [make_bar(), make_bar("2025-01-03")]
    bars = [
        *valid_bars,
        make_bar(symbol="B"),
        make_bar("2025-01-03", "B", low=None),
        make_bar(symbol="C"),
    ]
    data_dir = write_tables(
        tmp_path, eod_bars=bars, tickers=[{"symbol": "AAA"}, {"symbol": "B"}]
    )
    validate.publish_valid_symbols_job(spark, data_dir, data_dir)
    assert collect_sorted_tuples(tmp_path / "published_bars.parquet") == [
        tuple(bar.values()) for bar in valid_bars
    ]


def compute_expected_result(
    rule: dict, dtypes: dict[str, str] | None, rows: list[dict]
) -> tuple:
    """Evaluate a stored rule in plain Python and return (success, error, unexpected_count)."""
    kind = rule["expectation_type"]
    columns = rule["column_names"]
    error_result = (False, True, None)
    if dtypes is None:
        return error_result
    if kind == RowCount.kind:
        max_rows = INF if rule["max_value"] is None else rule["max_value"]
        return (rule["min_value"] or 0) <= len(rows) <= max_rows, False, None
    if not columns or None in columns:
        return error_result
    if kind == ColumnSet.kind:
        return set(columns) == set(dtypes), False, None
    if not set(columns) <= set(dtypes):
        return error_result
    if kind == OfType.kind and rule["type_name"]:
        return dtypes[columns[0]] == rule["type_name"], False, None
    keys = [
        tuple(row[name] if row[name] == row[name] else None for name in columns)
        for row in rows
    ]
    evaluated_keys = [key for key in keys if set(key) != {None}]
    if kind == NotNull.kind:
        unexpected_count = len(keys) - len(evaluated_keys)
    elif kind == GreaterThan.kind:
        unexpected_count = sum(
            None in key or key[0] <= key[1] for key in evaluated_keys
        )
    elif kind == UniqueKey.kind:
        unexpected_count = sum(
            count for count in Counter(evaluated_keys).values() if count > 1
        )
    elif kind == InSet.kind and rule["value_set"] is not None:
        unexpected_count = sum(
            value not in rule["value_set"] for (value,) in evaluated_keys
        )
    else:
        return error_result
    return unexpected_count == 0, False, unexpected_count


def test_stored_suites_match_reference_implementation(spark, any_dir):
    tables = {
        name: spark.read.parquet(table_path(any_dir, name))
        for name in validate.RULE_TARGETS
    }
    table_data = {
        name: (dict(df.dtypes), collect_rows(df)) for name, df in tables.items()
    }
    expected, outcomes_by_suite = [], {}
    for rule in collect_rows(read_table(spark, any_dir, "quality_rules")):
        result = compute_expected_result(
            rule, *table_data.get(rule["target_table"], (None, []))
        )
        expected.append((rule["rule_id"], rule["suite_name"], *result))
        outcomes_by_suite.setdefault(rule["suite_name"], []).append(result[0])
    assert_same_rows(
        collect_sorted_tuples(validate.run_stored_suites(spark, any_dir)), expected
    )
    summaries = [
        (name, sum(passed), len(passed), all(passed))
        for name, passed in outcomes_by_suite.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(validate.suite_summaries(spark, any_dir)), summaries
    )


def test_unknown_symbols_match_reference_implementation(spark, any_dir):
    known_symbols = {
        row["symbol"] for row in collect_rows(table_path(any_dir, "tickers"))
    }
    bars = collect_rows(table_path(any_dir, "eod_bars"))
    expected = []
    for symbol in {row["symbol"] for row in bars} - known_symbols - {None}:
        dates = [row["date"] for row in bars if row["symbol"] == symbol]
        date_range = [agg(filter(None, dates), default=None) for agg in (min, max)]
        normalised = (
            unicodedata.normalize("NFKC", symbol).strip(" ").encode().upper().decode()
        )
        expected.append(
            (
                symbol,
                len(dates),
                *date_range,
                normalised if normalised in known_symbols else None,
            )
        )
    assert_same_rows(
        collect_sorted_tuples(audit.unknown_symbols(spark, any_dir)), expected
    )
