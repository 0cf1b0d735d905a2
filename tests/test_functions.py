from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from closebell.functions import dates, envelopes, numbers
from closebell.functions.sql_text import string_literal
from closebell.functions.symbols import tidy_symbol
from closebell.session import create_local_df
from tests.support import INF, NAN, utc_timestamp, collect_rows

pytestmark = pytest.mark.usefixtures("far_from_utc")


def evaluate_column_function(spark, column_fn, inputs, input_type="string") -> list:
    df = create_local_df(spark, [(value,) for value in inputs], f"x {input_type}")
    return [row["y"] for row in collect_rows(df.select(column_fn("x").alias("y")))]


def assert_function_outputs(spark, column_fn, cases: dict, input_type="string") -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, cases, input_type)))
        == cases
    )


def test_date_strings_parse_to_timestamp_and_date(spark):
    timestamps = {
        "2024-02-29": utc_timestamp("2024-02-29"),
        "2025-03-06T00:00:00+0000": utc_timestamp("2025-03-06"),
        "2025-03-06T20:00:00-0500": utc_timestamp("2025-03-07T01:00"),
        "2025-03-06T00:15:59+0530": utc_timestamp("2025-03-05T18:45:59"),
        "1500-03-01": utc_timestamp("1500-03-01"),
    }
    assert_function_outputs(spark, dates.instant, timestamps)
    assert_function_outputs(
        spark,
        dates.written_day,
        {text: date.fromisoformat(text[:10]) for text in timestamps},
    )


def test_invalid_date_strings_are_malformed_unless_null_or_empty(spark):
    malformed = [
        *(
            "2025-02-29",
            "2025-1-02",
            "2025",
            "0000-01-01",
            " 2025-01-02",
            "2025-01-02\n",
            " ",
        ),
        *(
            "2025-01-02T00:00:00",
            "2025-01-02T00:00:00+00:00",
            "2025-01-02 00:00:00+0000",
        ),
        *(
            "2025-01-02T24:00:00+0000",
            "2025-01-02T00:00:60+0000",
            "2025-01-02T00:00:00+1900",
        ),
    ]
    assert_function_outputs(spark, dates.instant, dict.fromkeys([*malformed, "", None]))
    assert_function_outputs(
        spark,
        dates.is_malformed_date,
        dict.fromkeys(malformed, True) | {"": False, None: False},
    )


def test_day_and_hour_truncation_uses_utc(spark):
    just_before_epoch = utc_timestamp("1969-12-31T23:59:59.999999")
    expected_dates = {
        just_before_epoch: date(1969, 12, 31),
        utc_timestamp("2025-01-01"): date(2025, 1, 1),
    }
    assert_function_outputs(spark, dates.utc_day, expected_dates, "timestamp")
    assert_function_outputs(
        spark,
        dates.utc_hour,
        {just_before_epoch: utc_timestamp("1969-12-31T23:00")},
        "timestamp",
    )


def test_naive_timestamp_is_read_as_utc_even_in_dst_gap(spark):
    dst_gap_time = "2025-03-09T02:30:00.000001"
    cases = {
        datetime.fromisoformat(dst_gap_time): utc_timestamp(dst_gap_time),
        None: None,
    }
    assert_function_outputs(spark, dates.assume_utc, cases, "timestamp_ntz")


def test_parse_number_accepts_only_decimal_strings(spark):
    invalid_inputs = [
        None,
        "",
        ".",
        "N/A",
        "NaN",
        "NaN ",
        "Infinity",
        "5d",
        "5f",
        "0x1p3",
        "1,5",
        "true",
    ]
    cases = {
        "12": 12.0,
        "-0.5": -0.5,
        "1E3": 1000.0,
        " 7 ": 7.0,
        **dict.fromkeys(invalid_inputs),
    }
    assert_function_outputs(spark, numbers.parse_number, cases)


def test_nan_and_infinity_are_neither_finite_nor_positive(spark):
    values = [1.0, 0.0, NAN, INF, -INF]
    assert (
        evaluate_column_function(spark, numbers.is_finite, values, "double")
        == [True, True] + [False] * 3
    )
    assert (
        evaluate_column_function(spark, numbers.is_positive, values, "double")
        == [True] + [False] * 4
    )


def test_median_of_sorted(spark):
    arrays = [[1.0, 2.0, 9.0], [1.0, 2.0, 3.0, 9.0], []]
    assert evaluate_column_function(
        spark, numbers.median_of_sorted, arrays, "array<double>"
    ) == [2.0, 2.5, None]


def test_parse_data_records_requires_valid_json_object_with_data_array(spark):
    # These invalid response bodies are synthetic.
    invalid_bodies = [
        *(
            '{"data": [{}]',
            '{"data": []}}',
            '{"data": []}]',
            '{"data": []}, {}',
            '{"data": []} x',
        ),
        *(
            "{'data': []}",
            '{"data": [{"a": NaN}]}',
            '[{"data": []}]',
            '{"data": "[]"}',
            "",
            None,
        ),
    ]
    expected_sizes = {
        ' {"data": []}\n': 0,
        '{"data": [{"a": 1, "a": 2}]}': 1,
        '{"error": "x", "data": [1, null, [], {}]}': 4,
        '{"a": 1, "a": 2, "data": [1, {"a": 1, "a": 2}]}': 2,
        **dict.fromkeys(invalid_bodies),
    }
    record_type = envelopes.string_struct_ddl(["a"])
    assert_function_outputs(
        spark,
        lambda body: F.array_size(envelopes.parse_data_records(body, record_type)),
        expected_sizes,
    )


def test_tidy_symbol_normalizes_only_case_padding_and_width(spark):
    cases = {
        " ab.x ": "AB.X",
        "AB\xa0": "AB",
        "ＡｂＣ": "ABC",
        "\tAB": "\tAB",
        "é": "é",
    }
    assert_function_outputs(spark, tidy_symbol, cases | {None: None})


@pytest.mark.parametrize(
    "text", ["", "plain", "it's", "back\\slash", "${env:HOME}", "é\n"]
)
def test_string_literal_round_trips(spark, text):
    assert spark.range(1).selectExpr(string_literal(text)).first()[0] == text
