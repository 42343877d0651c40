"""Tests for column expressions. All malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from ordertrail.functions import csv_fields, money, stages, text, times
from ordertrail.functions.free_form_times import parse_free_form
from tests.compare import collect_rows
from tests.rows import at


def create_values_df(spark, values, data_type=pa.string()):
    schema = "x timestamp_ntz" if pa.types.is_timestamp(data_type) else None
    return spark.createDataFrame(pa.table({"x": pa.array(values, data_type)}), schema)


def apply(spark, build_expr, values, data_type=pa.string()) -> list:
    return [
        value
        for (value,) in collect_rows(
            create_values_df(spark, values, data_type).select(build_expr(col("x")))
        )
    ]


def assert_expression_results(
    spark, build_expr, cases: dict, data_type=pa.string()
) -> None:
    assert dict(zip(cases, apply(spark, build_expr, list(cases), data_type))) == cases


def test_clean_phone_removes_all_float_artefacts_in_one_pass(spark):
    assert_expression_results(
        spark,
        text.clean_phone,
        {"555.0": "555", "10.05.0": "105", "..00": ".0", "5x0": "5x0", None: None},
    )


def test_drop_float_suffix_removes_only_one_trailing_suffix(spark):
    assert_expression_results(
        spark,
        text.drop_float_suffix,
        {"1.0": "1", "1.0.0": "1.0", "1.05": "1.05", "1.0\n": "1.0\n"},
    )


def test_float_as_text_omits_exponent_and_suffix(spark):
    assert_expression_results(
        spark,
        text.float_as_text,
        {55500000001.0: "55500000001", 1.5: "1.5", None: None},
        pa.float64(),
    )


def test_parse_amount_returns_null_instead_of_rounding_or_coercing(spark):
    valid = {
        "7": Decimal("7.00"),
        "-0.5": Decimal("-0.50"),
        "9999999999.99": Decimal("9999999999.99"),
    }
    invalid = ["1.234", "1e3", " 7", "7\n", "+7", ".5", "7.", "10000000000", "٣"]
    assert_expression_results(
        spark, money.parse_amount, {**valid, **dict.fromkeys(invalid)}
    )


def test_stage_number_requires_exact_match(spark):
    assert_expression_results(
        spark,
        stages.stage_number,
        {"PLP": 1, "ORDER": 5, "order": 0, "ORDER ": 0, None: 0},
    )


def test_parse_time_requires_full_pattern_match(spark, with_daylight_saving):
    dst_gap_time = at("2026-03-08 02:30:00")
    valid = [
        "2026-03-08 02:30:00",
        "2026-03-08 02:30:00,999",
        "2026-03-08T02:30:00",
        "03/08/2026 02:30:00",
    ]
    invalid = [
        "2026-3-8 02:30:00",
        "2026-02-29 00:00:00",
        "2026-03-08 24:00:00",
        "2026-03-08 02:30:60",
    ]
    invalid += [
        "2026-03-08 02:30:00 ",
        "2026-03-08 02:30:00,99",
        "0000-01-01 00:00:00",
        "13/01/2026 00:00:00",
    ]
    cases = {**dict.fromkeys(valid, dst_gap_time), **dict.fromkeys(invalid)}
    assert_expression_results(
        spark,
        lambda value: times.parse_time(value, *times.KNOWN_FORMATS.values()),
        cases,
    )


def test_parse_time_falls_back_to_next_pattern(spark):
    cases = {
        "01.02.2026": at("2026-01-02"),
        "13.02.2026": at("2026-02-13"),
        "13x02x2026": None,
    }
    assert_expression_results(
        spark, lambda value: times.parse_time(value, "MM.dd.yyyy", "dd.MM.yyyy"), cases
    )


@pytest.mark.parametrize("pattern", ["yyyy-MMM-dd", "HH:mm:ss"])
def test_parse_time_rejects_unsupported_patterns(spark, pattern):
    with pytest.raises(ValueError, match="pattern"):
        times.parse_time("x", pattern)


def test_epoch_conversions_round_down(spark, with_daylight_saving):
    timestamps = [
        at("1969-12-31 23:59:59.5"),
        at("2026-03-08 02:30:00.999"),
        at("0001-01-01"),
    ]
    cases = {ts: ts.replace(microsecond=0) for ts in timestamps}
    assert_expression_results(
        spark,
        lambda value: times.from_epoch_seconds(times.to_epoch_seconds(value)),
        cases,
        pa.timestamp("us"),
    )
    assert_expression_results(
        spark, times.date_of, {-1: date(1969, 12, 31), 0: date(1970, 1, 1)}, pa.int64()
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a,"\\ \né😀'), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [to_csv_line(fields) for fields in records]
    assert apply(spark, csv_fields.split_fields, lines) == records
    assert not any(apply(spark, csv_fields.ends_inside_quotes, lines))


def test_split_fields_handles_very_long_quoted_fields(spark):
    assert apply(
        spark,
        lambda value: size(csv_fields.split_fields(value)),
        ['"' + 'a"",' * 100_000 + '",b'],
    ) == [2]


def test_ends_inside_quotes_detects_only_unclosed_quoted_fields(spark):
    assert_expression_results(
        spark,
        csv_fields.ends_inside_quotes,
        {'a,"b': True, 'a,"b""': True, 'a,9" tray': False, '"a","b"': False},
    )


@pytest.mark.parametrize(
    "spelling",
    [
        "%Y-%m-%d %H:%M:%S,123",
        "%Y-%m-%dT%H:%M:%S.%f+05:30",
        "%Y/%m/%d %H:%M:%SZ",
        "%m/%d/%Y %H:%M:%S",
        "%-m/%-d/%y, %-I:%M:%S %p",
        "%d %b %Y %H:%M:%S",
        "%A, %B %dth, %Y at %I:%M:%S%p",
        "%a %b %d %H:%M:%S UTC %Y",
        "%a %b %d %Y %H:%M:%S GMT+0530 (India Standard Time)",
        "%d/%b/%Y:%H:%M:%S -0700",
        "%H:%M:%S  %Y.%m.%d",
        "%Y%m%dT%H%M%S",
    ],
)
def test_parse_free_form_round_trips_formatted_timestamps(
    spark, with_daylight_saving, spelling
):
    rng = random.Random(spelling)
    timestamps = [at("2026-03-08 02:30"), at("2026-01-01"), at("2026-12-31 12:00")]
    timestamps += [
        datetime(1990, 1, 1) + timedelta(seconds=rng.randrange(2 * 10**9))
        for _ in range(200)
    ]
    assert_expression_results(
        spark, parse_free_form, {ts.strftime(spelling): ts for ts in timestamps}
    )


def test_parse_free_form_defaults_to_month_first_and_returns_null_for_invalid_input(
    spark,
):
    invalid = [
        "",
        "########",
        "Invalid date",
        ",417",
        "2026-02-30",
        "31/31/2026",
        "0000-00-00 00:00:00",
        "10:30",
    ]
    invalid += [
        "2026-01-05 25:00",
        "2026-01-05 10:00:60",
        "1/2/2026 13:00 pm",
        "order 1 of 2 2026",
        "1/2/2026 1:00 2:00",
    ]
    cases = {
        "03/04/2026": at("2026-03-04"),
        "13.04.2026 7:05": at("2026-04-13 07:05"),
        "1st of Sept '26, 5 p.m.": at("2026-09-01 17:00"),
        "20260105": at("2026-01-05"),
        "1767607200123": None,
        "2026-01-05T10": at("2026-01-05 10:00"),
        "10:30 Oct 5 2026": at("2026-10-05 10:30"),
        **dict.fromkeys(
            ["202601051030", "20260105T1030", "2026-01-05 10:30 JST"],
            at("2026-01-05 10:30"),
        ),
        **dict.fromkeys([*invalid, None]),
    }
    assert_expression_results(spark, parse_free_form, cases)
    assert_expression_results(
        spark,
        lambda value: parse_free_form(value, day_first=True),
        {"03/04/2026": at("2026-04-03")},
    )
