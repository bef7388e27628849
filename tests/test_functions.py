"""Tests for column expressions. All malformed inputs are synthetic."""

import hashlib
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tripyard.functions import casts, json_values, keys, numbers, times
from tripyard.schemas import AMOUNT, INTEGER, NUMBER, TEXT, TIME, build_schema

JSON_WITH_TRAILING_CONTENT = [
    '{"a": 1}' + suffix for suffix in (" x", "}", "]", ",{}", ",11", ',"b": 2')
]
MALFORMED_JSON = [
    None,
    "",
    "{",
    '{"a": 1',
    '{"a": "1',
    "{'a': 1}",
    '{"c": "\\q"}',
    *JSON_WITH_TRAILING_CONTENT,
]


@pytest.fixture
def check(frame):
    """Return a helper asserting that an expression maps each key of `cases` to its value."""

    def assert_cases(data_type, expression, cases):
        input_df = frame(f"value {data_type}", *((value,) for value in cases))
        results = [
            row[0] for row in input_df.select(expression(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def make_cast_function(cast, source_type, target_type):
    return lambda _: F.expr(cast(StructField("value", source_type), target_type))


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(check):
    rejected = [
        "2021-02-29 00:00:00",
        "2021-03-01T00:00:00",
        "2021-03-01 00:00:60",
        "2021-03-01",
    ]
    accepted = {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)}
    check("string", times.parse_time, accepted | dict.fromkeys([*rejected, "", None]))


def test_time_text_truncates_fractional_seconds_and_ignores_daylight_saving(check):
    check(
        "timestamp_ntz",
        times.time_text,
        {"2021-03-14 02:30:00.9": "2021-03-14 02:30:00"},
    )


def test_out_of_range_epoch_millis_are_null(check):
    cases = {
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
        2**62: None,
        -(2**62): None,
    }
    check("bigint", times.from_epoch_millis, cases)


@pytest.mark.parametrize(
    ("start", "end", "minutes", "seconds"),
    [
        ("2021-01-01 09:30:15", "2021-01-01 09:45:00", 15, 885),
        ("2021-01-01 00:00:59.9", "2021-01-01 00:01:00.1", 1, 1),
        ("2021-03-14 01:30:00", "2021-03-14 03:30:00", 120, 7200),
        ("1970-01-01 00:00:01", "1969-12-31 23:59:59.5", -1, -2),
        ("2021-01-01 00:00:00", None, None, None),
    ],
)
def test_durations_count_wall_clock_boundaries(frame, start, end, minutes, seconds):
    df = frame("a timestamp_ntz, b timestamp_ntz", (start, end))
    duration_cols = times.minutes_between(df.a, df.b), times.seconds_between(df.a, df.b)
    assert tuple(df.select(*duration_cols).first()) == (minutes, seconds)


def test_on_days_includes_full_end_date_but_closed_interval_ends_at_midnight(check):
    start_date = date(2024, 3, 1)
    end_date = date(2024, 3, 15)
    cases = {
        "2024-02-29 23:59:59": False,
        "2024-03-15 00:00:00": True,
        "2024-03-16": False,
    }
    after_midnight = "2024-03-15 00:00:01"
    check(
        "timestamp_ntz",
        lambda t: times.on_days(t, start_date, end_date),
        cases | {after_midnight: True},
    )
    check(
        "timestamp_ntz",
        lambda t: times.in_closed_interval(t, start_date, end_date),
        cases | {after_midnight: False},
    )


def test_codes_are_parsed_leniently(check):
    rejected = dict.fromkeys(["1.5", "x", "", "-1", "1234567890", "1\n", None])
    cases = {"1": 1, "1.0": 1, " 07 ": 7} | rejected
    check("string", make_cast_function(casts.lenient_code, TEXT, INTEGER), cases)


def test_casts_accept_integral_values_in_any_format_and_never_round(check, spark):
    valid_cases = {
        "-3": -3,
        "3.0": 3,
        "3.000": 3,
        "1.0E12": 10**12,
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    check(
        "string",
        make_cast_function(casts.strict_cast, TEXT, INTEGER),
        valid_cases | {None: None},
    )
    invalid_cases = dict.fromkeys(["3.5", "n/a", "", "9" * 20])
    check(
        "string",
        make_cast_function(casts.lenient_cast, TEXT, INTEGER),
        valid_cases | invalid_cases,
    )
    check(
        "double",
        make_cast_function(casts.lenient_cast, NUMBER, INTEGER),
        {3.0: 3, 3.5: None, 1e30: None},
    )
    with pytest.raises(Exception, match="value is no bigint: 3.5"):
        check(
            "double",
            make_cast_function(casts.strict_cast, NUMBER, INTEGER),
            {3.5: None},
        )

    timestamp_df = spark.range(1).selectExpr("timestamp_micros(1) AS value")
    utc_df = timestamp_df.selectExpr(
        casts.strict_cast(timestamp_df.schema["value"], TIME)
    )
    assert utc_df.first()[0] == datetime(1970, 1, 1, microsecond=1)


def test_exact_sum_raises_on_decimal_overflow(frame):
    with pytest.raises(Exception, match="amount is no decimal"):
        frame("amount double", (1.0,), (1e18,)).agg(
            numbers.exact_sum("amount")
        ).collect()


def test_plain_text_has_no_exponent_and_no_trailing_zeros(check):
    cases = {
        -0.0: "0",
        100.0: "100",
        -12.25: "-12.25",
        1e7: "10000000",
        5e-7: "0.0000005",
    }
    check("double", numbers.plain_text, cases)


def test_amount_cast_matches_decimal_half_up_rounding(check):
    rng = random.Random(1)
    values = [round(rng.uniform(-1, 1) * 10 ** (n % 13), n % 5) for n in range(2000)]
    cases = {
        value: Decimal(repr(value)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        for value in [*values, 10.55, 0.0005, -0.0005, 1.0005]
    }
    check(
        "double",
        make_cast_function(casts.strict_cast, NUMBER, AMOUNT),
        cases | {None: None},
    )


def test_totals_and_percentages_round_half_up(frame):
    df = frame("amount double", (1.005,), *[(None,)] * 31)
    is_paid = F.col("amount") > 0
    total = numbers.round_to_cents(numbers.exact_sum("amount"))
    assert tuple(df.agg(total, numbers.percentage_where(is_paid)).first()) == (
        1.01,
        3.13,
    )
    assert tuple(df.limit(0).agg(total, numbers.fraction_where(is_paid)).first()) == (
        None,
        None,
    )


def test_row_hash_collides_on_equal_concatenations_but_surrogate_key_does_not(frame):
    df = frame(
        "a string, b string", ("1", "23"), ("12", "3"), (None, "123"), ("", "123")
    )
    hashes = df.select(
        keys.row_hash(df.a, df.b), keys.surrogate_key("a", "b")
    ).collect()
    assert {row[0] for row in hashes} == {hashlib.md5(b"123").hexdigest()}
    assert len({row[1] for row in hashes}) == 4


def test_record_fields_of_the_wrong_type_are_null(check):
    cases = {
        ' {"a": 1, "b": 2} ': (1, 2.0),
        '{"a": "1", "b": 2.5}': (None, 2.5),
        '{"a": 1.0, "b": "NaN"}': (None, None),
        '{"a": {"b": 1}, "b": 3}': (None, 3.0),
        '{"a": 99999999999999999999, "b": true}': (None, None),
        '{"A": 1}': (None, None),
    }
    invalid_cases = dict.fromkeys(
        [*MALFORMED_JSON, "null", "7", '[{"a": 1}]', '{"a": 1, "b": NaN}']
    )
    schema = build_schema(a=INTEGER, b=NUMBER)
    check(
        "string",
        lambda text: json_values.parse_record(text, schema),
        cases | invalid_cases,
    )


def test_variant_parsing_requires_exactly_one_json_value(check):
    check("string", json_values.parse, dict.fromkeys(MALFORMED_JSON))


@pytest.mark.parametrize(
    ("read", "accepted"),
    [
        (json_values.as_integer, {"5": 5}),
        (json_values.as_number, {"5": 5.0, "5.0": 5.0, "5e0": 5.0}),
        (json_values.as_text, {'"5"': "5"}),
        (json_values.as_any_time, {"5": datetime(1970, 1, 1, microsecond=5000)}),
    ],
)
def test_variant_readers_do_not_coerce_types(check, read, accepted):
    cases = dict.fromkeys(["5", "5.0", "5e0", '"5"', "true", "null", "[5]"]) | accepted
    check("string", lambda text: read(F.parse_json(text)), cases)


def test_field_lookup_is_case_insensitive_for_ascii_only(check):
    def extract_kind(text):
        return json_values.as_integer(
            json_values.get_field_ignore_case(F.parse_json(text), "Kind")
        )

    kelvin_sign_json = '{"\N{KELVIN SIGN}ind": 3}'
    check(
        "string",
        extract_kind,
        {'{"Kind": 1}': 1, '{"kIND": 2}': 2, kelvin_sign_json: None, "[]": None},
    )
