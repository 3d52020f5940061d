import math
import sys
from datetime import date
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate, make_df, collect_sorted, parse_utc
from tripledger.functions import parsing, text
from tripledger.functions.dates import calendar_columns
from tripledger.functions.keys import KEY_FIELDS, canonical_number
from tripledger.functions.measures import exact_sum
from tripledger.operators.cleaning import parse_and_key_trips
from tripledger.schemas import TRIP_STRING_COLUMNS


def assert_cases(spark, column_fn, cases: dict, dtype="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, dtype, cases))) == cases


def get_business_keys(spark, *trips):
    df = make_df(
        spark, TRIP_STRING_COLUMNS, [dict(zip(KEY_FIELDS, trip)) for trip in trips]
    )
    return [row.business_key for row in parse_and_key_trips(df).collect()]


def test_strip_removes_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    )
    cases = {
        f"{whitespace}a b{whitespace}": "a b",
        whitespace: "",
        "é\t": "é",
        "\x1fa~": "\x1fa~",
        "": "",
        None: None,
    }
    assert_cases(spark, text.strip, cases)


def test_normalize_area_code_removes_only_float_suffix(spark):
    assert_cases(
        spark,
        text.normalize_area_code,
        {" 8.0 ": "8", "8.00": "8.00", "-8.0": "-8.0", ".0": ".0", "80": "80"},
    )


def test_snake_case_is_consistent_for_values_and_headers(spark):
    cases = {
        "Trip Start Timestamp": "trip_start_timestamp",
        "taxiID": "taxi_id",
        "GPSFixQuality": "gps_fix_quality",
        ":@region-1": "region_1",
        "añoModelo": "a_o_modelo",
        "zone2ID": "zone2_id",
        "%": "",
    }
    assert_cases(spark, text.snake_case, cases)
    assert {name: text.snake_case_header(name) for name in cases} == cases


def test_fold_case_and_accents_preserves_base_letters(spark):
    assert_cases(
        spark,
        text.fold_case_and_accents,
        {"CRÉDIT": "credit", "Straße ": "straße ", "Ø": "ø", None: None},
    )


def test_parse_timestamp_accepts_supported_formats(spark):
    assert_cases(
        spark,
        parsing.parse_timestamp,
        {
            "2024-01-06T23:45:00.000": parse_utc("2024-01-06T23:45"),
            "2024-01-06 23:45:00.000001Z": parse_utc("2024-01-06T23:45:00.000001"),
            "2024-01-07T23:45:00-06:00": parse_utc("2024-01-08T05:45"),
            "2024-02-29": parse_utc("2024-02-29"),
        },
    )


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    invalid = [
        "2024",
        "2024-1-6",
        "2023-02-29",
        "0000-01-01",
        " 2024-01-06",
        "2024-01-06\n",
        "",
        None,
    ]
    invalid += [
        f"2024-01-06T{time_part}"
        for time_part in ("10:00", "24:00:00", "10:00:60", "10:00:00.1234567")
    ]
    assert_cases(spark, parsing.parse_timestamp, dict.fromkeys(invalid))


def test_parse_number(spark):
    valid = {"1e3": 1000.0, " +2.50": 2.5, ".5": 0.5, "5.": 5.0, "\xa0-7\n": -7.0}
    invalid = [
        "12d",
        "7.5f",
        "NaN",
        "-Infinity",
        "inf",
        "1e999",
        "0x1p3",
        "$8.50",
        "1,204.00",
        "1_0",
    ]
    invalid += ["١٢", "\x011", "1 2", "1e", "+", ".", "", None]
    assert_cases(spark, parsing.parse_number, valid | dict.fromkeys(invalid))


def test_parses_booleans_from_strings_and_numbers(spark):
    assert_cases(
        spark,
        parsing.parse_boolean,
        {" YES ": True, "n": False, "0": False, "on": None, "2": None},
    )
    assert_cases(
        spark,
        parsing.number_to_boolean,
        {2.0: True, -1.0: True, 0.5: False, math.nan: None},
        "double",
    )


def test_json_must_be_exactly_one_value(spark):
    # Synthetic, deliberately malformed JSON lines.
    malformed = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},{}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":[1',
        '{"a":1,}',
        "",
    ]
    non_objects = ["[]", '[{"a":1}]', "null", '"x"', "7"]
    assert_cases(
        spark,
        parsing.is_json,
        dict.fromkeys(malformed, False) | dict.fromkeys(non_objects, True),
    )
    objects = {
        " {} ": [],
        '{"b":{"c":[1]},"a":null}': [("b", '{"c":[1]}'), ("a", None)],
    }
    assert_cases(
        spark,
        parsing.parse_json_object,
        dict.fromkeys(malformed + non_objects) | objects,
    )


def test_business_keys_match_known_hashes(spark):
    trip = (
        "2024-01-06T23:45:00.000",
        "2024-01-07T00:00:00.000",
        " Cab-A ",
        "8",
        "32",
        "2.50",
        "12.00",
    )
    reformatted_trip = (
        "2024-01-06T17:45:00.9-06:00",
        "2024-01-07",
        "CAB-A",
        "8.0",
        " 32",
        "+2.5",
        "1.2e1",
    )
    missing_values = ("n/a", None, "None", "nan", "NaT", "12d", "")
    assert get_business_keys(spark, trip, reformatted_trip, (), missing_values) == [
        *["0b39940972399251bf299b978a86ea7f7ca547720563b4b2989f5742ca99726c"] * 2,
        *["dcc86096e9804ddc96c4be0b541384d709b12d90e97d9df04f07697c8bc87805"] * 2,
    ]


def test_business_key_preserves_position_of_null_fields(spark):
    first_key, second_key = get_business_keys(
        spark, (None, None, None, "8"), (None, None, None, None, "8")
    )
    assert first_key != second_key


def test_canonical_number_matches_printf_format(spark):
    rng = Random(7)
    numbers = [
        0.0,
        -0.0,
        1e15,
        999999999999999.9,
        1e-4,
        9.999999999999999e-5,
        1e7,
        2e23,
        0.01,
    ]
    numbers += [rng.randrange(-(10**9), 10**9) / 100 for _ in range(2000)]
    numbers += [rng.random() * 10 ** rng.randint(-30, 30) for _ in range(2000)]
    rounding_ties = (
        f"{rng.randrange(10**14, 10**15)}5e{rng.randint(-20, 9)}" for _ in range(2000)
    )
    numbers += map(float, rounding_ties)
    assert evaluate(spark, canonical_number, "double", numbers) == [
        f"{n:.15g}" for n in numbers
    ]


def test_calendar_columns(spark):
    df = make_df(
        spark,
        {"start": "timestamp"},
        [(parse_utc("2024-01-06T23:45"),), (parse_utc("2024-01-08"),), (None,)],
    )
    assert collect_sorted(df, *calendar_columns(F.col("start")).values()) == [
        (date(2024, 1, 6), 23, 5, True),
        (date(2024, 1, 8), 0, 0, False),
        (None, None, None, False),
    ]


@pytest.mark.parametrize(
    "amounts",
    [
        ("0.1", "0.2", "-0.3"),
        ("1e15", "10.25", "-1e15"),
        ("0.004", "0.006", "-0.01"),
        ("9999.99", "1e20"),
        ("1e30", "0.1", "0.2", "-1e30"),
        ("1e-9", "5.25", "-5.25"),
    ],
)
def test_exact_sum_matches_decimal_arithmetic(spark, amounts):
    df = make_df(
        spark,
        {"fare": "double", "tips": "double"},
        [(float(a), None) for a in amounts] + [{}],
    )
    assert df.agg(exact_sum("fare", "tips")).first()[0] == float(
        sum(map(Fraction, amounts))
    )
