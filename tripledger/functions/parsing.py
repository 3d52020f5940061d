"""Parse source strings into typed values. Malformed input becomes null and never fails a job.

Spark's casts and JSON reader are too permissive (they accept `12d` as a number, `2024` as a
timestamp, and objects with trailing content), so each parser validates the format first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.text import WHITE_SPACE, strip

DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+(?:Z|[+-]\d\d:\d\d)?+"

# Accepted boolean strings, after trimming and lowercasing.
TRUE_VALUES = ("true", "1", "t", "yes", "y")
FALSE_VALUES = ("false", "0", "f", "no", "n")

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_SENTINEL = "end-of-text-5f0c1d7e"

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# A regex can only match nested brackets to a fixed depth.
MAX_RAW_JSON_DEPTH = 64


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. The time zone defaults to UTC and the time to midnight."""
    timestamp = text.try_cast("timestamp")
    # A UTC offset can push a timestamp in year 1 or 9999 out of the supported range.
    in_range = text.between("0002", "9999") | ~F.year(timestamp).isin(0, 10_000)
    return F.when(
        text.rlike(rf"^{DATE_PATTERN}(?:{TIME_PATTERN})?\z") & in_range, timestamp
    )


def parse_date(text: Column) -> Column:
    """Parse a date in strict `YYYY-MM-DD` format."""
    return F.when(text.rlike(rf"^{DATE_PATTERN}\z"), text.try_cast("date"))


def format_utc(moment: Column) -> Column:
    """Format a timestamp as `2024-01-06T23:45:00Z`, truncating fractional seconds."""
    return F.date_format(moment, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding whitespace."""

    def parse_literal(value: Column) -> Column:
        # The cast accepts Java literals. Appending the type suffix `d` rejects already suffixed
        # values and words such as `NaN`, and is several times faster than a regex.
        return F.when(value >= "+", F.concat(value, F.lit("d")).try_cast("double"))

    number = F.coalesce(
        parse_literal(text), parse_literal(F.btrim(text, F.lit(WHITE_SPACE)))
    )
    is_hex = text.contains("x") | text.contains("X")
    return F.when((number > -math.inf) & (number < math.inf) & ~is_hex, number)


def parse_boolean(text: Column) -> Column:
    """Parse a boolean from a string such as ` YES ` or `0`."""
    token = F.lower(strip(text))
    return F.when(token.isin(*TRUE_VALUES), True).when(token.isin(*FALSE_VALUES), False)


def number_to_boolean(number: Column) -> Column:
    """Convert a finite number to a boolean: false if it truncates to zero, otherwise true."""
    return F.abs(finite_or_null(number)) >= 1


def _parse_with_sentinel(text: Column, element_type: str, sentinel: str) -> Column:
    """Parse `[text, sentinel]`. The sentinel is second only if `text` is exactly one JSON value."""
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
        f"array<{element_type}>",
        STRICT_JSON_OPTIONS,
    )


def is_json(text: Column) -> Column:
    """Check whether `text` is a single JSON value of any type, with no trailing content."""
    return F.get(
        _parse_with_sentinel(text, "string", f'"{END_SENTINEL}"'), 1
    ).eqNullSafe(END_SENTINEL)


def parse_json_object(text: Column) -> Column:
    """Parse one JSON object into a map in source order. Non-string values become JSON strings."""
    parsed = _parse_with_sentinel(
        text, "map<string,string>", f'{{"{END_SENTINEL}":null}}'
    )

    def get_single_object(values: Column) -> Column:
        return F.when(
            F.map_contains_key(F.get(values, 1), END_SENTINEL), F.get(values, 0)
        )

    # Bind the parsed array to a lambda variable so the JSON is parsed only once.
    return F.transform(F.array(parsed), get_single_object)[0]


def extract_raw_json_values(text: Column) -> Column:
    """Extract the raw text of each top-level value of a valid JSON object, in source order.

    Spark's parser would reformat numbers: `8.00` as `8.0` and `1e3` as `1000.0`. Extraction stops
    at the first value nested deeper than `MAX_RAW_JSON_DEPTH`.
    """
    nested_pattern = JSON_STRING_PATTERN
    for _ in range(MAX_RAW_JSON_DEPTH):
        nested_pattern = (
            rf'{JSON_STRING_PATTERN}|[\[{{](?:[^"\[\]{{}}]++|{nested_pattern})*+[\]}}]'
        )
    member_pattern = (
        rf"\G[\s{{,]*+{JSON_STRING_PATTERN}\s*+:\s*+({nested_pattern}|[\w.+-]++)"
    )
    return F.regexp_extract_all(text, F.lit(member_pattern), 1)
