"""The business key, which identifies a trip regardless of how its fields are formatted.

The source trip ID is deliberately excluded because a trip can be redelivered with a new ID.
Correcting a tip preserves the key, while correcting a fare produces a new one.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.parsing import format_utc
from tripledger.functions.text import strip
from tripledger.session import cache_per_jvm

# The fields that identify a trip, in hashing order, and their delimiter.
KEY_FIELDS = (
    "trip_start_timestamp",
    "trip_end_timestamp",
    "taxi_id",
    "pickup_community_area",
    "dropoff_community_area",
    "trip_miles",
    "fare",
)
KEY_SEPARATOR = "||"
# Strings that DataFrame libraries write for missing values.
NULL_TOKENS = ("none", "nan", "nat")

FIFTEEN_DIGIT_FORMAT = "0.00000000000000E0"
TRAILING_ZEROS = r"(?:\.0+|(\.[0-9]*[1-9])0+)(?=e|\z)"


def canonical_text(text: Column) -> Column:
    """Trim and lowercase `text`, mapping `NULL_TOKENS` to the empty string."""
    normalized = F.lower(strip(text))
    is_missing = reduce(operator.or_, (normalized == token for token in NULL_TOKENS))
    return F.when(is_missing, "").otherwise(normalized)


def canonical_number(number: Column) -> Column:
    """Format a finite double like C's `%.15g`, so `12.00` and `1.2e1` both become `12`."""
    # Fast path: typical meter values need no rounding, and casting is much faster than formatting.
    in_fast_range = (F.abs(number) >= 0.01) & (F.abs(number) < 1e7)
    return (
        F.when(
            in_fast_range & (F.rint(number) == number),
            number.cast("bigint").cast("string"),
        )
        .when(
            in_fast_range & (F.rint(number * 100) / 100 == number),
            number.cast("string"),
        )
        .when(number.isNotNull(), _format_15g(number))
    )


def _format_15g(number: Column) -> Column:
    """Format any double like C's `%.15g`.

    Java's `%g` double-rounds because it starts from the shortest decimal representation.
    `format_number` rounds the binary value as C does, but whole numbers must be passed as integers.
    """

    def to_scientific(value: Column) -> Column:
        return F.call_function("format_number", value, F.lit(FIFTEEN_DIGIT_FORMAT))

    is_large_int = (
        (F.abs(number) >= 1e15) & (F.abs(number) < 2.0**63) & (F.rint(number) == number)
    )
    rounded = F.when(is_large_int, to_scientific(number.cast("bigint"))).otherwise(
        to_scientific(number)
    )
    return F.regexp_replace(
        F.format_string("%.15g", rounded.try_cast("double")), TRAILING_ZEROS, "$1"
    )


@cache_per_jvm
def key_text() -> Column:
    """Build the business key's hash input. Timestamps and measures must already be parsed."""
    start, end, taxi, pickup, dropoff, miles, fare = map(F.col, KEY_FIELDS)
    parts = (
        *map(format_utc, (start, end)),
        *map(canonical_text, (taxi, pickup, dropoff)),
        *map(canonical_number, (miles, fare)),
    )
    return F.array_join(F.array(*parts), KEY_SEPARATOR, null_replacement="")


def business_key() -> Column:
    """Return the SHA-256 of `key_text` as 64 lowercase hex digits."""
    return F.sha2(key_text(), 256)


def compact_key_hash() -> Column:
    """Hash any `business_key` to 128 bits, a quarter of the shuffle size. Preserves nulls."""
    return F.unhex(F.sha2("business_key", 256).substr(1, 32))
