"""Normalization of labels and field names."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Every character with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Matches before a capital that follows a lowercase letter or digit, or precedes a lowercase letter.
CAMEL_CASE_BOUNDARY = "(?<=[a-z0-9])(?=[A-Z])|(?=[A-Z][a-z])"
WORD_SEPARATOR_PATTERN = "[^a-z0-9]+"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    # Trimming by character set is slow, and most values start and end with visible ASCII.
    is_trimmed = text.between("!", "~") & text.substr(-1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def strip_to_null(text: Column) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def normalize_area_code(text: Column) -> Column:
    """Trim an area code and drop any `.0` left by a float conversion, so `8.0` becomes `8`."""
    code = strip(text)
    is_float = code.endswith(".0") & code.rlike(r"^[0-9]+\.0\z")
    return F.when(is_float, F.substring_index(code, ".", 1)).otherwise(code)


def is_known(name: str) -> Column:
    """Check that column `name` is not null, empty or `unknown`."""
    return F.col(name).isNotNull() & ~F.col(name).isin("", UNKNOWN)


def fill_unknown(name: str) -> Column:
    """Replace nulls and empty strings in column `name` with `unknown`."""
    return F.when(F.col(name) != "", F.col(name)).otherwise(UNKNOWN).alias(name)


def snake_case(name: Column) -> Column:
    """Convert a field name to snake case: `taxiID` and `Taxi ID` both become `taxi_id`."""
    words = F.lower(F.regexp_replace(name, CAMEL_CASE_BOUNDARY, "_"))
    return F.btrim(F.regexp_replace(words, WORD_SEPARATOR_PATTERN, "_"), F.lit("_"))


def snake_case_header(name: str) -> str:
    """Apply the `snake_case` rules to a Python string, such as a column name in a schema."""
    words = re.split(
        WORD_SEPARATOR_PATTERN, re.sub(CAMEL_CASE_BOUNDARY, " ", name).lower()
    )
    return "_".join(filter(None, words))


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase `text` and remove accents for case- and accent-insensitive comparison.

    This uses a pandas UDF because Spark has no Unicode normalization and its accent-insensitive
    collations also equate distinct letters. Apply it to aggregated labels, not to every trip.
    """

    def fold_label(label: str) -> str:
        decomposed = unicodedata.normalize("NFD", label)
        return "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        ).lower()

    @F.pandas_udf("string")
    def fold_labels(labels: pd.Series) -> pd.Series:
        return labels.map(fold_label, na_action="ignore")

    return fold_labels(text)
