"""DuckDB SQL equivalents of the column functions, used by the `sql` modules next to the queries.

Those modules are reference implementations of each query, written for clarity rather than scale.
They are only run by tests.
"""

from tripledger.schemas import TRIP_FIELDS

FIELDS = ", ".join(TRIP_FIELDS)


def strip_whitespace(text: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def parse_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    timestamp = f"try_cast({text} AS TIMESTAMPTZ)"
    is_valid = f"regexp_full_match({text}, '{pattern}') AND year({timestamp}) BETWEEN 1 AND 9999"
    return f"CASE WHEN {is_valid} THEN {timestamp} END"


def parse_date(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DATE) END"


def finite_or_null(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def parse_number(text: str) -> str:
    pattern = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
    return finite_or_null(
        f"try_cast(regexp_extract({strip_whitespace(text)}, '{pattern}') AS DOUBLE)"
    )


def format_utc(moment: str) -> str:
    return f"strftime({moment}, '%Y-%m-%dT%H:%M:%SZ')"


def seconds_between(start_ts: str, end_ts: str) -> str:
    return f"((epoch_us({end_ts}) - epoch_us({start_ts})) / 1e6)"


def dimension_member(text: str) -> str:
    return f"coalesce(nullif({text}, ''), 'unknown')"


def is_known(text: str) -> str:
    return f"{dimension_member(text)} <> 'unknown'"


def decimal_or_zero(number: str) -> str:
    return f"coalesce({number}, 0)::DECIMAL(30, 8)"


REVENUE = f"({decimal_or_zero('fare')} + {decimal_or_zero('tips')})"
TOTAL_REVENUE = f"sum({REVENUE})::DOUBLE"
TOTAL_HOURS = f"(sum({decimal_or_zero('trip_seconds')})::DOUBLE / 3600)"
HOURLY_RATE = f"CASE WHEN {TOTAL_HOURS} > 0 THEN {TOTAL_REVENUE} / {TOTAL_HOURS} END"

VOLUME_MEASURES = f"count(*) AS total_trips, {TOTAL_REVENUE} AS total_revenue"
EFFICIENCY_MEASURES = f"{VOLUME_MEASURES}, {TOTAL_HOURS} AS total_trip_hours, {HOURLY_RATE} AS revenue_per_active_hour"
ALL_MEASURES = f"""
    {VOLUME_MEASURES},
    sum({decimal_or_zero("trip_seconds")})::DOUBLE AS total_trip_seconds,
    {TOTAL_HOURS} AS total_trip_hours,
    {HOURLY_RATE} AS revenue_per_active_hour,
    total_revenue / total_trips AS avg_revenue_per_trip,
    total_trip_seconds / 60 / total_trips AS avg_trip_minutes,
    CASE WHEN total_revenue > 0 THEN sum({decimal_or_zero("tips")})::DOUBLE / total_revenue END AS tips_ratio
"""
