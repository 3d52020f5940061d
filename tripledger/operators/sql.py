"""DuckDB SQL reference implementations of cleaning, conforming and pagination for job tests."""

from tripledger.functions.sql import (
    finite_or_null,
    parse_date,
    parse_number,
    parse_timestamp,
    strip_whitespace,
    format_utc,
)

CLOCK = "TIMESTAMPTZ '2024-03-11 00:00:00+00'"

TIMED_RECORDS = f"(SELECT *, {parse_timestamp('trip_start_timestamp')} AS started FROM source_trips)"


def filter_valid_date_partitions(table: str) -> str:
    return f"(SELECT * REPLACE (dt::DATE AS dt) FROM {table} WHERE {parse_date('dt')} IS NOT NULL)"


def with_business_key(relation: str) -> str:
    """Build a subquery that parses the columns of `relation` and adds the business key."""

    def normalize_area(name: str) -> str:
        return (
            rf"regexp_replace({strip_whitespace(name)}, '^(\d+)\.0$', '\1') AS {name}"
        )

    def normalize_key_part(name: str) -> str:
        return f"nullif(nullif(nullif(lower({strip_whitespace(name)}), 'none'), 'nan'), 'nat')"

    timestamp_cols = ("trip_start_timestamp", "trip_end_timestamp")
    measure_cols = ("trip_miles", "fare")
    area_cols = ("pickup_community_area", "dropoff_community_area")
    parsed_cols = [
        *(f"{parse_timestamp(name)} AS {name}" for name in timestamp_cols),
        *(
            f"{parse_number(name)} AS {name}"
            for name in (*measure_cols, "tips", "trip_seconds")
        ),
        *map(normalize_area, area_cols),
    ]
    key_parts = [
        *map(format_utc, timestamp_cols),
        *map(normalize_key_part, ("taxi_id", *area_cols)),
        *(f"printf('%.15g', {name})" for name in measure_cols),
    ]
    key = " || '||' || ".join(f"coalesce({part}, '')" for part in key_parts)
    return f"""(
        SELECT *, sha256({key}) AS business_key
        FROM (SELECT * REPLACE ({", ".join(parsed_cols)}) FROM {relation})
    )"""


def staged(relation: str, arrival_order: str) -> str:
    """Select the first arrival per date and key, adding calendar columns and outlier flags."""
    outlier_flags = ", ".join(
        f"coalesce({name} > quantile_cont({name}, 0.999) OVER (PARTITION BY dt) + 1e-9, false)"
        f" AS outlier_{name}"
        for name in ("trip_miles", "fare", "trip_seconds")
    )
    return f"""(
        SELECT *, trip_start_timestamp::DATE AS trip_date,
            hour(trip_start_timestamp)::INT AS trip_hour,
            (isodow(trip_start_timestamp) - 1)::INT AS weekday,
            coalesce(isodow(trip_start_timestamp) > 5, false) AS is_weekend, {outlier_flags}
        FROM (
            FROM {with_business_key(relation)}
            QUALIFY row_number() OVER (PARTITION BY dt, business_key ORDER BY {arrival_order}) = 1
        )
    )"""


def conform_latest(relation: str, order: str) -> str:
    """Select the latest row per business key, conformed to the columns that a load writes."""

    def clean_text(name: str, max_length: int) -> str:
        return f"left(nullif({strip_whitespace(name)}, ''), {max_length}) AS {name}"

    def parse_flag(name: str) -> str:
        normalized = f"lower({strip_whitespace(f'{name}::VARCHAR')})"
        return f"""CASE WHEN {normalized} IN ('true', '1', 't', 'yes', 'y') THEN true
            WHEN {normalized} IN ('false', '0', 'f', 'no', 'n') THEN false END AS {name}"""

    def convert_columns(convert, *names: str) -> str:
        return ", ".join(f"{convert(name)} AS {name}" for name in names)

    return f"""(
        SELECT clean_key AS business_key, trip_start_timestamp, trip_end_timestamp, trip_date,
            trip_hour, weekday, trunc({finite_or_null("is_weekend::DOUBLE")}) <> 0 AS is_weekend,
            {convert_columns(finite_or_null, "trip_miles", "fare", "tips", "trip_seconds")},
            {convert_columns(strip_whitespace, "pickup_community_area", "dropoff_community_area")},
            {clean_text("taxi_id", 64)}, {clean_text("payment_type", 64)},
            {clean_text("company", 128)}, {clean_text("trip_id", 64)},
            {convert_columns(parse_number, "trip_total", "extras", "tolls")},
            {parse_flag("outlier_trip_miles")}, {parse_flag("outlier_fare")}, {parse_flag("outlier_trip_seconds")}
        FROM (SELECT *, lower({strip_whitespace("business_key")}) AS clean_key FROM {relation})
        WHERE clean_key <> ''
        QUALIFY row_number() OVER (PARTITION BY clean_key ORDER BY {order} DESC) = 1
    )"""


RAW_DAYS = filter_valid_date_partitions("raw_trips")
CONFORMED_BATCH = conform_latest("staged_batch", "stage_seq")

IS_JSON_OBJECT = r"(json_valid(json_text) AND regexp_matches(json_text, '^\s*\{'))"

# CTEs for the lines accepted by staging and their exploded fields.
LINE_FIELDS = rf"""
    lines AS MATERIALIZED (
        FROM {filter_valid_date_partitions("raw_lines")}
        WHERE file_name LIKE 'part-%.jsonl.gz' AND {IS_JSON_OBJECT}
    ),
    entries AS (
        SELECT dt, line_id, unnest(json_keys(json_text)) AS name,
            generate_subscripts(json_keys(json_text), 1) AS place,
            unnest(json_extract_string(json_text, '$.*')) AS text
        FROM lines
    ),
    named AS (
        SELECT *, trim(regexp_replace(lower(regexp_replace(
            regexp_replace(name, '([A-Z][a-z])', '_\1', 'g'), '([a-z0-9])([A-Z])', '\1_\2', 'g'
        )), '[^a-z0-9]+', '_', 'g'), '_') AS snake_name
        FROM entries
    ),
    fields AS (
        SELECT *, name = first(name) OVER (PARTITION BY dt, snake_name ORDER BY line_id, place)
            AS is_read
        FROM named
    )
"""

# CTEs for the pages of each pull, up to and including the page at which it stops.
PULL_PAGES = f"""
    attempts AS (
        SELECT *, coalesce(http_status < 400 AND json_valid(body), false) AS usable,
            row_number() OVER (PARTITION BY pull_id, page_no ORDER BY response_id) AS attempt
        FROM api_responses QUALIFY attempt <= 7
    ),
    decided AS MATERIALIZED (
        SELECT pull_id, page_no, arg_min(body, attempt) FILTER (usable) AS body,
            coalesce(min(attempt) FILTER (usable) - 1, count(attempt)) AS retries
        FROM (
            SELECT pull_id, unnest(range(greatest(max(page_no), 0) + 2))::INT AS page_no
            FROM api_responses GROUP BY pull_id
        ) LEFT JOIN attempts USING (pull_id, page_no)
        GROUP BY ALL
    ),
    elements AS (
        SELECT *, {parse_timestamp("(element ->> 'trip_start_timestamp')")} AS started
        FROM (
            SELECT pull_id, page_no, unnest(json_extract(body, '$[*]')) AS element,
                generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS row_no
            FROM decided
        )
    ),
    judged AS (
        SELECT pull_id, page_no, retries, records, latest,
            CASE WHEN body IS NULL THEN 'exhausted'
                WHEN json_type(body) <> 'ARRAY' THEN 'not_a_list'
                WHEN records IS NULL THEN 'complete'
                WHEN readable < records THEN 'bad_start' END AS stop
        FROM decided LEFT JOIN (
            SELECT pull_id, page_no, count(*) AS records, count(started) AS readable,
                max(started) AS latest
            FROM elements GROUP BY ALL
        ) USING (pull_id, page_no)
    ),
    pages_read AS (
        FROM judged
        QUALIFY page_no <= min(page_no) FILTER (stop IS NOT NULL) OVER (PARTITION BY pull_id)
    )
"""
