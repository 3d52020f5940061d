"""Reference DuckDB queries that give tests the expected output of each scenario."""

from tripledger.analytics import sql as marts
from tripledger.audits.sql import daily_runs_ctes
from tripledger.functions.sql import (
    FIELDS,
    decimal_or_zero,
    is_known,
    strip_whitespace,
    format_utc,
)
from tripledger.operators.sql import (
    CLOCK,
    CONFORMED_BATCH,
    LINE_FIELDS,
    PULL_PAGES,
    RAW_DAYS,
    TIMED_RECORDS,
    conform_latest,
    with_business_key,
    staged,
)
from tripledger.schemas import OUTLIER_MEASURES, STAGED_TRIP, TRIP_FIELDS

SAVED_WATERMARK = """
    (SELECT try_cast(last_watermark AS TIMESTAMPTZ) FROM ingest_state ORDER BY run_id DESC LIMIT 1)
"""
STAGED_COLUMNS = ", ".join(STAGED_TRIP)
NEXT_DAY_CLOCK = f"({CLOCK} + INTERVAL 1 DAY)"


def _select_fetched_rows(run_at: str, watermark: str = "NULL::TIMESTAMPTZ") -> str:
    """Return SQL for the source rows fetched at `run_at`, with partition date and lower bound."""
    lookback_start = f"date_trunc('second', {watermark}) - INTERVAL 6 HOURS"
    lower_bound = f"coalesce({lookback_start}, {run_at} - INTERVAL 60 DAYS)"
    return f"""(
        FROM (SELECT *, started::DATE AS dt, {run_at} AS run_at, {lower_bound} AS bound
            FROM {TIMED_RECORDS})
        WHERE published_at <= run_at AND started >= bound
    )"""


def _filter_recent_partitions(relation: str) -> str:
    return f"(FROM {relation} QUALIFY dense_rank() OVER (ORDER BY dt DESC) <= 7)"


def _build_upsert_query(table: str) -> str:
    return f"""
        WITH batch AS (SELECT *, {CLOCK} AS loaded_at FROM {CONFORMED_BATCH})
        FROM batch UNION ALL BY NAME FROM {table} ANTI JOIN batch USING (business_key)
    """


def _substitute_trips_table(trips: str, query: str) -> str:
    """Rewrite `query` to read from `trips` instead of the warehouse table."""
    return (
        f"WITH loaded AS MATERIALIZED ({trips}) {query.replace('stg_trips', 'loaded')}"
    )


INGEST_FIRST_RUN = f"SELECT dt, record_id, {FIELDS} FROM {_select_fetched_rows(CLOCK)}"

INGEST_INCREMENTAL = f"""
    SELECT dt, count(*) AS rows_written, min(started) AS first_start, max(started) AS last_start,
        {format_utc("max(bound)")} AS start_watermark,
        {format_utc("max(max(started)) OVER ()")} AS end_watermark
    FROM {_select_fetched_rows(CLOCK, SAVED_WATERMARK)} GROUP BY dt
"""

INGEST_PAGED_API = f"""
    WITH {PULL_PAGES}
    SELECT pull_id, page_no, row_no::INT AS row_no, started::DATE AS dt,
        element ->> 'trip_id' AS trip_id, element ->> 'taxi_id' AS taxi_id,
        element ->> 'trip_start_timestamp' AS trip_start_timestamp, element ->> 'fare' AS fare
    FROM elements JOIN pages_read USING (pull_id, page_no) WHERE stop IS NULL
"""

INGEST_RESTART = f"""
    WITH second_run AS {_select_fetched_rows(NEXT_DAY_CLOCK, SAVED_WATERMARK)}
    SELECT record_id, dt, trip_id, count(*) AS copies,
        (SELECT {format_utc("max(started)")} FROM second_run) AS end_watermark
    FROM (
        FROM {_select_fetched_rows(CLOCK, SAVED_WATERMARK)} QUALIFY dt = min(dt) OVER ()
        UNION ALL FROM second_run
    ) GROUP BY 1, 2, 3
"""

REJECTED_RECORDS = f"""
    SELECT record_id, published_at, trip_id, trip_start_timestamp,
        CASE coalesce(trip_start_timestamp, '') WHEN '' THEN 'missing' ELSE 'unreadable' END
            AS reason,
        count(*) AS copies
    FROM {TIMED_RECORDS} WHERE started IS NULL GROUP BY ALL
"""

STAGED_RECENT_DAYS = f"SELECT {STAGED_COLUMNS} FROM {staged(_filter_recent_partitions(RAW_DAYS), 'ingest_seq')}"

STAGED_WITH_CORRECTIONS = f"SELECT {STAGED_COLUMNS} FROM {staged(_filter_recent_partitions(RAW_DAYS), 'ingest_seq DESC')}"

STAGED_HISTORY = f"SELECT {STAGED_COLUMNS} FROM {staged(RAW_DAYS, 'ingest_seq')}"

RESTAGED_DAYS = f"""
    SELECT dt, business_key, ingest_seq, tips, outlier_trip_miles, outlier_fare,
        outlier_trip_seconds,
        dt IN (SELECT dt FROM {RAW_DAYS} QUALIFY ingest_batch = max(ingest_batch) OVER ())
            AS restaged
    FROM {staged(RAW_DAYS, "ingest_seq")}
"""

READ_FIELDS = ", ".join(
    f"max(text) FILTER (is_read AND snake_name = '{name}') AS {name}"
    for name in TRIP_FIELDS
)
OUTLIER_FLAGS_IF_PRESENT = ", ".join(
    f"""CASE WHEN dt IN (SELECT dt FROM fields WHERE snake_name = '{name}')
        THEN outlier_{name} END AS outlier_{name}""" for name in OUTLIER_MEASURES
)

RESERVED_NAMES_SQL = ", ".join(
    f"'{name.replace('ingest_seq', 'line_id')}'" for name in ("", *STAGED_TRIP)
)

# CTEs for the trips staged from raw lines with schema drift, and for those lines' extra fields.
DRIFTING_TRIPS = f"""
    {LINE_FIELDS},
    aligned AS (
        SELECT dt, line_id, {READ_FIELDS}
        FROM lines LEFT JOIN fields USING (dt, line_id) GROUP BY 1, 2
    ),
    trips AS MATERIALIZED (SELECT * REPLACE ({OUTLIER_FLAGS_IF_PRESENT}) FROM {staged("aligned", "line_id")}),
    extra AS (
        SELECT DISTINCT line_id, snake_name AS field_name, text AS field_value FROM fields
        WHERE is_read AND text IS NOT NULL AND snake_name NOT IN ({RESERVED_NAMES_SQL})
    )
"""

STAGED_DRIFTING_LINES = f"""
    WITH {DRIFTING_TRIPS}
    SELECT dt, business_key, line_id, trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp,
        trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips,
        payment_type, company, trip_date, trip_hour, weekday, is_weekend, outlier_trip_miles,
        outlier_fare, outlier_trip_seconds
    FROM trips
"""

REBUILT_TRIPS = f"""
    WITH {DRIFTING_TRIPS}
    FROM {conform_latest("trips", "dt")} JOIN (
        SELECT business_key, dt, (
            SELECT string_agg(DISTINCT field_name, ',' ORDER BY field_name) FROM extra
            WHERE extra.line_id = trips.line_id
        ) AS extra_fields
        FROM trips QUALIFY dt = max(dt) OVER (PARTITION BY business_key)
    ) USING (business_key)
"""

COMPACTED_RAW = f"""
    SELECT min(ingest_seq) AS ingest_seq, dt, {FIELDS}, count(*) AS copies
    FROM raw_trips GROUP BY ALL
"""

UPSERTED_TRIPS = _build_upsert_query("stg_trips")

TRIPS_AFTER_RESTAGED_DAYS = f"""
    WITH winners AS (
        SELECT lower({strip_whitespace("business_key")}) AS business_key, arg_max(dt, stage_seq) AS dt
        FROM staged_batch GROUP BY 1
    ),
    batch AS (
        SELECT * EXCLUDE (dt), {CLOCK} + to_days(day(dt)::INT % 2) AS loaded_at
        FROM {CONFORMED_BATCH} JOIN winners USING (business_key)
    )
    FROM batch UNION ALL BY NAME FROM stg_trips ANTI JOIN batch USING (business_key)
"""

UPSERTED_LEGACY_TRIPS = _build_upsert_query("legacy_trips")

TWICE_LOADED_TRIPS = f"SELECT *, {NEXT_DAY_CLOCK} AS loaded_at FROM {CONFORMED_BATCH}"

DATABASE_TRIPS = f"SELECT * FROM {CONFORMED_BATCH}"

STACKED_MARTS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS mart, {group_key}::VARCHAR AS group_value, * FROM ({query})"
    for name, group_key, query in (
        ("daily_kpis", "NULL", marts.DAILY_KPIS),
        ("hourly_kpis", "trip_hour", marts.HOURLY_KPIS),
        ("taxi_daily_kpis", "taxi_id", marts.TAXI_DAILY_KPIS),
        ("zone_daily_kpis", "pickup_community_area", marts.ZONE_DAILY_KPIS),
        ("executive_kpis", "NULL", marts.EXECUTIVE_KPIS),
        ("payment_mix_daily", "payment_type", marts.PAYMENT_MIX_DAILY),
    )
)

DATABASE_MARTS = f"""
    SELECT mart, trip_date, group_value, total_trips, total_revenue, total_trip_seconds,
        total_trip_hours, revenue_per_active_hour, avg_revenue_per_trip, avg_trip_minutes,
        tips_ratio, revenue_share_top_10_taxis, revenue_share_top_3_zones
    FROM ({STACKED_MARTS})
"""

MART_SUMMARY = f"""
    SELECT mart, trip_date, count(*) AS row_count, sum(total_trips)::BIGINT AS total_trips,
        sum({decimal_or_zero("total_revenue")})::DOUBLE AS total_revenue
    FROM ({STACKED_MARTS}) GROUP BY 1, 2
"""

REFRESHED_MART_SUMMARY = f"""
    WITH batch AS {CONFORMED_BATCH},
    touched AS (
        SELECT trip_date FROM batch
        UNION SELECT trip_date FROM stg_trips SEMI JOIN batch USING (business_key)
    )
    SELECT fresh.*, touched.trip_date IS NOT NULL AS refreshed,
        earlier.total_revenue AS previous_revenue
    FROM ({_substitute_trips_table(UPSERTED_TRIPS, MART_SUMMARY)}) AS fresh
    LEFT JOIN ({MART_SUMMARY}) AS earlier USING (mart, trip_date)
    LEFT JOIN touched USING (trip_date)
"""

EXPORTED_MARTS = f"""
    SELECT mart, trip_date, group_value, total_trips, total_revenue, revenue_per_active_hour,
        count(*) OVER (PARTITION BY mart) AS rows_exported
    FROM ({STACKED_MARTS})
"""

EXPORT_TOTALS = f"""
    SELECT mart, count(*) AS rows_exported, count(*) AS rows_in_files,
        sum({decimal_or_zero("total_revenue")})::DOUBLE AS total_revenue
    FROM ({STACKED_MARTS}) GROUP BY 1
"""

DATA_QUALITY_REPORT = f"""
    SELECT trip_date, count(*) AS total_trips, count(nullif(COLUMNS(* EXCLUDE trip_date), false))
    FROM (
        SELECT trip_date,
            trip_start_timestamp IS NULL OR trip_end_timestamp IS NULL AS missing_time,
            trip_end_timestamp < trip_start_timestamp AS end_before_start,
            NOT {is_known("taxi_id")} AS missing_taxi,
            NOT {is_known("pickup_community_area")} AS missing_pickup_area,
            fare IS NULL OR trip_miles IS NULL OR trip_seconds IS NULL AS missing_measure,
            fare < 0 OR trip_miles < 0 OR trip_seconds < 0 OR tips < 0 AS negative_measure,
            trip_start_timestamp IS NOT NULL AND (
                trip_date = trip_start_timestamp::DATE AND trip_hour = hour(trip_start_timestamp)
                AND weekday = isodow(trip_start_timestamp) - 1
            ) IS NOT TRUE AS calendar_mismatch,
            outlier_trip_miles OR outlier_fare OR outlier_trip_seconds AS flagged_outlier,
            missing_time OR end_before_start OR missing_taxi OR missing_pickup_area
                OR missing_measure OR negative_measure OR calendar_mismatch OR flagged_outlier
                AS failed_any
        FROM stg_trips
    ) GROUP BY trip_date
"""

FIRST_RUN_TRIPS = conform_latest(
    staged(
        _filter_recent_partitions(_select_fetched_rows(CLOCK)), "started, record_id"
    ),
    "dt",
)

FIRST_RUN_DAILY_FIGURES = _substitute_trips_table(
    FIRST_RUN_TRIPS,
    f"""
    SELECT executive.*, total_trips, tips_ratio
    FROM ({marts.EXECUTIVE_KPIS}) AS executive JOIN ({marts.DAILY_KPIS}) USING (trip_date)
    """,
)

FIRST_RUN_HOURLY_KPIS = _substitute_trips_table(FIRST_RUN_TRIPS, marts.HOURLY_KPIS)

STAGED_BY_THREE_RUNS = " UNION ALL ".join(
    f"SELECT *, {run} AS run FROM "
    + staged(
        _filter_recent_partitions(f"(FROM landed WHERE batch <= {run})"),
        "batch, started, record_id",
    )
    for run in (1, 2, 3)
)

TRIPS_AFTER_THREE_RUNS = f"""
    WITH one AS MATERIALIZED {_select_fetched_rows(f"({CLOCK} - INTERVAL 2 DAYS)", SAVED_WATERMARK)},
    after_one AS
        (SELECT coalesce(max(started), {SAVED_WATERMARK}, {CLOCK} - INTERVAL 62 DAYS) FROM one),
    two AS MATERIALIZED {_select_fetched_rows(f"({CLOCK} - INTERVAL 1 DAY)", "(FROM after_one)")},
    after_two AS (SELECT coalesce(max(started), (FROM after_one)) FROM two),
    landed AS MATERIALIZED (
        SELECT *, 1 AS batch FROM one
        UNION ALL SELECT *, 2 FROM two
        UNION ALL SELECT *, 3 FROM {_select_fetched_rows(CLOCK, "(FROM after_two)")}
    )
    SELECT * FROM {conform_latest(f"({STAGED_BY_THREE_RUNS})", "(dt, run)")}
"""


def _build_daily_kpis_query(raw_relation: str) -> str:
    return _substitute_trips_table(
        conform_latest(staged(raw_relation, "run_at, started, record_id"), "dt"),
        marts.DAILY_KPIS,
    )


REPAIRED_DAILY_FIGURES = f"""
    WITH {daily_runs_ctes("[6]")},
    fetched AS MATERIALIZED (
        SELECT run_at, record_id, started, started::DATE AS dt, {FIELDS}
        FROM taken WHERE record_id IS NOT NULL
    ),
    recovered AS MATERIALIZED (
        SELECT DISTINCT {CLOCK} + INTERVAL 2 DAYS AS run_at, record_id, started,
            started::DATE AS dt, {FIELDS}
        FROM records SEMI JOIN (FROM due ANTI JOIN taken USING (record_id)) USING (record_id)
    )
    SELECT trip_date, (SELECT count(*) FROM recovered WHERE dt = trip_date) AS records_recovered,
        coalesce(earlier.total_trips, 0) AS previous_trips,
        coalesce(earlier.total_revenue, 0) AS previous_revenue,
        fresh.total_trips, fresh.total_revenue, fresh.revenue_per_active_hour
    FROM ({_build_daily_kpis_query("(FROM fetched UNION ALL FROM recovered)")}) AS fresh
    LEFT JOIN ({_build_daily_kpis_query("fetched")}) AS earlier USING (trip_date)
"""

DISTINCT_LANDED_RECORDS = f"""
    SELECT DISTINCT record_id, started::DATE AS dt, {FIELDS}
    FROM {TIMED_RECORDS} WHERE dt IS NOT NULL
"""

TRIPS_FROM_RAW_HISTORY = (
    f"SELECT * FROM {conform_latest(staged(RAW_DAYS, 'ingest_seq'), 'dt')}"
)

ZONE_DEMAND = f"""
    SELECT hour_start, pickup_community_area, count(*) AS total_trips,
        sum({decimal_or_zero("fare")})::DOUBLE AS total_fare
    FROM (
        SELECT DISTINCT business_key, date_trunc('hour', trip_start_timestamp) AS hour_start, fare,
            CASE WHEN lower(pickup_community_area) NOT IN ('', 'none', 'nan', 'nat')
                THEN lower(pickup_community_area) ELSE 'unknown' END AS pickup_community_area
        FROM {with_business_key("raw_trips")} WHERE trip_start_timestamp IS NOT NULL
    ) GROUP BY 1, 2
"""

SHIFT_TOTALS = f"""
    SELECT taxi_id, shift_start, shift_end, total_trips, total_revenue FROM ({marts.TAXI_SHIFTS})
"""
