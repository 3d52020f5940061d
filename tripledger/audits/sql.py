"""What the audits return, in plain DuckDB SQL. Tests compare the queries with it."""

from tripledger.functions.sql import (
    FIELDS,
    REVENUE,
    TOTAL_REVENUE,
    decimal_or_zero,
    is_known,
    dimension_member,
    parse_date,
    parse_number,
    parse_timestamp,
    seconds_between,
    strip_whitespace,
    format_utc,
)
from tripledger.operators.sql import (
    CLOCK,
    CONFORMED_BATCH,
    IS_JSON_OBJECT,
    LINE_FIELDS,
    PULL_PAGES,
    RAW_DAYS,
    TIMED_RECORDS,
    with_business_key,
)
from tripledger.schemas import CONFORMED_TRIP

TRIP_ID = f"nullif({strip_whitespace('trip_id')}, '')"


def daily_runs_ctes(lookback_hours: str, mark: str = "started") -> str:
    """Common table expressions: fourteen daily runs per lookback, what they take and are due."""
    return f"""
        RECURSIVE records AS MATERIALIZED {TIMED_RECORDS},
        states AS (
            SELECT unnest({lookback_hours}) AS lookback_hours, {CLOCK} - INTERVAL 13 DAYS AS run_at,
                NULL::TIMESTAMPTZ AS bound, NULL::TIMESTAMPTZ AS watermark
            UNION ALL
            SELECT lookback_hours, clock, earliest, coalesce((
                SELECT date_trunc('second', max({mark})) FROM records
                WHERE published_at <= clock AND started >= earliest
            ), watermark, earliest)
            FROM (
                SELECT *, run_at + INTERVAL 1 DAY AS clock,
                    coalesce(watermark - to_hours(lookback_hours), clock - INTERVAL 60 DAYS)
                        AS earliest
                FROM states WHERE run_at <= {CLOCK}
            )
        ),
        runs AS (FROM states WHERE bound IS NOT NULL),
        taken AS (FROM runs LEFT JOIN records ON published_at <= run_at AND started >= bound),
        due AS (
            SELECT DISTINCT record_id, trip_id, published_at, started FROM records
            WHERE published_at <= {CLOCK} + INTERVAL 1 DAY AND started >= {CLOCK} - INTERVAL 72 DAYS
        )
    """


RUN_TOTALS = f"""
    SELECT run_at, {format_utc("bound")} AS start_watermark, {format_utc("watermark")} AS end_watermark,
        count(record_id) AS total_rows, ceil(total_rows / 5000)::BIGINT AS total_pages
    FROM taken GROUP BY 1, 2, 3
"""

INGEST_AUDIT = f"WITH {daily_runs_ctes('[6]')} {RUN_TOTALS}"

INGEST_AUDIT_CAPPED = f"""
    WITH {daily_runs_ctes("[6]", "CASE WHEN started <= clock THEN started END")} {RUN_TOTALS}
"""

MISSED_LATE_TRIPS = f"""
    WITH {daily_runs_ctes("[6]")}
    SELECT record_id, trip_id, published_at, started AS trip_start_timestamp,
        min(run_at) AS first_run_at, {seconds_between("started", "arg_min(bound, run_at)")} AS seconds_short
    FROM (FROM due ANTI JOIN taken USING (record_id)) JOIN runs ON run_at >= published_at
    GROUP BY 1, 2, 3, 4
"""

LOOKBACK_TRADEOFF = f"""
    WITH {daily_runs_ctes("[0, 1, 6, 24, 72, 168]")}
    SELECT lookback_hours, count(taken.record_id) AS rows_fetched,
        count(DISTINCT taken.record_id) AS records_fetched,
        (SELECT count(*) FROM due) - count(DISTINCT due.record_id) AS records_missed
    FROM taken LEFT JOIN due ON due.record_id = taken.record_id GROUP BY 1
"""

SOURCE_FRESHNESS = f"""
    SELECT published_at::DATE AS published_date, count(*) AS records,
        count(*) FILTER (delay < 0) AS future_dated,
        count(*) FILTER (delay > 21600) AS beyond_lookback,
        max(started) FILTER (delay >= 0) AS newest_start,
        quantile_cont(delay, 0.5) FILTER (delay >= 0) AS median_lag_seconds,
        quantile_cont(delay, 0.95) FILTER (delay >= 0) AS p95_lag_seconds,
        max(delay) FILTER (delay >= 0) AS max_lag_seconds
    FROM (SELECT DISTINCT *, {seconds_between("started", "published_at")} AS delay FROM {TIMED_RECORDS})
    WHERE started IS NOT NULL GROUP BY 1
"""

ORDERED_PAGES = f"""
    SELECT place // 5000 AS page_no, (place % 5000)::INT AS row_no, record_id, trip_id,
        started AS trip_start_timestamp
    FROM (
        SELECT *, row_number() OVER (ORDER BY started, record_id) - 1 AS place
        FROM {TIMED_RECORDS} WHERE started IS NOT NULL
    )
"""

API_PULL_AUDIT = f"""
    WITH {PULL_PAGES}
    SELECT pull_id, max(stop) AS outcome, count(*) - 1 AS total_pages,
        coalesce(sum(records) FILTER (stop IS NULL), 0)::BIGINT AS total_rows,
        sum(retries)::BIGINT AS retries,
        CASE WHEN outcome = 'complete' THEN {format_utc("max(latest)")} END AS end_watermark
    FROM pages_read GROUP BY 1
"""

STAGE_AUDIT = f"""
    SELECT dt, count(DISTINCT (dt, file_no)) AS files, count(*) AS rows_in,
        count(DISTINCT (dt, business_key)) AS rows_out, rows_in - rows_out AS duplicates_removed
    FROM {with_business_key(RAW_DAYS)} GROUP BY ROLLUP (dt)
"""

RAW_COLUMN_PROFILE = f"""
    SELECT field_name, count(*) AS total_rows, count(*) - count(text) AS null_rows,
        count(*) FILTER (bare = '') AS blank_rows,
        CASE WHEN field_name LIKE '%timestamp'
                THEN count(*) FILTER (bare <> '' AND {parse_timestamp("text")} IS NULL)
            WHEN field_name IN
                ('trip_seconds', 'trip_miles', 'fare', 'tips', 'tolls', 'extras', 'trip_total')
                THEN count(*) FILTER (bare <> '' AND {parse_number("text")} IS NULL)
            END AS unreadable_rows,
        CASE WHEN field_name IN ('trip_id', 'taxi_id', 'payment_type')
                THEN count(*) FILTER (length(bare) > 64)
            WHEN field_name = 'company' THEN count(*) FILTER (length(bare) > 128)
            END AS overlong_rows,
        count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length
    FROM (
        SELECT *, {strip_whitespace("text")} AS bare
        FROM raw_trips UNPIVOT INCLUDE NULLS (text FOR field_name IN ({FIELDS}))
    ) GROUP BY 1
"""

RAW_TO_MART_RECONCILIATION = f"""
    SELECT dt, fate, count(*) AS row_count, {TOTAL_REVENUE} AS total_revenue
    FROM (
        SELECT *, CASE
            WHEN day IS NULL THEN 'bad_folder'
            WHEN ingest_seq > min(ingest_seq) OVER (PARTITION BY dt, business_key) THEN 'duplicate'
            WHEN day < max(day) OVER (PARTITION BY business_key) THEN 'overwritten'
            WHEN trip_start_timestamp IS NULL THEN 'undated'
            ELSE 'counted' END AS fate
        FROM (SELECT *, {parse_date("dt")} AS day FROM {with_business_key("raw_trips")})
    ) GROUP BY 1, 2
"""

KEY_COLLISIONS = f"""
    SELECT dt, business_key, count(*) AS raw_rows, count(DISTINCT id) AS trip_ids,
        max(id) FILTER (in_key = 1) AS kept_trip_id,
        (sum({REVENUE}) FILTER (id IS NOT NULL AND in_id = 1 AND in_key > 1))::DOUBLE
            AS dropped_revenue
    FROM (
        SELECT *, {TRIP_ID} AS id,
            row_number() OVER (PARTITION BY dt, business_key ORDER BY ingest_seq) AS in_key,
            row_number() OVER (PARTITION BY dt, business_key, id ORDER BY ingest_seq) AS in_id
        FROM {with_business_key(RAW_DAYS)}
    ) GROUP BY 1, 2 HAVING trip_ids > 1
"""

LOST_CORRECTIONS = f"""
    SELECT dt, business_key, count(*) AS copies,
        min(ingest_seq) AS first_ingest_seq, max(ingest_seq) AS last_ingest_seq,
        first(tips ORDER BY ingest_seq) AS first_tips,
        last(tips ORDER BY ingest_seq) AS last_tips,
        first(trip_seconds ORDER BY ingest_seq) AS first_trip_seconds,
        last(trip_seconds ORDER BY ingest_seq) AS last_trip_seconds,
        first(payment ORDER BY ingest_seq) AS first_payment_type,
        last(payment ORDER BY ingest_seq) AS last_payment_type
    FROM (SELECT *, nullif({strip_whitespace("payment_type")}, '') AS payment FROM {with_business_key(RAW_DAYS)})
    GROUP BY 1, 2
    HAVING first_tips IS DISTINCT FROM last_tips
        OR first_trip_seconds IS DISTINCT FROM last_trip_seconds
        OR first_payment_type IS DISTINCT FROM last_payment_type
"""

LATEST_TRIP_VERSIONS = f"""
    SELECT ingest_seq, id AS trip_id, business_key, trip_start_timestamp, fare, tips, payment_type,
        count(*) OVER trip AS copies, count(DISTINCT business_key) OVER trip AS key_count
    FROM (SELECT *, {TRIP_ID} AS id FROM {with_business_key(RAW_DAYS)})
    WINDOW trip AS (PARTITION BY coalesce('id ' || id, 'key ' || business_key))
    QUALIFY ingest_seq = max(ingest_seq) OVER trip
"""

TRIP_IDENTITY_GROUPS = f"""
    WITH RECURSIVE rows AS MATERIALIZED (
        SELECT ingest_seq, business_key, {TRIP_ID} AS id FROM {with_business_key("raw_trips")}
    ),
    pairs AS MATERIALIZED (SELECT DISTINCT business_key, id FROM rows),
    reach AS (
        SELECT business_key, min(ingest_seq) AS label FROM rows GROUP BY 1
        UNION
        SELECT other.business_key, label
        FROM reach JOIN pairs USING (business_key) JOIN pairs AS other USING (id)
    )
    SELECT ingest_seq, group_id, count(*) OVER trip AS group_rows,
        count(DISTINCT business_key) OVER trip AS group_keys
    FROM rows
    JOIN (SELECT business_key, min(label) AS group_id FROM reach GROUP BY 1) USING (business_key)
    WINDOW trip AS (PARTITION BY group_id)
"""

RAW_FILE_AUDIT = f"""
    SELECT dt, file_name, count(*) AS line_count,
        count(*) FILTER (NOT {IS_JSON_OBJECT}) AS broken_lines,
        min(line_id) FILTER (NOT {IS_JSON_OBJECT}) AS first_broken_line_id,
        CASE WHEN {parse_date("dt")} IS NULL OR file_name NOT LIKE 'part-%.jsonl.gz' THEN 'skipped'
            WHEN broken_lines > 0 THEN 'broken' ELSE 'ok' END AS status
    FROM raw_lines GROUP BY 1, 2
"""

FIELD_NAME_DRIFT = f"""
    WITH {LINE_FIELDS}
    SELECT name AS field_name, snake_name, count(DISTINCT line_id) AS line_count,
        count(DISTINCT dt) AS day_count, min(dt) AS first_dt, max(dt) AS last_dt,
        count(text) FILTER (NOT is_read) AS ignored_values
    FROM fields GROUP BY 1, 2
"""

LOAD_AUDIT = f"""
    SELECT count(DISTINCT dt) AS partitions_processed, count(*) - count(key) AS rows_dropped,
        count(key) AS rows_attempted, (SELECT count(*) FROM stg_trips) AS rows_before,
        count(DISTINCT key) FILTER (business_key IS NULL) AS rows_inserted,
        (SELECT count(*) FROM stg_trips) + rows_inserted AS rows_after,
        rows_attempted - rows_inserted AS rows_updated
    FROM (SELECT dt, nullif(lower({strip_whitespace("business_key")}), '') AS key FROM staged_batch)
    LEFT JOIN stg_trips ON business_key = key
"""

DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN batch.{name} IS DISTINCT FROM stored.{name} THEN '{name}' END"
    for name in sorted(CONFORMED_TRIP)
)

LOAD_CHANGE_LOG = f"""
    SELECT batch.business_key,
        CASE WHEN stored.business_key IS NULL THEN 'insert'
            WHEN concat({DIFFERING_COLUMNS}) <> '' THEN 'update' ELSE 'unchanged' END AS action,
        CASE WHEN action = 'update' THEN concat_ws(',', {DIFFERING_COLUMNS}) END AS changed_columns,
        stored.trip_date AS old_trip_date, batch.trip_date AS new_trip_date,
        stored.earned AS old_revenue, batch.earned AS new_revenue
    FROM (SELECT *, {REVENUE}::DOUBLE AS earned FROM {CONFORMED_BATCH}) AS batch
    LEFT JOIN (SELECT *, {REVENUE}::DOUBLE AS earned FROM stg_trips) AS stored USING (business_key)
"""

DAILY_QUANTILE_THRESHOLDS = """
    SELECT trip_date, measure, count(reading) AS value_count, threshold,
        count(*) FILTER (reading > threshold + 1e-9) AS trips_above
    FROM (
        SELECT *, quantile_cont(reading, 0.999) OVER (PARTITION BY trip_date, measure) AS threshold
        FROM stg_trips UNPIVOT INCLUDE NULLS
            (reading FOR measure IN (trip_miles, fare, trip_seconds))
        WHERE trip_date IS NOT NULL
    ) GROUP BY ALL
"""

DOUBLE_COUNTED_TRIPS = f"""
    SELECT trip_id, count(*) OVER trip AS versions, business_key AS current_business_key, trip_date,
        {REVENUE}::DOUBLE AS current_revenue,
        (sum({REVENUE}) OVER trip - {REVENUE})::DOUBLE AS excess_revenue
    FROM stg_trips WHERE trip_id <> '' WINDOW trip AS (PARTITION BY trip_id)
    QUALIFY versions > 1
        AND row_number() OVER (trip ORDER BY loaded_at DESC NULLS LAST, business_key DESC) = 1
"""

OVERLAPPING_TRIPS = f"""
    WITH trips AS (
        SELECT business_key, taxi_id, trip_start_timestamp AS begins, trip_end_timestamp AS ends
        FROM stg_trips WHERE ends > begins AND {is_known("taxi_id")}
    )
    SELECT own.business_key, own.taxi_id, own.begins AS trip_start_timestamp,
        count(*) AS open_trips,
        {seconds_between("own.begins", "max(least(own.ends, earlier.ends))")} AS overlap_seconds
    FROM trips AS own JOIN trips AS earlier USING (taxi_id)
    WHERE earlier.ends > own.begins
        AND (earlier.begins, earlier.business_key) < (own.begins, own.business_key)
    GROUP BY 1, 2, 3
"""

REVIEW_SAMPLE = """
    SELECT business_key, trip_date,
        (outlier_trip_miles OR outlier_fare OR outlier_trip_seconds) IS TRUE AS flagged,
        taxi_id, trip_miles, fare, trip_seconds, greatest(count(*) OVER stratum / 20, 1) AS weight
    FROM stg_trips WINDOW stratum AS (PARTITION BY trip_date, flagged)
    QUALIFY row_number() OVER (stratum ORDER BY sha256('review:' || business_key)) <= 20
"""

MISFILED_RAW_ROWS = f"""
    SELECT dt, ({parse_timestamp("trip_start_timestamp")})::DATE AS trip_date, count(*) AS row_count,
        min(ingest_seq) AS first_ingest_seq, {parse_date("dt")} IS NOT NULL AS is_staged
    FROM raw_trips WHERE dt <> trip_date::VARCHAR GROUP BY 1, 2
"""

DAILY_VOLUME_ALERTS = """
    WITH days AS (SELECT trip_date AS day, count(*) AS trips FROM stg_trips GROUP BY 1),
    compared AS (
        SELECT trip_date,
            coalesce((SELECT trips FROM days WHERE day = trip_date), 0) AS total_trips,
            (SELECT median(trips) FROM days WHERE trip_date - day IN (7, 14, 21, 28)
                HAVING count(*) >= 3) AS usual_trips
        FROM (
            SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS trip_date
            FROM days
        )
    )
    SELECT *, CASE WHEN total_trips = 0 THEN 'missing' WHEN usual_trips IS NULL THEN 'no_baseline'
        WHEN total_trips < usual_trips / 2 THEN 'low'
        WHEN total_trips > usual_trips * 2 THEN 'high' ELSE 'ok' END AS status
    FROM compared
"""

STALE_OUTLIER_FLAGS = " UNION ALL ".join(
    f"""SELECT business_key, trip_date, '{name}' AS measure, {name} AS reading,
            outlier_{name} IS TRUE AS stored_flag,
            ({name} > quantile_cont({name}, 0.999) OVER (PARTITION BY trip_date) + 1e-9) IS TRUE
                AS current_flag
        FROM stg_trips WHERE trip_date IS NOT NULL QUALIFY stored_flag <> current_flag"""
    for name in ("trip_miles", "fare", "trip_seconds")
)

RECEIPT_MISMATCHES = f"""
    SELECT {dimension_member("company")} AS company, count(*) AS receipts,
        count(*) FILTER (gap <> 0) AS mismatches,
        coalesce(sum(gap) FILTER (gap > 0), 0)::DOUBLE AS above_parts,
        coalesce(-sum(gap) FILTER (gap < 0), 0)::DOUBLE AS below_parts
    FROM (
        SELECT *, {decimal_or_zero("trip_total")} - {REVENUE} - {decimal_or_zero("tolls")} - {decimal_or_zero("extras")} AS gap
        FROM stg_trips WHERE trip_total IS NOT NULL
    ) GROUP BY 1
"""
