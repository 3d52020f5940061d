"""Reference DuckDB SQL for the mart and analytics queries, used by tests to verify results."""

from tripledger.functions.sql import (
    ALL_MEASURES,
    EFFICIENCY_MEASURES,
    HOURLY_RATE,
    REVENUE,
    TOTAL_HOURS,
    TOTAL_REVENUE,
    VOLUME_MEASURES,
    decimal_or_zero,
    is_known,
    dimension_member,
    seconds_between,
)

DATED = "(FROM stg_trips WHERE trip_date IS NOT NULL)"
TAXI, PAYMENT, COMPANY = map(dimension_member, ("taxi_id", "payment_type", "company"))
PICKUP, DROPOFF = map(
    dimension_member, ("pickup_community_area", "dropoff_community_area")
)
ON_KNOWN_ROUTE = (
    f"{is_known('pickup_community_area')} AND {is_known('dropoff_community_area')}"
)


def _executive_sql(trips: str, period_col: str) -> str:
    def top_n_share_sql(dimension: str, n: int) -> str:
        return f"""(
            SELECT {period_col},
                list_sum(max(earned, {n}))::DOUBLE / nullif(sum(earned), 0) AS share
            FROM (SELECT {period_col}, sum({REVENUE}) AS earned FROM {trips} GROUP BY 1, {dimension})
            GROUP BY 1
        )"""

    return f"""
        SELECT whole.*, total_revenue / nullif(total_trip_hours, 0) AS revenue_per_active_hour,
            taxis.share AS revenue_share_top_10_taxis, zones.share AS revenue_share_top_3_zones
        FROM (
            SELECT {period_col}, {TOTAL_REVENUE} AS total_revenue, {TOTAL_HOURS} AS total_trip_hours
            FROM {trips} GROUP BY 1
        ) AS whole
        JOIN {top_n_share_sql(TAXI, 10)} AS taxis USING ({period_col})
        JOIN {top_n_share_sql(PICKUP, 3)} AS zones USING ({period_col})
    """


DAILY_KPIS = f"SELECT trip_date, {ALL_MEASURES} FROM {DATED} GROUP BY 1"

HOURLY_KPIS = f"SELECT trip_date, trip_hour, {ALL_MEASURES} FROM {DATED} GROUP BY 1, 2"

TAXI_DAILY_KPIS = f"SELECT trip_date, {TAXI} AS taxi_id, {EFFICIENCY_MEASURES} FROM {DATED} GROUP BY 1, 2"

ZONE_DAILY_KPIS = f"""
    SELECT trip_date, {PICKUP} AS pickup_community_area, {EFFICIENCY_MEASURES} FROM {DATED} GROUP BY 1, 2
"""

PAYMENT_MIX_DAILY = f"""
    SELECT trip_date, {PAYMENT} AS payment_type, {VOLUME_MEASURES} FROM {DATED} GROUP BY 1, 2
"""

EXECUTIVE_KPIS = _executive_sql(DATED, "trip_date")

PAYMENT_MIX_SHARE = f"""
    SELECT trip_date, {PAYMENT} AS payment_type, {VOLUME_MEASURES},
        count(*) / sum(count(*)) OVER day AS trip_share,
        total_revenue / nullif(sum(sum({REVENUE})) OVER day, 0)::DOUBLE AS revenue_share
    FROM {DATED} GROUP BY 1, 2 WINDOW day AS (PARTITION BY trip_date)
"""

PAYMENT_MIX_FOLDED = f"""
    SELECT trip_date, smallest AS payment_type, count(DISTINCT {PAYMENT}) AS spellings, {VOLUME_MEASURES}
    FROM (
        SELECT *, min({PAYMENT}) OVER (PARTITION BY lower(strip_accents({PAYMENT}))) AS smallest
        FROM {DATED}
    ) GROUP BY 1, 2
"""

MEMBER_REVENUES = " UNION ALL ".join(
    f"""SELECT trip_date, '{dimension}' AS dimension, {column} AS member, sum({REVENUE}) AS earned
        FROM {DATED} GROUP BY ALL"""
    for dimension, column in {"taxi": TAXI, "zone": PICKUP, "company": COMPANY}.items()
)

DAILY_REVENUE_LEADERS = f"""
    SELECT trip_date, dimension,
        (row_number() OVER (day ORDER BY round(earned, 2) DESC, member))::INT AS revenue_rank,
        member, earned::DOUBLE AS total_revenue,
        total_revenue / nullif(sum(earned) OVER day, 0)::DOUBLE AS revenue_share
    FROM ({MEMBER_REVENUES}) WINDOW day AS (PARTITION BY trip_date, dimension)
    QUALIFY revenue_rank <= CASE dimension WHEN 'taxi' THEN 10 WHEN 'zone' THEN 3 END
"""

REVENUE_CONCENTRATION = f"""
    SELECT trip_date, dimension, count(*) AS members, max(cents / total) AS top_share,
        sum((cents / total) ** 2) AS hhi,
        count(*) FILTER ((running - cents) * 5 < total * 4) AS members_for_80_percent
    FROM (
        SELECT *, sum(cents) OVER day AS total,
            sum(cents) OVER (day ORDER BY cents DESC, member) AS running
        FROM (SELECT *, round(earned * 100)::HUGEINT AS cents FROM ({MEMBER_REVENUES}))
        WHERE cents > 0 WINDOW day AS (PARTITION BY trip_date, dimension)
    ) GROUP BY 1, 2
"""

PERFORMANCE_TREND = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE
            AS trip_date
        FROM stg_trips
    ),
    days AS (
        SELECT trip_date, count(business_key) AS total_trips, sum({REVENUE}) AS earned,
            sum({decimal_or_zero("trip_seconds")}) AS active
        FROM calendar LEFT JOIN stg_trips USING (trip_date) GROUP BY 1
    )
    SELECT trip_date, total_trips, earned::DOUBLE AS total_revenue,
        (sum(earned) OVER week)::DOUBLE AS revenue_7d,
        CASE WHEN sum(active) OVER week > 0
            THEN revenue_7d / ((sum(active) OVER week)::DOUBLE / 3600)
            END AS revenue_per_active_hour_7d,
        CASE WHEN lag(earned, 7) OVER line > 0
            THEN total_revenue / (lag(earned, 7) OVER line)::DOUBLE END AS week_on_week_ratio,
        (sum(earned) OVER month)::DOUBLE AS month_to_date_revenue
    FROM days
    WINDOW line AS (ORDER BY trip_date), week AS (ORDER BY trip_date ROWS 6 PRECEDING),
        month AS (PARTITION BY date_trunc('month', trip_date) ORDER BY trip_date)
"""

PERIOD_KPIS = f"""
    WITH trips AS (
        SELECT *, grain || coalesce(period_start::VARCHAR, '') AS period
        FROM (
            SELECT *, unnest(['week', 'month', 'all']) AS grain,
                unnest([date_trunc('week', trip_date), date_trunc('month', trip_date), NULL])::DATE
                    AS period_start
            FROM {DATED}
        )
    )
    SELECT grain, period_start, total_trips, figures.* EXCLUDE (period), active_taxis
    FROM ({_executive_sql("trips", "period")}) AS figures JOIN (
        SELECT period, grain, period_start, count(*) AS total_trips,
            count(DISTINCT taxi_id) FILTER ({is_known("taxi_id")}) AS active_taxis
        FROM trips GROUP BY ALL
    ) USING (period)
"""

WEEKDAY_HOUR_EFFICIENCY = f"""
    SELECT (isodow(trip_date) - 1)::INT AS weekday, trip_hour,
        count(DISTINCT trip_date) AS day_count, count(*) AS total_trips,
        total_trips / day_count AS avg_trips_per_day, {TOTAL_REVENUE} AS total_revenue,
        {HOURLY_RATE} AS revenue_per_active_hour,
        min(daily_rate) AS min_daily_rate, max(daily_rate) AS max_daily_rate
    FROM stg_trips JOIN (
        SELECT trip_date, trip_hour, {HOURLY_RATE} AS daily_rate FROM stg_trips GROUP BY 1, 2
    ) USING (trip_date, trip_hour)
    GROUP BY 1, 2
"""

OUTLIER_IMPACT = f"""
    WITH trips AS (
        SELECT *, (outlier_trip_miles OR outlier_fare OR outlier_trip_seconds) IS TRUE AS flagged
        FROM {DATED}
    )
    FROM (
        SELECT trip_date, count(*) AS total_trips, count(*) FILTER (flagged) AS flagged_trips,
            {TOTAL_REVENUE} AS total_revenue,
            coalesce(sum({REVENUE}) FILTER (flagged), 0)::DOUBLE AS flagged_revenue,
            {HOURLY_RATE} AS revenue_per_active_hour
        FROM trips GROUP BY 1
    ) LEFT JOIN (
        SELECT trip_date, {HOURLY_RATE} AS clean_revenue_per_active_hour
        FROM trips WHERE NOT flagged GROUP BY 1
    ) USING (trip_date)
"""

KPI_CUBE = f"""
    SELECT trip_month, company, pickup_community_area, payment_type, {EFFICIENCY_MEASURES},
        count(DISTINCT taxi_id) FILTER ({is_known("taxi_id")}) AS active_taxis
    FROM (
        SELECT date_trunc('month', trip_date)::DATE AS trip_month, {COMPANY} AS company,
            {PICKUP} AS pickup_community_area, {PAYMENT} AS payment_type,
            taxi_id, fare, tips, trip_seconds
        FROM {DATED}
    ) GROUP BY CUBE (trip_month, company, pickup_community_area, payment_type) HAVING count(*) > 0
"""

FLEET_SCORECARD = f"""
    WITH trips AS (FROM {DATED} WHERE {is_known("taxi_id")}),
    days AS (
        SELECT taxi_id, trip_date, {TOTAL_REVENUE} AS earned,
            trip_date - (row_number() OVER (PARTITION BY taxi_id ORDER BY trip_date))::INT AS streak
        FROM trips GROUP BY 1, 2
    ),
    regularity AS (
        SELECT taxi_id, max(length) AS longest, median(earned) AS usual
        FROM (SELECT *, count(*) OVER (PARTITION BY taxi_id, streak) AS length FROM days) GROUP BY 1
    )
    SELECT taxi_id, min(trip_date) AS first_date, max(trip_date) AS last_date,
        count(DISTINCT trip_date) AS active_days, max(longest) AS longest_streak, {VOLUME_MEASURES},
        {HOURLY_RATE} AS revenue_per_active_hour, max(usual) AS median_daily_revenue,
        rank() OVER (ORDER BY round(sum({REVENUE}), 2) DESC) AS revenue_rank
    FROM trips JOIN regularity USING (taxi_id) GROUP BY 1
"""

TAXI_COMPANY_HISTORY = f"""
    WITH days AS (
        SELECT taxi_id, trip_date, company FROM {DATED}
        WHERE {is_known("taxi_id")} AND {is_known("company")} GROUP BY 1, 2, 3
        QUALIFY row_number() OVER
            (PARTITION BY taxi_id, trip_date ORDER BY count(*) DESC, company) = 1
    ),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY taxi_id ORDER BY trip_date)
            - row_number() OVER (PARTITION BY taxi_id, company ORDER BY trip_date) AS run
        FROM days
    )
    SELECT taxi_id, min(trip_date) AS valid_from,
        lead(min(trip_date)) OVER (PARTITION BY taxi_id ORDER BY min(trip_date)) AS valid_to,
        company, valid_to IS NULL AS is_current, count(*) AS active_days
    FROM runs GROUP BY taxi_id, company, run
"""

TAXI_SHIFTS = f"""
    WITH trips AS (
        SELECT *, greatest(trip_start_timestamp, trip_end_timestamp) AS finish,
            row_number() OVER (ORDER BY trip_start_timestamp, business_key) AS place
        FROM stg_trips WHERE trip_start_timestamp IS NOT NULL AND {is_known("taxi_id")}
    ),
    breaks AS (
        SELECT *, trip_start_timestamp > INTERVAL 4 HOURS + max(finish) OVER (
            PARTITION BY taxi_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS opens
        FROM trips
    )
    SELECT taxi_id, min(trip_start_timestamp) AS shift_start, max(finish) AS shift_end,
        {EFFICIENCY_MEASURES},
        total_revenue / nullif({seconds_between("shift_start", "shift_end")} / 3600, 0)
            AS revenue_per_shift_hour
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY taxi_id ORDER BY place) AS shift
        FROM breaks
    ) GROUP BY taxi_id, shift
"""

IDLE_TIME_BY_ZONE = f"""
    SELECT area AS dropoff_community_area, count(*) AS waits, avg(wait) / 60 AS avg_wait_minutes,
        median(wait) / 60 AS median_wait_minutes,
        CASE WHEN area <> 'unknown' THEN avg((next_area = area)::INT) END AS same_area_share
    FROM (
        SELECT {DROPOFF} AS area, lead({PICKUP}) OVER taxi AS next_area,
            {seconds_between("trip_end_timestamp", "lead(trip_start_timestamp) OVER taxi")} AS wait
        FROM stg_trips WHERE trip_start_timestamp IS NOT NULL AND {is_known("taxi_id")}
        WINDOW taxi AS (PARTITION BY taxi_id ORDER BY trip_start_timestamp, business_key)
    ) WHERE wait BETWEEN 0 AND 14400 GROUP BY area
"""

OCCUPIED_HOURS = f"""
    WITH trips AS (
        SELECT trip_start_timestamp AS begins, trip_end_timestamp AS ends,
            {REVENUE}::DOUBLE AS earned,
            unnest(range(date_trunc('hour', begins), ends, INTERVAL 1 HOUR)) AS hour_start
        FROM stg_trips WHERE ends > begins AND ends <= begins + INTERVAL 24 HOURS
    ),
    pieces AS (
        SELECT *, greatest(begins, hour_start) AS enters,
            least(ends, hour_start + INTERVAL 1 HOUR) AS leaves
        FROM trips
    ),
    peaks AS (
        SELECT hour_start, max(running) AS peak FROM (
            SELECT hour_start, moment, count(*) AS running
            FROM (SELECT DISTINCT hour_start, enters AS moment FROM pieces)
            JOIN pieces USING (hour_start)
            WHERE enters <= moment AND moment < leaves GROUP BY 1, 2
        ) GROUP BY 1
    )
    SELECT hour_start, count(*) AS trips_running,
        sum({seconds_between("enters", "leaves")}) / 3600 AS occupied_hours,
        sum(earned * {seconds_between("enters", "leaves")} / {seconds_between("begins", "ends")})
            AS prorated_revenue,
        max(peak) AS peak_trips
    FROM pieces JOIN peaks USING (hour_start) GROUP BY 1
"""

ROUTE_KPIS = f"""
    WITH routes AS (
        SELECT {PICKUP} AS pickup_community_area, {DROPOFF} AS dropoff_community_area, {EFFICIENCY_MEASURES},
            median(fare) AS median_fare
        FROM {DATED} GROUP BY 1, 2
    )
    SELECT out.*,
        out.total_trips / sum(out.total_trips) OVER (PARTITION BY out.pickup_community_area)
            AS pickup_trip_share,
        coalesce(back.total_trips, 0) AS return_trips
    FROM routes AS out LEFT JOIN routes AS back
        ON back.pickup_community_area = out.dropoff_community_area
        AND back.dropoff_community_area = out.pickup_community_area
"""

ZONE_FLOW_RANK = f"""
    WITH RECURSIVE flows AS MATERIALIZED (
        SELECT pickup_community_area AS origin, dropoff_community_area AS goal, count(*) AS trips
        FROM stg_trips WHERE {ON_KNOWN_ROUTE} GROUP BY ALL
    ),
    areas AS MATERIALIZED (
        SELECT area, sum(leaving)::BIGINT AS pickups, sum(arriving)::BIGINT AS dropoffs,
            count(*) OVER () AS areas
        FROM (
            SELECT origin AS area, trips AS leaving, 0 AS arriving FROM flows
            UNION ALL SELECT goal, 0, trips FROM flows
        ) GROUP BY area
    ),
    moves AS MATERIALIZED (
        SELECT here.area AS origin, there.area AS goal,
            CASE WHEN here.pickups = 0 THEN 1 / areas
                ELSE 0.15 / areas + 0.85 * coalesce(trips, 0) / here.pickups END AS chance
        FROM areas AS here JOIN areas AS there USING (areas)
        LEFT JOIN flows ON flows.origin = here.area AND flows.goal = there.area
    ),
    walk AS (
        SELECT 0 AS step, area, 1 / areas AS share FROM areas
        UNION ALL
        SELECT step + 1, goal, sum(share * chance) FROM walk JOIN moves ON origin = area
        WHERE step < 200 GROUP BY ALL
    )
    SELECT area AS community_area, pickups, dropoffs, share AS flow_rank
    FROM walk JOIN areas USING (area) WHERE step = 200
"""

ZONE_TRAVEL_TIMES = f"""
    WITH RECURSIVE legs AS MATERIALIZED (
        SELECT pickup_community_area AS from_area, dropoff_community_area AS to_area,
            median(trip_seconds) AS direct_seconds
        FROM stg_trips WHERE {ON_KNOWN_ROUTE} AND trip_seconds > 0 AND from_area <> to_area
        GROUP BY ALL
    ),
    chains AS (
        SELECT 1 AS length, from_area, to_area, direct_seconds AS total FROM legs
        UNION ALL
        SELECT length + 1, chains.from_area, legs.to_area, min(total + direct_seconds)
        FROM chains JOIN legs ON legs.from_area = chains.to_area
        WHERE length < (SELECT count(DISTINCT from_area) FROM legs) GROUP BY ALL
    )
    SELECT from_area, to_area, min(total) AS best_seconds, direct_seconds
    FROM chains LEFT JOIN legs USING (from_area, to_area) WHERE from_area <> to_area GROUP BY ALL
"""

ZONE_HOURLY_BALANCE = f"""
    SELECT community_area, hour(moment)::INT AS hour_of_day,
        count(*) FILTER (change < 0) AS pickups,
        count(*) FILTER (change > 0) AS dropoffs, sum(change)::BIGINT AS net_arrivals
    FROM (
        SELECT pickup_community_area, trip_start_timestamp, -1 FROM stg_trips
        UNION ALL SELECT dropoff_community_area, trip_end_timestamp, 1 FROM stg_trips
    ) AS ends (community_area, moment, change)
    WHERE {is_known("community_area")} AND moment IS NOT NULL GROUP BY 1, 2
"""
