"""What the fare model returns, in plain DuckDB SQL. Tests compare the query with it."""

FARE_MODEL = """
    WITH metered AS (
        SELECT *, trip_miles AS miles, trip_seconds / 60 AS minutes
        FROM stg_trips WHERE fare > 0 AND trip_miles > 0 AND trip_seconds > 0
    ),
    beyond_distance AS (
        SELECT *, minutes - miles * regr_slope(minutes, miles) OVER () AS extra_minutes
        FROM metered
        WHERE trip_date < DATE '2024-03-04'
            AND (outlier_trip_miles OR outlier_fare OR outlier_trip_seconds) IS NOT TRUE
    ),
    tariff AS (
        SELECT regr_slope(fare, extra_minutes) AS per_minute,
            regr_slope(fare, miles) - per_minute * regr_slope(minutes, miles) AS per_mile,
            avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes) AS base_fare
        FROM beyond_distance
    )
    SELECT business_key, fare, base_fare + per_mile * miles + per_minute * minutes AS expected_fare,
        base_fare, per_mile, per_minute
    FROM (SELECT *, fitted.* FROM (SELECT *, (SELECT tariff FROM tariff) AS fitted FROM metered))
    WHERE trip_date >= DATE '2024-03-04'
"""
