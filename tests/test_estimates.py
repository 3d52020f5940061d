"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import NOW, collect_sorted, run_sql
from tripledger.analytics import estimates
from tripledger.analytics.queries import approx_route_durations
from tripledger.analytics.sql import ON_KNOWN_ROUTE
from tripledger.audits import queries as audits
from tripledger.audits.sql import STAGE_AUDIT
from tripledger.schemas import DROPOFF, PICKUP


@pytest.fixture(params=["sample", "odd"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def query_as_dict(snapshot_dir, query):
    """Return the last column of each result row, keyed by a tuple of the preceding columns."""
    rows = (tuple(row.values()) for row in run_sql(snapshot_dir, query).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def assert_near_rank(value, sorted_values, quantile, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_approx_route_durations_within_error_bounds(spark, snapshot):
    durations_by_key = query_as_dict(
        snapshot,
        f"""SELECT {PICKUP}, {DROPOFF}, trip_hour, list(trip_seconds ORDER BY trip_seconds)
        FROM stg_trips WHERE {ON_KNOWN_ROUTE} AND trip_hour IS NOT NULL AND trip_seconds > 0
        GROUP BY ALL""",
    )
    for *key, count, p50, p90 in collect_sorted(
        approx_route_durations(spark, snapshot)
    ):
        sorted_durations = durations_by_key.pop(tuple(key))
        assert count == len(sorted_durations) and p50 <= p90
        assert_near_rank(p50, sorted_durations, 0.5, 0.01)
        assert_near_rank(p90, sorted_durations, 0.9, 0.01)
    assert not durations_by_key


def test_approx_duplicate_rate_within_error_bounds(spark, snapshot):
    exact_counts = query_as_dict(
        snapshot,
        f"SELECT dt, rows_in, rows_out FROM ({STAGE_AUDIT}) WHERE dt IS NOT NULL",
    )
    for day, row_count, distinct_count, rate in collect_sorted(
        audits.approx_duplicate_rate(spark, snapshot)
    ):
        assert distinct_count == pytest.approx(
            exact_counts.pop((day, row_count)), rel=0.03, abs=2
        )
        assert (
            1 <= distinct_count <= row_count
            and rate == (row_count - distinct_count) / row_count
        )
    assert not exact_counts


def test_taxi_sketches_stay_small_and_merge_across_days(spark):
    trips_df = spark.range(300_000).select(
        F.date_add(F.lit(NOW.date()), (F.col("id") % 3).cast("int")).alias("trip_date"),
        (F.col("id") % 100_000).cast("string").alias("taxi_id"),
        F.lit("8").alias(PICKUP),
    )
    sketches_df = estimates.build_taxi_sketches(trips_df)
    assert sketches_df.agg(F.max(F.length("taxis"))).first()[0] < 10_000
    assert [
        row.active_taxis for row in estimates.active_taxis(sketches_df).collect()
    ] == pytest.approx([100_000] * 5, rel=0.05)
