from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted, make_trips_df, parse_utc
from tripledger.plans.lake import TRIPS_TABLE
from tripledger.schemas import STORED_TRIP
from tripledger.sources.tables import TripsTable

ONE, TWO, THREE = (date(2024, 3, day) for day in (1, 2, 3))


def trips(spark, *rows):
    """Build a trips DataFrame from (business_key, trip_date, tips) tuples."""
    return make_trips_df(
        spark, [dict(zip(("business_key", "trip_date", "tips"), row)) for row in rows]
    )


def stage(lake, partition_date, *rows):
    lake.staged.replace_days(
        trips(lake.root.spark, *rows).withColumn("dt", F.lit(partition_date))
    )


def read_trip_rows(table):
    return collect_sorted(table.read(), "business_key", "trip_date", "tips")


def test_upsert_rewrites_only_one_file_per_affected_partition(spark, lake):
    class CountingTable(TripsTable):
        def replace_dates(self, df, dates=()):
            rewritten_counts.append(df.count())
            super().replace_dates(df, dates)

    rewritten_counts = []
    rows = [(key, ONE, 1.0) for key in "abcde"]
    lake.trips.overwrite(trips(spark, *rows[:4]))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    try:
        CountingTable(lake.warehouse, TRIPS_TABLE, STORED_TRIP).upsert(
            trips(spark, rows[4])
        )
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert (rewritten_counts, read_trip_rows(lake.trips)) == ([1], rows)
