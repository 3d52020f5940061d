"""Read snapshots: directories with one Parquet dataset per table, such as `stg_trips.parquet`."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tripledger.session import configure

# Default as-of time for jobs that run against a snapshot.
AS_OF = datetime(2024, 3, 11, tzinfo=timezone.utc)


def read_table(spark: SparkSession, snapshot_path: str, name: str) -> DataFrame:
    """Configure the session for this library and read one table from a snapshot."""
    return configure(spark).read.parquet(f"{snapshot_path}/{name}.parquet")


def read_trips(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Read the snapshot's copy of the `stg_trips` warehouse table."""
    return read_table(spark, snapshot_path, "stg_trips")
