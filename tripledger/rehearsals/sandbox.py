"""Temporary lakes and databases, and storage layers that inject failures during a write."""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.parsing import parse_timestamp
from tripledger.operators.drift import filter_data_file_lines
from tripledger.plans.lake import Lake
from tripledger.schemas import START
from tripledger.scratch import create_session_folder
from tripledger.session import configure, run_concurrently
from tripledger.sources.database import Database
from tripledger.sources.raw import LandingResult, RawLayer
from tripledger.sources.snapshot import read_table
from tripledger.sources.staged import StagedLayer
from tripledger.sources.tables import DATE_COLUMN, Dates, TripsTable

# Derby reports that it has dropped a database by raising an error with this SQL state.
DERBY_DROPPED_SQLSTATE = "08006"


def scratch_lake(spark: SparkSession, snapshot: str = "", *tables: str) -> Lake:
    """Create a temporary lake and load each given snapshot table into its corresponding layer."""
    lake = Lake(create_session_folder(configure(spark), "lake"))

    def load_table(name: str) -> None:
        df = read_table(spark, snapshot, name)
        match name:
            case "ingest_state":
                lake.log.extend(df)
            case "raw_trips":
                lake.raw.append(df.drop("file_no"))
            case "raw_lines":
                lake.raw.restore(filter_data_file_lines(df))
            case "staged_batch":
                lake.staged.replace_days(df)
            case "stg_trips":
                lake.trips.overwrite(df)
            case _:
                raise ValueError(f"a lake has no layer for {name}")

    run_concurrently(spark, load_table, tables)
    return lake


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the JDBC URL of a new in-memory Derby database, and drop the database on exit."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:trips_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield url
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != DERBY_DROPPED_SQLSTATE:
                raise


class Interrupted(RuntimeError):
    """A failure injected to test recovery."""


@contextmanager
def expect_injected_failure(idle: Callable[[], bool] = lambda: False) -> Iterator[None]:
    """Suppress an injected failure and let any other error propagate.

    Raise if the job completes without failing, unless `idle` then reports that it had no work.
    """
    try:
        yield
    except RuntimeError as error:
        if not isinstance(error.__cause__ or error, Interrupted):
            raise
        logging.getLogger(__name__).warning("as planned: %s", error.__cause__ or error)
    else:
        if not idle():
            raise RuntimeError("the job ran to its end, so the drill shows nothing")


class FailingRawLayer(RawLayer):
    """A raw layer that fails after writing the earliest date partition of a batch."""

    def land(
        self, records: DataFrame, order: Sequence[str], horizon: datetime | None = None
    ) -> LandingResult:
        trip_date = F.to_date(parse_timestamp(F.col(START)))
        super().land(
            records.filter(trip_date == records.agg(F.min(trip_date)).first()[0]), order
        )
        raise Interrupted("stopped after the earliest day")


class FailingStagedLayer(StagedLayer):
    """A staged layer that fails after writing the first batch of date partitions."""

    def replace_days(self, trips: DataFrame) -> None:
        super().replace_days(trips)
        raise Interrupted("stopped after the first days")


class FailingTable(TripsTable):
    """A trips table that fails after writing the earliest date partition of an update."""

    def replace_dates(self, df: DataFrame, dates: Dates = ()) -> None:
        super().replace_dates(
            df.filter(F.col(DATE_COLUMN) == df.agg(F.min(DATE_COLUMN)).first()[0])
        )
        raise Interrupted("stopped after the earliest date")


class FailingDatabase(Database):
    """A database that fails after new rows are sent and old rows deleted, before the commit."""

    def execute(self, *statements: str) -> list[int]:
        if not (statements and statements[0].startswith("DELETE")):
            return super().execute(*statements)
        with (
            self._transaction() as connection,
            closing(connection.createStatement()) as jdbc_statement,
        ):
            jdbc_statement.executeLargeUpdate(statements[0])
            raise Interrupted("stopped in the middle of replacing a table")
