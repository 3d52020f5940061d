"""Ingestion state: an append-only run log whose latest row holds the watermark."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import from_micros, truncate_to_utc_second
from tripledger.functions.parsing import format_utc, parse_timestamp
from tripledger.schemas import INGEST_RUN, to_ddl
from tripledger.sources.files import Folder


@dataclass(frozen=True)
class IngestState:
    """State saved by the last completed run. The defaults mean that no run has completed."""

    run_id: int = 0
    last_watermark: datetime | None = None
    last_run_utc: datetime | None = None
    rows_downloaded: int = 0


@dataclass(frozen=True)
class WatermarkPolicy:
    """Determines the lower bound of an incremental run and how the watermark advances.

    The watermark is the latest trip start time a run ingested. The next run subtracts `lookback`
    to catch late-arriving trips. With `monotonic`, the watermark never decreases. With `capped`,
    it ignores future start times, so a future-dated trip cannot cause valid trips to be skipped.
    """

    lookback: timedelta = timedelta(hours=6)
    first_run_history: timedelta = timedelta(days=60)
    monotonic: bool = False
    capped: bool = False

    def bound(self, watermark: datetime | None, now: datetime) -> datetime:
        """Return the earliest trip start time to ingest for a run at `now`."""
        return truncate_to_utc_second(
            watermark - self.lookback if watermark else now - self.first_run_history
        )

    def horizon(self, now: datetime) -> datetime | None:
        """Return the cutoff for start times that advance the watermark, or None if uncapped."""
        return now if self.capped else None

    def advance(
        self, watermark: datetime | None, now: datetime, latest_start: datetime | None
    ) -> datetime:
        """Return the new watermark, given the run's latest start time within the cutoff.

        If `latest_start` is None, keep the previous watermark or fall back to the lower bound.
        """
        if latest_start is None:
            return watermark or self.bound(watermark, now)
        new_watermark = truncate_to_utc_second(latest_start)
        return (
            max(new_watermark, watermark)
            if self.monotonic and watermark
            else new_watermark
        )


class IngestLog:
    """Parquet log with one row per completed run. A failed run adds no row and is simply rerun."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.spark = folder.spark

    def current(self) -> IngestState:
        """Return the state of the run with the highest ID. Unparseable timestamps become None."""
        if not self.folder.count("*.parquet"):
            return IngestState()
        runs_df = self.spark.read.schema(to_ddl(INGEST_RUN)).parquet(self.folder.path)
        time_cols = (
            F.unix_micros(parse_timestamp(runs_df[name]))
            for name in ("last_watermark", "last_run_utc")
        )
        latest_run = (
            runs_df.select("run_id", *time_cols, "rows_downloaded")
            .orderBy(F.desc("run_id"))
            .first()
        )
        if latest_run is None:
            return IngestState()
        run_id, watermark, ran_at, row_count = latest_run
        return IngestState(
            run_id, from_micros(watermark), from_micros(ran_at), row_count or 0
        )

    def save(self, state: IngestState) -> None:
        run_df = self.spark.range(0, 1, numPartitions=1).select(
            F.lit(state.run_id).cast("bigint").alias("run_id"),
            format_utc(F.lit(state.last_watermark)).alias("last_watermark"),
            format_utc(F.lit(state.last_run_utc)).alias("last_run_utc"),
            F.lit(state.rows_downloaded).cast("bigint").alias("rows_downloaded"),
        )
        self.extend(run_df)

    def extend(self, runs_df: DataFrame) -> None:
        """Append runs to the log, such as history migrated from a previous deployment."""
        runs_df.write.parquet(self.folder.path, mode="append")
