"""The end-to-end pipeline run, from source ingestion to dashboard exports.

Steps are idempotent and share state only through the lake, so a failed run can be resumed from
the step that failed.
"""

import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.analytics.marts import MART_COLUMNS
from tripledger.functions.parsing import parse_timestamp
from tripledger.plans import ingest, load, publish, stage
from tripledger.plans.lake import TRIPS_TABLE, Lake
from tripledger.schemas import START, STORED_TRIP
from tripledger.scratch import Workspace
from tripledger.session import use_small_splits
from tripledger.sources.api import PaginatedApi
from tripledger.sources.database import Database, DatabaseTable
from tripledger.sources.files import Folder, parse_partition_dates
from tripledger.sources.state import WatermarkPolicy
from tripledger.sources.tables import DatePartitionedTable, Dates

STEPS = ("ingest", "stage", "load", "transform", "dq", "export")

log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a step fails, chained from the original error. Later steps are not run."""

    def __init__(self, step: str) -> None:
        super().__init__(f"step {step} failed")
        self.step = step


def steps_from(step: str) -> Sequence[str]:
    """Return `step` and all subsequent steps."""
    return STEPS[STEPS.index(step) :]


@dataclass(frozen=True)
class Run:
    """The configuration of a pipeline run, with one method per step.

    `strict` fails on bad records instead of quarantining them. `reload` loads, transforms and
    checks all dates, not just the changed ones. `mirror` is a relational database to which the
    trips and marts are replicated.
    """

    lake: Lake
    now: datetime
    source: DataFrame | PaginatedApi | None = None
    policy: WatermarkPolicy = WatermarkPolicy()
    days: int = stage.RECENT_DAYS
    keep: str = "first"
    strict: bool = False
    reload: bool = False
    mirror: Database | None = None

    def execute(self, steps: Sequence[str] = STEPS) -> dict[str, object]:
        """Run the given steps and return their reports. Stop at the first failure."""
        if unknown_steps := [step for step in steps if step not in STEPS]:
            raise ValueError(
                f"unknown step {unknown_steps[0]!r}; the steps are {', '.join(STEPS)}"
            )
        reports = {}
        for step in steps:
            start_time = time.monotonic()
            try:
                reports[step] = getattr(self, f"_{step}")()
            except Exception as error:
                raise StepFailed(step) from error
            log.info(
                "%s finished in %.1f s: %s",
                step,
                time.monotonic() - start_time,
                reports[step],
            )
        return reports

    def refresh(self, days: Sequence[date]) -> dict[str, object]:
        """Reprocess only the given raw partitions, of any age, from staging through the marts."""
        self.lake.require(*MART_COLUMNS)
        stage_report = self._stage_days(days)
        load_report = self._load()
        return {
            "stage": stage_report,
            "load": load_report,
            "transform": self._transform(load_report.touched_dates),
        }

    def repair(self, since: datetime) -> dict[str, object]:
        """Backfill source records missed from `since` onward, and refresh their partitions.

        The watermark is unchanged. Markers for the affected dates are written first, so if a repair
        is interrupted after landing its records, the next repair completes it.
        """
        lake, spark = self.lake, self.lake.root.spark
        with use_small_splits(spark), Workspace(spark) as workspace:
            records = ingest.missing_records(
                self.source, lake.raw, since, self.now, workspace.store
            )
            records = workspace.store(records)
            missing_counts = dict(
                records.groupBy(F.to_date(parse_timestamp(F.col(START))))
                .count()
                .collect()
            )
            if missing_counts:
                marker_dir = lake.repairs / uuid.uuid4().hex
                for day in missing_counts:
                    marker_dir.mark(str(day))
                lake.raw.land(records, ["start", "record_id"], scanned=True)
        marker_dirs = (lake.repairs / name for name in lake.repairs.names())
        pending_dirs = [
            marker_dir
            for marker_dir in marker_dirs
            if not (marker_dir / "done").exists()
        ]
        days = parse_partition_dates(
            {name for marker_dir in pending_dirs for name in marker_dir.names()}
        )
        reports = self.refresh(days) if days else {}
        for marker_dir in pending_dirs:
            marker_dir.mark("done")
        return {"recovered": missing_counts} | reports

    @property
    def broken_lines(self) -> Folder | None:
        """The quarantine folder for malformed raw lines, or None if they should fail the run."""
        return None if self.strict else self.lake.broken_lines

    def _ingest(self) -> ingest.IngestReport:
        lake = self.lake
        if self.source is None:
            raise ValueError("the ingest step needs a source")
        if isinstance(self.source, PaginatedApi):
            return ingest.ingest_api(
                self.source, lake.raw, lake.log, self.now, lake.pulls, self.policy
            )
        rejects = None if self.strict else lake.rejects
        return ingest.ingest_table(
            self.source, lake.raw, lake.log, self.now, rejects, self.policy
        )

    def _stage(self) -> stage.StageReport:
        return self._stage_days(stage.latest_days(self.lake.raw, self.days))

    def _stage_days(self, days: Sequence[date]) -> stage.StageReport:
        return stage.stage_days(
            self.lake.raw, self.lake.staged, days, self.keep, self.broken_lines
        )

    def _load(self) -> load.LoadReport:
        staged, trips = self.lake.staged, self.lake.trips
        report = (load.load_trips if self.reload else load.load_changes)(
            staged, trips, self.now
        )
        if self.mirror:
            mirror_table = DatabaseTable(self.mirror, TRIPS_TABLE, STORED_TRIP)
            if self.reload:
                load.load_trips(staged, mirror_table, self.now)
            else:
                load.mirror_changes(staged, trips, mirror_table)
        return report

    def _transform(self, dates: Dates | None = None) -> list[str]:
        self.lake.require(TRIPS_TABLE)
        trips, marts = self.lake.trips, self.lake.marts
        if dates is None:
            dates = publish.outdated_dates(
                trips, marts, self._unchanged(trips, "transform")
            )
        if dates:
            publish.build_marts(trips.read(), marts, dates)
            trips.mark_seen(dates, "transform")
        if self.mirror:
            publish.mirror_marts(marts, self.mirror)
        return list(marts)

    def _dq(self) -> dict[str, int]:
        self.lake.require(TRIPS_TABLE)
        trips = self.lake.trips
        unchanged_dates = self._unchanged(trips, "dq")
        dq_table = publish.check_quality(
            trips.read(), self.lake.warehouse, unchanged_dates
        )
        trips.mark_seen(trips.dates() - unchanged_dates, "dq")
        totals = (
            F.sum(name).alias(name) for name in dq_table.columns if name != "trip_date"
        )
        return dq_table.read().agg(*totals).fillna(0).first().asDict()

    def _unchanged(self, trips: DatePartitionedTable, step: str) -> set[date | None]:
        return set() if self.reload else trips.dates_seen(step)

    def _export(self) -> dict[str, int]:
        self.lake.require(*MART_COLUMNS)
        return publish.export_marts(self.lake.marts, self.lake.exports)
