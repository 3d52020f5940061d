"""End-to-end run, rebuild and repair scenarios over `source_trips` and `raw_lines`."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.analytics.marts import DAILY, EXECUTIVE, HOURLY, MART_COLUMNS
from tripledger.audits.queries import DAILY_RUNS
from tripledger.audits.source import simulate_runs
from tripledger.functions.parsing import parse_timestamp
from tripledger.operators.groups import keep_last
from tripledger.plans.compact import compact_raw
from tripledger.plans.lake import TRIPS_TABLE, Lake
from tripledger.plans.run import Run, steps_from
from tripledger.plans.stage import backfill, stage_days, stage_recent
from tripledger.rehearsals.sandbox import (
    FailingTable,
    expect_injected_failure,
    scratch_lake,
)
from tripledger.schemas import EXTENDED_TRIP, KEY, START, STORED_TRIP
from tripledger.scratch import materialize
from tripledger.sources.snapshot import AS_OF, read_table
from tripledger.sources.state import IngestState


class LakeWithFailingLoad(Lake):
    """A lake whose trips table fails partway through any update."""

    @property
    def trips(self) -> FailingTable:
        return FailingTable(self.warehouse, TRIPS_TABLE, STORED_TRIP)


def run_all_steps(
    spark: SparkSession, snapshot: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the pipeline from source to CSV on an empty lake and return the exported daily KPIs."""
    lake = scratch_lake(spark)
    Run(lake, now, read_table(spark, snapshot, "source_trips")).execute()
    daily_kpis = lake.exports.read(DAILY.name, DAILY.columns).select(
        "trip_date", "total_trips", "tips_ratio"
    )
    return lake.exports.read(EXECUTIVE, MART_COLUMNS[EXECUTIVE]).join(
        daily_kpis, "trip_date"
    )


def run_resume_after_failure(
    spark: SparkSession, snapshot: str, now: datetime = AS_OF
) -> DataFrame:
    """Inject a failure partway through the load, resume the run, and return the hourly export."""
    lake = scratch_lake(spark)
    with expect_injected_failure(idle=lambda: not lake.staged.days()):
        Run(
            LakeWithFailingLoad(lake.root),
            now,
            read_table(spark, snapshot, "source_trips"),
        ).execute()
    Run(lake, now).execute(steps_from("load"))
    return lake.exports.read(HOURLY.name, HOURLY.columns)


def late_data_replay(
    spark: SparkSession, snapshot: str, now: datetime = AS_OF, num_runs: int = 3
) -> DataFrame:
    """Return the trips table after `num_runs` daily ingest, stage and load runs ending at `now`."""
    lake = scratch_lake(spark, snapshot, "ingest_state")
    source = read_table(spark, snapshot, "source_trips")
    for days_ago in reversed(range(num_runs)):
        run = Run(lake, now - timedelta(days=days_ago), source, reload=True)
        run.execute(["ingest", "stage", "load"])
    return lake.trips.read().drop("loaded_at")


def rebuild_from_raw(
    spark: SparkSession, snapshot: str, now: datetime = AS_OF
) -> DataFrame:
    """Rebuild a lake from compacted raw lines with schema drift and return its trips table.

    Each trip includes its staged row's partition date (`dt`) and extra field names
    (`extra_fields`).
    """
    source_lake = scratch_lake(spark, snapshot, "raw_lines")
    lake = scratch_lake(spark)
    compact_raw(source_lake.raw, lake.raw.folder, lake.broken_lines)
    stage_recent(lake.raw, lake.staged)
    backfill(lake.raw, lake.staged)
    Run(lake, now).execute(["load", "transform"])

    field_names = F.nullif(
        F.array_join(F.sort_array(F.map_keys("other_fields")), ","), F.lit("")
    )
    lineage = lake.staged.read_as(EXTENDED_TRIP).select(
        KEY, "dt", field_names.alias("extra_fields")
    )
    lineage = keep_last(lineage, [KEY], F.col("dt")).drop("copies")
    return lake.trips.read().drop("loaded_at").join(lineage, KEY)


def repair_missed_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily KPIs before and after backfilling records missed by two weeks of daily runs."""
    lake = scratch_lake(spark)
    source = read_table(spark, snapshot, "source_trips")
    runs = simulate_runs(source, DAILY_RUNS)
    pull_id_exprs = (
        F.when(run.takes("start"), pull_id) for pull_id, run in enumerate(runs)
    )
    pull_ids = F.array_compact(F.array(*pull_id_exprs))
    parsed = source.withColumn("start", parse_timestamp(F.col(START)))
    fetched = parsed.withColumn("pull_id", F.explode(pull_ids)).drop("published_at")
    landing = lake.raw.land(fetched, ["pull_id", "start", "record_id"], scanned=True)
    lake.log.save(
        IngestState(len(runs), runs[-1].end_watermark, runs[-1].run_at, landing.rows)
    )
    stage_days(lake.raw, lake.staged, landing.days)
    run = Run(lake, runs[-1].run_at, source)
    run.execute(["load", "transform"])

    daily_mart = lake.mart(DAILY.name)
    metric_columns = ["total_trips", "total_revenue"]
    baseline_columns = ["previous_trips", "previous_revenue"]
    baseline = materialize(
        daily_mart.read()
        .select("trip_date", *metric_columns)
        .toDF("trip_date", *baseline_columns)
    )
    recovered_counts = spark.createDataFrame(
        list(run.repair(runs[0].bound)["recovered"].items()),
        "trip_date date, records_recovered bigint",
    )
    comparison_columns = ["records_recovered", *baseline_columns]
    comparison = (
        daily_mart.read()
        .join(recovered_counts, "trip_date", "left")
        .join(baseline, "trip_date", "left")
    )
    columns = [
        "trip_date",
        *comparison_columns,
        *metric_columns,
        "revenue_per_active_hour",
    ]
    return comparison.fillna(0, comparison_columns).select(*columns)
