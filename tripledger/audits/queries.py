"""Audit queries over the tables of a snapshot."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripledger.audits import lines, loads, monitoring, raw, source, versions
from tripledger.operators.pages import get_processed_pages, summarize_pulls
from tripledger.sources.snapshot import AS_OF, read_table, read_trips
from tripledger.sources.state import WatermarkPolicy

# Two weeks of daily midnight runs, ending one day after the snapshot's as-of time.
DAILY_RUNS = tuple(AS_OF + timedelta(days=offset) for offset in range(-12, 2))


def ingest_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report watermarks, row counts and page counts for two weeks of simulated daily runs."""
    return source.ingest_audit(read_table(spark, snapshot, "source_trips"), DAILY_RUNS)


def missed_late_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find late-arriving records that the daily runs never fetch, so they can be backfilled."""
    return source.find_missed_records(
        read_table(spark, snapshot, "source_trips"), DAILY_RUNS
    )


def lookback_tradeoff(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare lookback windows by rows refetched and records missed."""
    return source.lookback_tradeoff(
        read_table(spark, snapshot, "source_trips"), DAILY_RUNS
    )


def source_freshness(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the lag from trip start to publication and the number of future-dated trips."""
    return source.source_freshness(read_table(spark, snapshot, "source_trips"))


def ordered_pages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Paginate the source deterministically so timestamp ties never skip or repeat rows."""
    return source.ordered_pages(read_table(spark, snapshot, "source_trips"))


def api_pull_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each paginated pull's outcome, ingested volume and the watermark it can commit."""
    return summarize_pulls(
        get_processed_pages(read_table(spark, snapshot, "api_responses"))
    )


def stage_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count files, input rows, output rows and duplicates per raw partition and in total."""
    return raw.stage_audit(read_table(spark, snapshot, "raw_trips"))


def approx_duplicate_rate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cheaply estimate each raw partition's distinct trips and duplicate rate before staging."""
    return raw.estimate_duplicates(read_table(spark, snapshot, "raw_trips"))


def raw_column_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile each raw field, counting values nulled by staging or truncated on load."""
    return raw.profile_columns(read_table(spark, snapshot, "raw_trips"))


def raw_to_mart_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile row counts and revenue between the raw layer and the marts."""
    return raw.reconcile_with_marts(read_table(spark, snapshot, "raw_trips"))


def key_collisions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find trips with different source IDs that deduplication merges."""
    return versions.key_collisions(read_table(spark, snapshot, "raw_trips"))


def lost_corrections(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find corrections to tips, durations and payment types that never reach the warehouse."""
    return versions.lost_corrections(read_table(spark, snapshot, "raw_trips"))


def latest_trip_versions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate trips by source ID instead of business key, keeping the latest version."""
    return versions.latest_trip_versions(read_table(spark, snapshot, "raw_trips"))


def trip_identity_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group raw rows that represent the same trip across changed business keys and reissued IDs."""
    return versions.resolve_trip_identities(read_table(spark, snapshot, "raw_trips"))


def raw_file_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag raw files that staging would skip or fail on, with the first malformed line of each."""
    return lines.file_audit(read_table(spark, snapshot, "raw_lines"))


def field_name_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """List every field name the source has sent and count values lost to name collisions."""
    return lines.field_name_drift(read_table(spark, snapshot, "raw_lines"))


def load_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count rows attempted, dropped, inserted and updated when loading the staged partitions."""
    return loads.load_audit(
        read_table(spark, snapshot, "staged_batch"), read_trips(spark, snapshot)
    )


def load_change_log(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the net change to each business key from loading the staged partitions."""
    return loads.change_log(
        read_table(spark, snapshot, "staged_batch"), read_trips(spark, snapshot)
    )


def ingest_audit_capped(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run `ingest_audit` with a watermark that ignores future-dated start times."""
    source_df = read_table(spark, snapshot, "source_trips")
    return source.ingest_audit(source_df, DAILY_RUNS, WatermarkPolicy(capped=True))


def misfiled_raw_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count raw rows whose partition does not match their start date."""
    return raw.find_misfiled_rows(read_table(spark, snapshot, "raw_trips"))


def daily_volume_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag missing days and days with trip counts far above or below their weekday baseline."""
    return monitoring.volume_alerts(read_trips(spark, snapshot))


def stale_outlier_flags(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find stored outlier flags that change when recomputed from the date's warehouse trips."""
    return monitoring.stale_outlier_flags(read_trips(spark, snapshot))


def receipt_mismatches(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report, per company, how often and by how much trip totals differ from itemized charges."""
    return monitoring.receipt_mismatches(read_trips(spark, snapshot))
