"""Streaming updates to marts and real-time metrics.

Each batch produces the full value of every affected aggregate, from streaming state or a
`ProcessedKeyStore`. Tables are updated with these values rather than increments, so replaying a
batch after a restart does not double-count.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.analytics.marts import (
    HOURLY,
    compute_executive_measures,
    aggregate_member_totals,
)
from tripledger.analytics.shifts import (
    SHIFT_GAP_SECONDS,
    merge_blocks_into_shifts,
    aggregate_work_blocks,
)
from tripledger.functions.keys import canonical_text
from tripledger.functions.measures import exact_sum, kpi_columns
from tripledger.functions.text import fill_unknown
from tripledger.operators.cleaning import parse_and_key_trips
from tripledger.schemas import PICKUP, START, Columns
from tripledger.scratch import Workspace
from tripledger.sources.files import Folder, observe_metrics
from tripledger.sources.tables import DatePartitionedTable
from tripledger.streaming.batches import ProcessedKeyStore, StreamConfig

ZONE_DEMAND_COLUMNS: Columns = {
    "trip_date": "date",
    "hour_start": "timestamp",
    PICKUP: "string",
    "total_trips": "bigint",
    "total_fare": "double",
}
MEMBER_TOTALS_COLUMNS: Columns = {
    "trip_date": "date",
    "dimension": "string",
    "member": "string",
    "revenue": "double",
    "seconds": "double",
}
SHIFT_SPAN_COLUMNS: Columns = {
    "trip_date": "date",
    "taxi_id": "string",
    "shift_start": "timestamp",
    "shift_end": "timestamp",
}
WORK_BLOCK_COLUMNS: Columns = {
    **SHIFT_SPAN_COLUMNS,
    "block": "bigint",
    "trips": "bigint",
    "revenue": "double",
    "seconds": "double",
}
SHIFT_COLUMNS: Columns = {
    **SHIFT_SPAN_COLUMNS,
    "total_trips": "bigint",
    "total_revenue": "double",
}

DateRange = tuple[date, date]


def track_zone_demand(
    raw_rows: DataFrame, demand: DatePartitionedTable, progress: StreamConfig
) -> StreamingQuery:
    """Maintain trip counts and fare totals by hour and pickup area, deduplicated by business key."""
    trips = (
        parse_and_key_trips(raw_rows)
        .filter(F.col(START).isNotNull())
        .select(
            F.unhex("business_key").alias("key"),
            F.date_trunc("hour", START).alias("hour_start"),
            canonical_text(F.col(PICKUP)).alias(PICKUP),
            "fare",
        )
    )
    key_store = ProcessedKeyStore(progress.folder / "trips", "key", dict(trips.dtypes))

    def recompute_demand(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(demand.spark) as workspace:
            _, dates = key_store.admit(batch_df, batch_id, workspace.store)
        demand.replace_dates(
            key_store.read(dates)
            .groupBy(F.col("dt").alias("trip_date"), "hour_start", fill_unknown(PICKUP))
            .agg(
                F.count("*").alias("total_trips"), exact_sum("fare").alias("total_fare")
            )
        )

    return progress.start(
        trips.withColumn("dt", F.to_date("hour_start")), recompute_demand
    )


def track_hourly_kpis(
    trips: DataFrame, hourly: DatePartitionedTable, progress: StreamConfig
) -> StreamingQuery:
    """Maintain the hourly mart. Late trips update their hour regardless of how late they arrive."""
    return progress.start(
        HOURLY.from_trips(trips),
        lambda updates_df, _: hourly.revise(updates_df, ["trip_hour"]),
    )


def track_executive_kpis(
    trips: DataFrame,
    members: DatePartitionedTable,
    executive: DatePartitionedTable,
    progress: StreamConfig,
) -> StreamingQuery:
    """Maintain the executive mart.

    A reversal can demote the top-ranked member in favor of any other, so `members` stores totals
    for all of them (`MEMBER_TOTALS_COLUMNS`), and rankings are recomputed for each affected date.
    """

    def recompute_rankings(updates_df: DataFrame, _: int) -> None:
        dates = members.revise(updates_df, ["dimension", "member"])
        executive.replace_dates(compute_executive_measures(members.read_dates(dates)))

    return progress.start(
        aggregate_member_totals(trips).select(*MEMBER_TOTALS_COLUMNS),
        recompute_rankings,
    )


def track_shifts(
    trips: DataFrame,
    blocks: DatePartitionedTable,
    shifts: DatePartitionedTable,
    progress: StreamConfig,
) -> StreamingQuery:
    """Maintain `shifts` (`SHIFT_COLUMNS`) using the intermediate `blocks` (`WORK_BLOCK_COLUMNS`).

    Shifts within `SHIFT_GAP_SECONDS` of a taxi's new trips are deleted and rebuilt from their
    blocks, so a late trip that bridges two shifts merges them. Only partitions that may contain
    the affected shifts and blocks are read.
    """
    max_gap = timedelta(seconds=SHIFT_GAP_SECONDS)
    shift_start, shift_end, span_start, span_end = map(
        F.col, ("shift_start", "shift_end", "first", "last")
    )
    long_shift_index = _LongShiftIndex(progress.folder / "long_shifts")

    def semi_join_spans(
        df: DataFrame, spans_df: DataFrame, condition: Column
    ) -> DataFrame:
        bounds_df = spans_df.select("taxi_id", shift_start, shift_end).toDF(
            "taxi", "first", "last"
        )
        return df.join(
            bounds_df, (F.col("taxi_id") == F.col("taxi")) & condition, "left_semi"
        )

    def materialize_spans(
        spans_df: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, list[DateRange]]:
        date_ranges_agg = F.collect_set(F.struct("trip_date", F.to_date(shift_end)))
        spans_df, metrics = observe_metrics(spans_df, ranges=date_ranges_agg)
        return workspace.store(spans_df), [
            tuple(date_range) for date_range in metrics.get["ranges"]
        ]

    def rebuild_shifts(updates_df: DataFrame, _: int) -> None:
        if not blocks.revise(updates_df, ["taxi_id", "block"]):
            return
        with Workspace(shifts.spark) as workspace:
            updates_df, date_ranges = materialize_spans(
                updates_df.select(*SHIFT_SPAN_COLUMNS), workspace
            )
            candidates_df = shifts.read_dates(
                long_shift_index.dates_near(shifts.dates(), date_ranges)
            )
            is_within_gap = (shift_end + max_gap >= span_start) & (
                shift_start - max_gap <= span_end
            )
            outgoing_df, outgoing_ranges = materialize_spans(
                semi_join_spans(candidates_df, updates_df, is_within_gap).select(
                    *SHIFT_SPAN_COLUMNS
                ),
                workspace,
            )
            date_ranges += outgoing_ranges

            block_dates = [
                day
                for day in blocks.dates()
                if any(start <= day <= end for start, end in date_ranges)
            ]
            starts_in_span = shift_start.between(span_start, span_end)
            affected_blocks_df = semi_join_spans(
                blocks.read_dates(block_dates),
                outgoing_df.union(updates_df),
                starts_in_span,
            )
            rebuilt_df = merge_blocks_into_shifts(affected_blocks_df)
            rebuilt_df = _with_trip_date(rebuilt_df).select(
                *SHIFT_SPAN_COLUMNS, *kpi_columns("total_trips", "total_revenue")
            )
            incoming_df, incoming_ranges = materialize_spans(rebuilt_df, workspace)
            long_shift_index.note(incoming_ranges)
            dates = {day for day, _ in date_ranges}
            shifts.exchange(dates, ["taxi_id", "shift_start"], outgoing_df, incoming_df)

    return progress.start(_with_trip_date(aggregate_work_blocks(trips)), rebuild_shifts)


class _LongShiftIndex:
    """An index of date ranges for shifts that end more than one calendar day after they start.

    Shifts are partitioned by start date, so the index identifies which earlier partitions to read.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def note(self, date_ranges: Collection[DateRange]) -> None:
        markers = {
            f"{start}_{end}" for start, end in date_ranges if (end - start).days > 1
        }
        for marker in markers.difference(self.folder.names()):
            self.folder.mark(marker)

    def dates_near(
        self, partition_dates: Collection[date], date_ranges: Collection[DateRange]
    ) -> set[date]:
        """Return the partition dates that may contain a shift within a day of any of `date_ranges`."""
        indexed_ranges = (
            map(date.fromisoformat, marker.split("_")) for marker in self.folder.names()
        )
        span_days_by_date = {day: 1 for day in partition_dates} | {
            start: (end - start).days for start, end in indexed_ranges
        }
        return {
            day
            for day, span_days in span_days_by_date.items()
            for start, end in date_ranges
            if (start - day).days <= span_days + 1 and (day - end).days <= 1
        }


def _with_trip_date(spans_df: DataFrame) -> DataFrame:
    return spans_df.withColumn("trip_date", F.to_date("shift_start"))
