"""Source audits: pagination order, publication lag and simulated incremental ingest runs."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import from_micros, seconds_between, null_if_after
from tripledger.functions.measures import sum_if
from tripledger.functions.parsing import format_utc, parse_timestamp
from tripledger.operators.ordering import with_row_index
from tripledger.operators.quantiles import histogram_quantiles
from tripledger.schemas import START
from tripledger.scratch import materialize
from tripledger.sources.api import PAGE_SIZE
from tripledger.sources.state import WatermarkPolicy

LOOKBACK_HOURS = (0, 1, 6, 24, 72, 168)


@dataclass(frozen=True)
class ScheduledRun:
    run_at: datetime
    bound: datetime
    end_watermark: datetime

    def takes(self, start_col: str = START) -> Column:
        """Return whether this run fetches a record, given its parsed start time in `start_col`."""
        return (F.col("published_at") <= self.run_at) & (F.col(start_col) >= self.bound)


def ordered_pages(source_df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate rows with a valid start time in a stable order: start time, then record ID."""
    records_df = _parse_valid_starts(source_df).drop("published_at")
    return with_row_index(records_df, [START, "record_id"], "position").select(
        F.call_function("div", "position", F.lit(page_size)).alias("page_no"),
        (F.col("position") % page_size).cast("int").alias("row_no"),
        "record_id",
        "trip_id",
        START,
    )


def source_freshness(
    source_df: DataFrame, policy: WatermarkPolicy = WatermarkPolicy()
) -> DataFrame:
    """Summarize the start-to-publication lag of distinct records by publication date."""
    lag = F.col("value")
    lag_histogram = materialize(
        _parse_valid_starts(source_df)
        .drop("trip_id")
        .distinct()
        .groupBy(
            F.to_date("published_at").alias("published_date"),
            seconds_between(F.col(START), F.col("published_at")).alias("value"),
        )
        .agg(F.count("*").alias("n"), F.max(START).alias(START))
    )
    daily_stats = lag_histogram.groupBy("published_date").agg(
        F.sum("n").alias("records"),
        sum_if(lag < 0, "n").alias("future_dated"),
        sum_if(lag > policy.lookback.total_seconds(), "n").alias("beyond_lookback"),
        F.max(F.when(lag >= 0, F.col(START))).alias("newest_start"),
    )
    probabilities = {
        "median_lag_seconds": 0.5,
        "p95_lag_seconds": 0.95,
        "max_lag_seconds": 1.0,
    }
    quantiles = histogram_quantiles(
        lag_histogram.filter(lag >= 0), ["published_date"], probabilities
    )
    return daily_stats.join(
        quantiles.select("published_date", *probabilities), "published_date", "left"
    )


def simulate_runs(
    source_df: DataFrame,
    run_times: Sequence[datetime],
    policy: WatermarkPolicy = WatermarkPolicy(),
) -> list[ScheduledRun]:
    """Compute lower bounds and watermarks for ingest runs at `run_times`, with no prior state."""
    return _build_schedule(
        _get_latest_starts(_parse_valid_starts(source_df), run_times, policy), policy
    )


def ingest_audit(
    source_df: DataFrame,
    run_times: Sequence[datetime],
    policy: WatermarkPolicy = WatermarkPolicy(),
) -> DataFrame:
    """Report watermarks and row and page counts for runs at `run_times`, with no prior state."""
    records_df = _parse_valid_starts(source_df)
    run_metrics = [
        F.struct(
            F.lit(run.run_at).alias("run_at"),
            format_utc(F.lit(run.bound)).alias("start_watermark"),
            format_utc(F.lit(run.end_watermark)).alias("end_watermark"),
            F.count_if(run.takes()).alias("total_rows"),
        )
        for run in simulate_runs(source_df, run_times, policy)
    ]
    metrics_df = records_df.agg(F.array(*run_metrics).alias("runs")).select(
        F.inline("runs")
    )
    return metrics_df.withColumn("total_pages", F.ceil(F.col("total_rows") / PAGE_SIZE))


def find_missed_records(
    source_df: DataFrame,
    run_times: Sequence[datetime],
    policy: WatermarkPolicy = WatermarkPolicy(),
) -> DataFrame:
    """Find records missed by all runs at `run_times`, and how far each precedes the lower bound."""
    records_df = _parse_valid_starts(source_df)
    runs = simulate_runs(source_df, run_times, policy)
    missed_df = records_df.filter(_is_due(runs) & (_fetch_count(runs) == 0)).distinct()
    lower_bound = _value_at_first_run({run.run_at: run.bound for run in runs})
    return missed_df.withColumns(
        {
            "first_run_at": _first_run_time(run_times),
            "seconds_short": seconds_between(F.col(START), lower_bound),
        }
    )


def lookback_tradeoff(
    source_df: DataFrame,
    run_times: Sequence[datetime],
    lookback_hours: Sequence[int] = LOOKBACK_HOURS,
) -> DataFrame:
    """Count rows fetched and distinct records fetched and missed across runs, per lookback."""
    records_df = _parse_valid_starts(source_df)
    latest_starts = _get_latest_starts(records_df, run_times, WatermarkPolicy())
    lookback_metrics = []
    for hours in lookback_hours:
        runs = _build_schedule(
            latest_starts, WatermarkPolicy(lookback=timedelta(hours=hours))
        )
        fetch_count = _fetch_count(runs)
        is_missed = (fetch_count == 0) & _is_due(runs)
        lookback_metrics.append(
            F.struct(
                F.lit(hours).alias("lookback_hours"),
                _sum_or_zero(fetch_count * F.col("rows")).alias("rows_fetched"),
                _sum_or_zero(F.when(fetch_count > 0, F.col("records"))).alias(
                    "records_fetched"
                ),
                _sum_or_zero(F.when(is_missed, F.col("records"))).alias(
                    "records_missed"
                ),
            )
        )
    # Lower bounds are whole seconds, so records with the same start second and first run are
    # fetched by the same runs and can be pre-aggregated.
    by_run_and_second = records_df.groupBy(
        _first_run_time(run_times).alias("published_at"),
        F.date_trunc("second", START).alias(START),
    )
    counts = by_run_and_second.agg(
        F.count("*").alias("rows"), F.count_distinct("record_id").alias("records")
    )
    return counts.agg(F.array(*lookback_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _parse_valid_starts(source_df: DataFrame) -> DataFrame:
    """Parse the start timestamp and drop rows where it is missing or invalid."""
    parsed_df = source_df.select(
        "record_id",
        "trip_id",
        "published_at",
        parse_timestamp(F.col(START)).alias(START),
    )
    return parsed_df.filter(F.col(START).isNotNull())


def _get_latest_starts(
    records_df: DataFrame, run_times: Sequence[datetime], policy: WatermarkPolicy
) -> dict[datetime, datetime | None]:
    """Return the latest start time published as of each run; watermarks need no other data."""
    run_times = sorted(run_times)
    start_exprs = (
        F.when(
            F.col("published_at") <= run_at,
            null_if_after(F.col(START), policy.horizon(run_at)),
        )
        for run_at in run_times
    )
    max_start_exprs = (F.unix_micros(F.max(start)) for start in start_exprs)
    return dict(
        zip(run_times, map(from_micros, records_df.agg(*max_start_exprs).first()))
    )


def _build_schedule(
    latest_starts: dict[datetime, datetime | None], policy: WatermarkPolicy
) -> list[ScheduledRun]:
    runs, watermark = [], None
    for run_at, latest_start in latest_starts.items():
        lower_bound = policy.bound(watermark, run_at)
        watermark = policy.advance(
            watermark,
            run_at,
            latest_start if latest_start and latest_start >= lower_bound else None,
        )
        runs.append(ScheduledRun(run_at, lower_bound, watermark))
    return runs


def _first_run_time(run_times: Sequence[datetime]) -> Column:
    return _value_at_first_run({run_at: run_at for run_at in run_times})


def _value_at_first_run(values_by_run: Mapping[datetime, datetime]) -> Column:
    """Look up the value for the first run at or after a record's publication, or null if none."""
    return F.coalesce(
        *(
            F.when(F.col("published_at") <= run_at, values_by_run[run_at])
            for run_at in sorted(values_by_run)
        )
    )


def _sum_or_zero(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))


def _fetch_count(runs: Sequence[ScheduledRun]) -> Column:
    return reduce(operator.add, (run.takes().cast("int") for run in runs))


def _is_due(runs: Sequence[ScheduledRun]) -> Column:
    return (F.col("published_at") <= runs[-1].run_at) & (F.col(START) >= runs[0].bound)
