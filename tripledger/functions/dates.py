"""Calendar columns, date filters, and timestamp conversion between Spark and Python."""

from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SATURDAY = 5
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def calendar_columns(start_ts: Column) -> dict[str, Column]:
    """Derive the date, hour, weekday (Monday is 0) and weekend flag (false for a null start)."""
    return {
        "trip_date": F.to_date(start_ts),
        "trip_hour": F.hour(start_ts),
        "weekday": F.weekday(start_ts),
        "is_weekend": F.coalesce(F.weekday(start_ts) >= SATURDAY, F.lit(False)),
    }


def explode_periods(day: Column, *grains: str) -> Column:
    """Explode into one (`grain`, `period_start`) row per grain: `day`, `week`, `month` or `all`."""
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), period_starts[grain].alias("period_start")
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def is_in_dates(name: str, dates: Collection[date | None]) -> Column:
    """Check whether column `name` is in `dates`, where None matches null. Never returns null."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, dates)))
    in_list = F.col(name).isNotNull() & F.expr(
        f"`{name}` IN ({literals})" if literals else "false"
    )
    return in_list | F.col(name).isNull() if None in dates else in_list


def null_if_after(timestamp: Column, cutoff: datetime | None) -> Column:
    """Replace timestamps later than `cutoff` with null. No-op if `cutoff` is None."""
    return timestamp if cutoff is None else F.when(timestamp <= cutoff, timestamp)


def seconds_between(start_ts: Column, end_ts: Column) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (F.unix_micros(end_ts) - F.unix_micros(start_ts)) / MICROS_PER_SECOND


def from_micros(micros: int | None) -> datetime | None:
    """Convert collected `unix_micros` to a UTC datetime; collecting a timestamp loses its zone."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def truncate_to_utc_second(timestamp: datetime) -> datetime:
    """Convert to UTC and truncate to whole seconds. Naive datetimes are treated as UTC."""
    tz_aware = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    return EPOCH + timedelta(seconds=(tz_aware - EPOCH) // timedelta(seconds=1))
