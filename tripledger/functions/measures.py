"""Exact sums of monetary amounts and durations, and the KPIs derived from them.

Every report aggregates trips to the four additive `TOTALS` before computing ratios. Doubles are
summed as decimals, so results do not depend on row order and offsetting amounts sum to exactly
zero. Anything beyond the decimal range or scale is tracked as a floating-point residual, so every
finite value is included. Totals are doubles and are rolled up the same way.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tripledger.schemas import OUTLIER_FLAGS
from tripledger.session import cache_per_jvm

# The decimal type for one amount, and a wider type whose sums can hold trillions of maximum values.
DECIMAL_PART = "decimal(23,8)"
DECIMAL_TERM = "decimal(28,8)"
# Values below this limit can be summed as 64-bit integer hundredths, even over four trillion trips.
FAST_SUM_LIMIT = 10_000

AMOUNTS = ("revenue", "tips", "seconds")
TOTALS = ("trips", *AMOUNTS)
EFFICIENCY_KPIS = (
    "total_trips",
    "total_revenue",
    "total_trip_hours",
    "revenue_per_active_hour",
)
ALL_KPIS = (
    "total_trips",
    "total_revenue",
    "total_trip_seconds",
    "total_trip_hours",
    "revenue_per_active_hour",
    "avg_revenue_per_trip",
    "avg_trip_minutes",
    "tips_ratio",
)


def exact_row_sum(*amounts: str | Column) -> Column:
    """Sum double columns within a row, treating null as 0."""
    decimal_sum, residual = _sum_decimal_and_residual(
        [F.coalesce(amount, F.lit(0.0)) for amount in amounts]
    )
    return decimal_sum.cast("double") + residual


def revenue() -> Column:
    """Return trip revenue: fare plus tips. Tolls and extras are excluded as pass-through costs."""
    return exact_row_sum("fare", "tips")


def revenue_excluding(fare_col: str, tips_col: str) -> Column:
    """Subtract one trip's fare and tips from its group's total `revenue`."""
    return exact_row_sum("revenue", -F.col(fare_col), -F.col(tips_col))


@cache_per_jvm
def exact_sum(*names: str) -> Column:
    """Sum the named double columns over a group, treating null as 0."""
    return _exact_sum([F.col(name) for name in names], F.sum)


def _exact_sum(amounts: list[Column], sum_fn: Callable[[Column], Column]) -> Column:
    """Sum exactly, adding small two-decimal values as integers to avoid slow decimal casts."""
    values = [F.coalesce(amount, F.lit(0.0)) for amount in amounts]
    hundredths = reduce(operator.add, (F.rint(value * 100) for value in values))
    use_fast_path = reduce(operator.and_, map(_fits_fast_sum, values))
    fast_sum = sum_fn(F.when(use_fast_path, hundredths.cast("bigint")).otherwise(0))
    decimal_sum, residual = (
        F.coalesce(sum_fn(F.when(~use_fast_path, part)), F.lit(0))
        for part in _sum_decimal_and_residual(values)
    )
    return (fast_sum * F.expr("0.01BD") + decimal_sum.cast("decimal(37,8)")).cast(
        "double"
    ) + residual


def _sum_decimal_and_residual(values: list[Column]) -> tuple[Column, Column]:
    """Return the row-wise sums of the values' decimal parts and floating-point residuals."""
    decimal_parts = [
        F.coalesce(value.try_cast(DECIMAL_PART), F.lit(0)) for value in values
    ]
    residuals = [
        value - part.cast("double") for value, part in zip(values, decimal_parts)
    ]
    return reduce(operator.add, decimal_parts).cast(DECIMAL_TERM), reduce(
        operator.add, residuals
    )


def _fits_fast_sum(value: Column) -> Column:
    return (F.abs(value) < FAST_SUM_LIMIT) & (F.rint(value * 100) / 100 == value)


def trip_totals() -> list[Column]:
    """Return the aggregate expressions that compute `TOTALS` for a group of trips."""
    return [
        F.count("*").alias("trips"),
        exact_sum("fare", "tips").alias("revenue"),
        exact_sum("tips").alias("tips"),
        exact_sum("trip_seconds").alias("seconds"),
    ]


def total(
    name: str, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum a column over a group or window, using exact summation for columns in `AMOUNTS`.

    Rows that do not match `where` count as 0.
    """

    def sum_fn(term: Column) -> Column:
        return F.sum(term) if over is None else F.sum(term).over(over)

    value = F.col(name) if where is None else F.when(where, F.col(name)).otherwise(0)
    return _exact_sum([value], sum_fn) if name in AMOUNTS else sum_fn(value)


@cache_per_jvm
def sum_columns(*names: str) -> tuple[Column, ...]:
    """Return aggregate expressions that roll up the named totals, keeping their column names."""
    return tuple(total(name).alias(name) for name in names)


def sum_if(condition: Column, name: str) -> Column:
    """Sum a column over the rows matching `condition`, returning 0 if none match."""
    return total(name, condition)


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents for ranking, rounding half away from zero."""
    return F.rint(F.round(amount, 2) * 100)


def seconds_to_hours(seconds: Column) -> Column:
    return seconds.cast("double") / 3600


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null on division by zero. Negative denominators are allowed."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rate(numerator: Column, denominator: Column) -> Column:
    """Divide, returning null unless `denominator` is positive: a day of reversals has no rate."""
    return F.when(denominator > 0, safe_divide(numerator, denominator))


def kpi_columns(*names: str) -> list[Column]:
    """Return the named KPI expressions, computed from the `TOTALS` columns."""
    return [_kpi_formulas()[name].alias(name) for name in names]


@cache_per_jvm
def _kpi_formulas() -> dict[str, Column]:
    trips, total_revenue, tips, seconds = map(F.col, TOTALS)
    return {
        "total_trips": trips,
        "total_revenue": total_revenue,
        "total_trip_seconds": seconds,
        "total_trip_hours": seconds_to_hours(seconds),
        "revenue_per_active_hour": rate(total_revenue, seconds_to_hours(seconds)),
        "avg_revenue_per_trip": safe_divide(total_revenue, trips),
        "avg_trip_minutes": safe_divide(seconds.cast("double") / 60, trips),
        "tips_ratio": rate(tips, total_revenue),
    }


def has_outlier_flag() -> Column:
    """Check whether any stored outlier flag is true, treating null as false."""
    return F.coalesce(F.greatest(*OUTLIER_FLAGS), F.lit(False))
