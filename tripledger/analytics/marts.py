"""The six KPI marts. All exclude undated trips and include outliers and negative amounts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.measures import (
    ALL_KPIS,
    EFFICIENCY_KPIS,
    seconds_to_hours,
    kpi_columns,
    safe_divide,
    sum_if,
    trip_totals,
)
from tripledger.functions.text import fill_unknown
from tripledger.operators.groups import top_n_per_group
from tripledger.schemas import PICKUP, STORED_TRIP, Columns


@dataclass(frozen=True)
class Mart:
    """A mart with one row per date, or per date and value of `dimension`."""

    name: str
    dimension: str | None
    measures: Sequence[str]

    @property
    def keys(self) -> list[str]:
        return ["trip_date", self.dimension] if self.dimension else ["trip_date"]

    @property
    def columns(self) -> Columns:
        key_schema = {name: STORED_TRIP[name] for name in self.keys}
        return key_schema | {
            name: "bigint" if name == "total_trips" else "double"
            for name in self.measures
        }

    def from_trips(self, trips_df: DataFrame) -> DataFrame:
        return self.from_totals(
            filter_dated_trips(trips_df)
            .groupBy(*map(dimension_member, self.keys))
            .agg(*trip_totals())
        )

    def from_totals(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.select(*self.keys, *kpi_columns(*self.measures))


DAILY = Mart("daily_kpis", None, ALL_KPIS)
HOURLY = Mart("hourly_kpis", "trip_hour", ALL_KPIS)
TAXI_DAILY = Mart("taxi_daily_kpis", "taxi_id", EFFICIENCY_KPIS)
ZONE_DAILY = Mart("zone_daily_kpis", PICKUP, EFFICIENCY_KPIS)
PAYMENT_MIX = Mart(
    "payment_mix_daily", "payment_type", ("total_trips", "total_revenue")
)
GROUPED_MARTS = (DAILY, HOURLY, TAXI_DAILY, ZONE_DAILY, PAYMENT_MIX)

# Source columns and top-N limits by dimension.
DIMENSIONS = {"taxi": "taxi_id", "zone": PICKUP, "company": "company"}
TOP_N_BY_DIMENSION = {"taxi": 10, "zone": 3}
# Grand-total dimension with a single member covering all trips.
FLEET = "fleet"
TOP_N_SHARE_COLUMNS = {
    name: f"revenue_share_top_{top_n}_{name}s"
    for name, top_n in TOP_N_BY_DIMENSION.items()
}

EXECUTIVE = "executive_kpis"
EXECUTIVE_MEASURES = (
    "total_revenue",
    "total_trip_hours",
    "revenue_per_active_hour",
    *TOP_N_SHARE_COLUMNS.values(),
)

MART_COLUMNS: dict[str, Columns] = {
    **{mart.name: mart.columns for mart in GROUPED_MARTS},
    EXECUTIVE: {"trip_date": "date", **dict.fromkeys(EXECUTIVE_MEASURES, "double")},
}


def filter_dated_trips(trips_df: DataFrame) -> DataFrame:
    return trips_df.filter(F.col("trip_date").isNotNull())


def dimension_member(name: str) -> Column:
    """Return a trip column as a grouping key, replacing missing strings with `unknown`."""
    return fill_unknown(name) if STORED_TRIP[name] == "string" else F.col(name)


def aggregate_mart_totals(trips_df: DataFrame) -> DataFrame:
    """Aggregate totals for every mart with a dimension in one scan, labelling rows by `mart`."""
    dimension_marts = [mart for mart in GROUPED_MARTS if mart.dimension]
    filled_df = filter_dated_trips(trips_df).withColumns(
        {mart.dimension: dimension_member(mart.dimension) for mart in dimension_marts}
    )
    grouped = filled_df.groupingSets(
        [mart.keys for mart in dimension_marts],
        "trip_date",
        *(mart.dimension for mart in dimension_marts),
    )
    mart_name = F.coalesce(
        *(
            F.when(F.grouping(mart.dimension) == 0, mart.name)
            for mart in dimension_marts
        )
    )
    return grouped.agg(mart_name.alias("mart"), *trip_totals())


def aggregate_member_totals(
    trips_df: DataFrame, dimensions: Sequence[str] = (FLEET, *TOP_N_BY_DIMENSION)
) -> DataFrame:
    """Aggregate totals by `trip_date`, `dimension` and `member` in one scan."""
    member_cols = [
        (F.lit(FLEET) if name == FLEET else dimension_member(DIMENSIONS[name])).alias(
            name
        )
        for name in dimensions
    ]
    id_cols = ["trip_date", "fare", "tips", "trip_seconds"]
    unpivoted_df = (
        filter_dated_trips(trips_df)
        .select(*id_cols, *member_cols)
        .unpivot(id_cols, list(dimensions), "dimension", "member")
    )
    return unpivoted_df.groupBy("trip_date", "dimension", "member").agg(*trip_totals())


def rank_top_members(
    totals_df: DataFrame, period_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return each period's fleet row and top taxis and zones, with their rank in `place`.

    Expects the output of `aggregate_member_totals`.
    """
    ranked_df = top_n_per_group(
        totals_df,
        [*period_cols, "dimension"],
        order_by,
        max(TOP_N_BY_DIMENSION.values()),
    )
    max_rank = F.coalesce(
        *(
            F.when(F.col("dimension") == name, top_n)
            for name, top_n in TOP_N_BY_DIMENSION.items()
        ),
        F.lit(1),
    )
    return ranked_df.filter(F.col("place") <= max_rank)


def fleet_total(name: str) -> Column:
    """Return an aggregate that selects the fleet row's value from one period's member totals."""
    return F.max(F.when(F.col("dimension") == FLEET, F.col(name)))


def compute_executive_measures(
    totals_df: DataFrame, period_cols: Sequence[str] = ("trip_date",)
) -> DataFrame:
    """Compute revenue, efficiency and top-N shares per period from `aggregate_member_totals`.

    Unlike in the other marts, a ratio is null only if its denominator is zero, so days with
    negative totals from reversals remain visible.
    """
    revenue = fleet_total("revenue")
    active_hours = seconds_to_hours(fleet_total("seconds"))
    return (
        rank_top_members(totals_df, period_cols, [F.desc("revenue")])
        .groupBy(*period_cols)
        .agg(
            revenue.alias("total_revenue"),
            active_hours.alias("total_trip_hours"),
            safe_divide(revenue, active_hours).alias("revenue_per_active_hour"),
            *(
                safe_divide(
                    sum_if(F.col("dimension") == name, "revenue"), revenue
                ).alias(share_col)
                for name, share_col in TOP_N_SHARE_COLUMNS.items()
            ),
        )
    )


def executive_kpis(trips_df: DataFrame) -> DataFrame:
    """Build the executive mart directly from trips with one scan and no joins."""
    return compute_executive_measures(aggregate_member_totals(trips_df))
