"""Origin-destination analytics: route KPIs, passenger flows and shortest paths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.analytics.marts import filter_dated_trips
from tripledger.functions.measures import (
    EFFICIENCY_KPIS,
    kpi_columns,
    sum_columns,
    trip_totals,
)
from tripledger.functions.text import is_known, fill_unknown
from tripledger.operators.networks import EDGE, shortest_paths, compute_pagerank
from tripledger.operators.quantiles import exact_median
from tripledger.schemas import AREA_FIELDS, DROPOFF, END, PICKUP, START
from tripledger.scratch import materialize

ROUTE_KEY = list(AREA_FIELDS)


def filter_known_routes(trips: DataFrame) -> DataFrame:
    return trips.filter(is_known(PICKUP) & is_known(DROPOFF))


def route_kpis(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue, median fare and return trips per origin-destination pair."""
    dated_trips = filter_dated_trips(trips).withColumns(
        {name: fill_unknown(name) for name in ROUTE_KEY}
    )
    two_way_count = F.sum("trips").over(
        Window.partitionBy(F.least(*ROUTE_KEY), F.greatest(*ROUTE_KEY))
    )
    outbound_count = F.col("trips")
    return_count = F.when(F.col(PICKUP) == F.col(DROPOFF), outbound_count).otherwise(
        two_way_count - outbound_count
    )
    routes = (
        dated_trips.groupBy(*ROUTE_KEY)
        .agg(*trip_totals())
        .withColumn(
            "pickup_trip_share",
            F.col("trips") / F.sum("trips").over(Window.partitionBy(PICKUP)),
        )
        .withColumn("return_trips", return_count)
    )
    medians = exact_median(dated_trips, ROUTE_KEY, F.col("fare"), "median_fare")
    return routes.join(medians, ROUTE_KEY, "left").select(
        *ROUTE_KEY,
        *kpi_columns(*EFFICIENCY_KPIS),
        "median_fare",
        "pickup_trip_share",
        "return_trips"
    )


def zone_hourly_balance(trips: DataFrame) -> DataFrame:
    """Count pickups and dropoffs by area and hour of day; negative `net_arrivals` is an outflow."""
    pickup_flag = F.lit(True)
    dropoff_flag = F.lit(False)
    endpoints = F.stack(
        F.lit(2), PICKUP, F.hour(START), pickup_flag, DROPOFF, F.hour(END), dropoff_flag
    )
    return (
        trips.select(endpoints.alias("community_area", "hour_of_day", "leaving"))
        .filter(is_known("community_area") & F.col("hour_of_day").isNotNull())
        .groupBy("community_area", "hour_of_day")
        .agg(
            F.count_if("leaving").alias("pickups"),
            F.count_if(~F.col("leaving")).alias("dropoffs"),
        )
        .withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))
    )


def zone_flow_rank(trips: DataFrame) -> DataFrame:
    """Compute each area's PageRank in the passenger flow graph, weighted by trip count."""
    edges = materialize(
        filter_known_routes(trips).groupBy(*ROUTE_KEY).count().toDF(*EDGE)
    )
    outflows = edges.select("source", "weight", F.lit(0))
    inflows = edges.select("target", F.lit(0), "weight")
    endpoints = outflows.union(inflows).toDF("community_area", "pickups", "dropoffs")
    area_totals = endpoints.groupBy("community_area").agg(
        *sum_columns("pickups", "dropoffs")
    )
    ranks = compute_pagerank(edges).toDF("community_area", "flow_rank")
    return area_totals.join(ranks, "community_area")


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """Compute shortest-path and direct times between areas, using median durations as weights."""
    seconds = F.col("trip_seconds")
    inter_area_trips = filter_known_routes(trips).filter(
        (seconds > 0) & (F.col(PICKUP) != F.col(DROPOFF))
    )
    edges = materialize(
        exact_median(inter_area_trips, ROUTE_KEY, seconds, "median").toDF(*EDGE)
    )
    travel_times = shortest_paths(edges).join(edges, ["source", "target"], "left")
    return travel_times.toDF("from_area", "to_area", "best_seconds", "direct_seconds")
