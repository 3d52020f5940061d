"""Mart and analytics queries over a snapshot's `stg_trips` table."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.analytics import (
    concentration,
    estimates,
    fleet,
    marts,
    payments,
    routes,
    shifts,
    trends,
)
from tripledger.sources.snapshot import read_trips


def daily_kpis(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily trips, revenue, hours and efficiency (primary KPI: revenue per active hour)."""
    return marts.DAILY.from_trips(read_trips(spark, snapshot))


def hourly_kpis(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the daily measures at hourly grain, attributing each trip to its start hour."""
    return marts.HOURLY.from_trips(read_trips(spark, snapshot))


def taxi_daily_kpis(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return trip count, revenue and efficiency per taxi and day."""
    return marts.TAXI_DAILY.from_trips(read_trips(spark, snapshot))


def zone_daily_kpis(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return trip count, revenue and efficiency per pickup area and day."""
    return marts.ZONE_DAILY.from_trips(read_trips(spark, snapshot))


def payment_mix_daily(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return trip count and revenue per payment type and day."""
    return marts.PAYMENT_MIX.from_trips(read_trips(spark, snapshot))


def executive_kpis(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily revenue, efficiency and revenue shares of the top 10 taxis and top 3 areas."""
    return marts.executive_kpis(read_trips(spark, snapshot))


def payment_mix_share(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each payment type's share of daily trips and revenue."""
    return payments.payment_mix_share(read_trips(spark, snapshot))


def payment_mix_folded(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the payment mix ignoring case and accents, as many database collations do."""
    return payments.payment_mix_folded(read_trips(spark, snapshot))


def daily_revenue_leaders(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top 10 taxis and top 3 pickup areas used in the daily executive revenue shares."""
    return concentration.daily_revenue_leaders(read_trips(spark, snapshot))


def revenue_concentration(spark: SparkSession, snapshot: str) -> DataFrame:
    """Measure daily revenue concentration across taxis, areas and companies."""
    return concentration.revenue_concentration(read_trips(spark, snapshot))


def performance_trend(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return rolling 7-day, week-on-week and month-to-date metrics for every calendar day."""
    return trends.performance_trend(read_trips(spark, snapshot))


def period_kpis(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return weekly, monthly and overall executive KPIs, which are not additive across days."""
    return trends.period_kpis(read_trips(spark, snapshot))


def weekday_hour_efficiency(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return revenue per active hour by weekday and hour, with its range across dates."""
    return trends.weekday_hour_efficiency(read_trips(spark, snapshot))


def outlier_impact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Measure how flagged outliers, which the marts include, affect daily KPIs."""
    return trends.outlier_impact(read_trips(spark, snapshot))


def kpi_cube(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cube the core measures over the dashboard dimensions; a null dimension means all values."""
    return trends.kpi_cube(read_trips(spark, snapshot))


def fleet_scorecard(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank taxis by revenue, with efficiency and consistency metrics."""
    return fleet.fleet_scorecard(read_trips(spark, snapshot))


def taxi_company_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each taxi's company history as SCD Type 2 validity periods."""
    return fleet.taxi_company_history(read_trips(spark, snapshot))


def taxi_shifts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Sessionize each taxi's trips into shifts, splitting on gaps longer than four hours."""
    return shifts.taxi_shifts(read_trips(spark, snapshot))


def idle_time_by_zone(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the idle time between a taxi's consecutive trips, by dropoff area."""
    return shifts.idle_time_by_zone(read_trips(spark, snapshot))


def occupied_hours(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return occupied time, prorated revenue and peak concurrent trips per clock hour."""
    return shifts.occupied_hours(read_trips(spark, snapshot))


def route_kpis(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return trip count, revenue, efficiency and reverse-direction trips per route."""
    return routes.route_kpis(read_trips(spark, snapshot))


def zone_flow_rank(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each area's PageRank in the passenger flow graph."""
    return routes.zone_flow_rank(read_trips(spark, snapshot))


def zone_travel_times(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return shortest-path travel times between areas, based on median trip durations."""
    return routes.zone_travel_times(read_trips(spark, snapshot))


def approx_route_durations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return approximate duration percentiles per route and start hour, robust to outliers."""
    return estimates.route_durations(read_trips(spark, snapshot))


def zone_hourly_balance(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return net taxi arrivals by area and hour of day, for fleet repositioning."""
    return routes.zone_hourly_balance(read_trips(spark, snapshot))
