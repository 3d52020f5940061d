"""Daily revenue concentration by taxi, area and company."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.analytics.marts import (
    DIMENSIONS,
    FLEET,
    fleet_total,
    rank_top_members,
    aggregate_member_totals,
)
from tripledger.functions.measures import kpi_columns, safe_divide, to_cents
from tripledger.operators.quantiles import with_cumulative_weights
from tripledger.scratch import materialize

PARETO_PERCENT = 80


def daily_revenue_leaders(trips_df: DataFrame) -> DataFrame:
    """Return the executive mart's top taxis and areas, ranked by revenue in cents, then name."""
    order_by = [to_cents(F.col("revenue")).desc(), F.col("member")]
    daily_revenue = fleet_total("revenue").over(Window.partitionBy("trip_date"))
    return (
        rank_top_members(aggregate_member_totals(trips_df), ["trip_date"], order_by)
        .select(
            "trip_date",
            "dimension",
            F.col("place").alias("revenue_rank"),
            "member",
            *kpi_columns("total_revenue"),
            safe_divide(F.col("revenue"), daily_revenue).alias("revenue_share"),
        )
        .filter(F.col("dimension") != FLEET)
    )


def revenue_concentration(trips_df: DataFrame) -> DataFrame:
    """Compute the top share, Herfindahl index and member count needed for 80% of revenue.

    Only members with positive revenue are included.
    """
    keys = ["trip_date", "dimension"]
    cents = F.col("cents")
    members = F.col("members")
    amount = F.col("amount")
    histogram_df = materialize(
        aggregate_member_totals(trips_df, list(DIMENSIONS))
        .withColumn("cents", to_cents(F.col("revenue")))
        .filter(cents > 0)
        .groupBy(*keys, "cents")
        .agg(F.count("*").alias("members"), F.sum(cents).alias("amount"))
    )
    total_cents = F.sum(amount)
    concentration_df = histogram_df.groupBy(*keys).agg(
        F.sum(members).alias("members"),
        (F.max(cents) / total_cents).alias("top_share"),
        (F.sum(amount * cents) / total_cents / total_cents).alias("hhi"),
    )

    # Accumulate in descending revenue order. Hundredths of a cent keep the shortfall exact.
    shortfall = F.col("amount_total") * PARETO_PERCENT - F.col("amount_below") * 100
    threshold_df = with_cumulative_weights(
        histogram_df.withColumn("value", -cents),
        keys,
        ["members", "amount"],
        (shortfall > 0) & (shortfall <= amount * 100),
    )
    # Members at the threshold have equal revenue, so divide the shortfall by it and round up.
    additional_members = F.ceil(shortfall / (F.col("value") * -100))
    pareto_df = threshold_df.select(
        *keys,
        (F.col("members_below") + additional_members).alias(
            f"members_for_{PARETO_PERCENT}_percent"
        ),
    )
    return concentration_df.join(pareto_df, keys)
