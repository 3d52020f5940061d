"""The trips table as a star schema: one fact table and five dimensions.

Each dimension member's surrogate key is a hash of its string value, so building the fact table
needs no join or shuffle, and keys are stable across builds.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import SATURDAY
from tripledger.functions.measures import revenue
from tripledger.functions.text import fill_unknown
from tripledger.operators.groups import GroupTable
from tripledger.schemas import (
    CHARGE_FIELDS,
    DROPOFF,
    MEASURE_FIELDS,
    OUTLIER_FLAGS,
    PICKUP,
    TIME_FIELDS,
)
from tripledger.scratch import materialize_temporarily
from tripledger.session import run_concurrently
from tripledger.sources.tables import Table, Warehouse

FACT = "fact_trips"
DATE_DIMENSION = "dim_date"
UNDATED_KEY = 0

# Dimension name -> (surrogate key column, natural key column).
TEXT_DIMENSIONS = {
    "dim_taxi": ("taxi_key", "taxi_id"),
    "dim_company": ("company_key", "company"),
    "dim_payment": ("payment_key", "payment_type"),
    "dim_area": ("area_key", "community_area"),
}
# Trip string column -> (foreign key in the fact table, dimension name).
FACT_KEYS = {
    "taxi_id": ("taxi_key", "dim_taxi"),
    "company": ("company_key", "dim_company"),
    "payment_type": ("payment_key", "dim_payment"),
    PICKUP: ("pickup_area_key", "dim_area"),
    DROPOFF: ("dropoff_area_key", "dim_area"),
}


def build_star_schema(trips: DataFrame, warehouse: Warehouse) -> dict[str, Table]:
    """Write the fact and dimension tables, overwriting any existing versions."""
    member_structs = [
        F.struct(
            F.lit(dimension).alias("dimension"), fill_unknown(column).alias("member")
        )
        for column, (_, dimension) in FACT_KEYS.items()
    ]
    with materialize_temporarily(
        trips.select(F.inline(F.array(*member_structs))).distinct()
    ) as members:
        seed = next(seed for seed in count() if not _has_key_collision(members, seed))
        table_dfs = {
            FACT: _build_fact_table(trips, seed),
            DATE_DIMENSION: _build_date_dimension(trips),
        }
        for name, columns in TEXT_DIMENSIONS.items():
            dim_members = members.filter(F.col("dimension") == name)
            table_dfs[name] = dim_members.select(
                member_key(F.col("member"), seed), "member"
            ).toDF(*columns)
        tables = {
            name: Table(warehouse, name, dict(df.dtypes))
            for name, df in table_dfs.items()
        }
        run_concurrently(
            trips.sparkSession,
            lambda name: tables[name].overwrite(table_dfs[name]),
            tables,
        )
    return tables


def denormalize_star_schema(tables: dict[str, Table]) -> DataFrame:
    """Join the fact table to all of its dimensions.

    Only the taxi dimension grows with the fact table. A shared taxi ID is a hot key, so it is
    looked up without a shuffle.
    """
    facts = tables[FACT].read()
    dimensions = {
        key: tables[name].read().toDF(key, column)
        for column, (key, name) in FACT_KEYS.items()
    }
    taxis = dimensions.pop("taxi_key").join(
        facts.groupBy("taxi_key").count(), "taxi_key"
    )
    denormalized = GroupTable(taxis, "taxi_key", "count").attach_to(facts).drop("count")
    for key, dimension in {
        "date_key": tables[DATE_DIMENSION].read(),
        **dimensions,
    }.items():
        denormalized = denormalized.join(dimension, key)
    return denormalized


def member_key(member: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), member)


def _has_key_collision(members: DataFrame, seed: int) -> bool:
    """Return whether two members of a dimension hash to the same key, requiring another seed."""
    key_counts = members.groupBy("dimension", member_key(F.col("member"), seed)).count()
    return not key_counts.filter(F.col("count") > 1).isEmpty()


def _date_key() -> Column:
    trip_date = F.col("trip_date")
    return F.coalesce(
        F.year(trip_date) * 10_000 + F.month(trip_date) * 100 + F.day(trip_date),
        F.lit(UNDATED_KEY),
    ).alias("date_key")


def _build_date_dimension(trips: DataFrame) -> DataFrame:
    trip_date = F.col("trip_date")
    return (
        trips.select(trip_date)
        .distinct()
        .select(
            _date_key(),
            trip_date,
            F.trunc(trip_date, "week").alias("week_start"),
            F.trunc(trip_date, "month").alias("month_start"),
            F.weekday(trip_date).alias("weekday"),
            (F.weekday(trip_date) >= SATURDAY).alias("is_weekend"),
        )
    )


def _build_fact_table(trips: DataFrame, seed: int) -> DataFrame:
    return trips.select(
        "business_key",
        _date_key(),
        *(
            member_key(fill_unknown(column), seed).alias(key)
            for column, (key, _) in FACT_KEYS.items()
        ),
        "trip_id",
        *TIME_FIELDS,
        "trip_hour",
        *MEASURE_FIELDS,
        *CHARGE_FIELDS,
        *OUTLIER_FLAGS,
        revenue().alias("revenue"),
    )
