"""Transform raw text into staged trips: parse, add keys, deduplicate, enrich and flag outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import calendar_columns
from tripledger.functions.keys import business_key, compact_key_hash
from tripledger.functions.parsing import parse_date, parse_number, parse_timestamp
from tripledger.functions.text import normalize_area_code, snake_case_header
from tripledger.operators.groups import keep_first, keep_last
from tripledger.operators.outliers import with_outlier_flags
from tripledger.operators.places import PLACE, semi_join_by_location, with_row_location
from tripledger.schemas import AREA_FIELDS, MEASURE_FIELDS, START, TIME_FIELDS
from tripledger.scratch import Store
from tripledger.session import cache_per_jvm

DEDUP_STRATEGIES = {"first": keep_first, "last": keep_last}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to snake case. If names collide, keep the first column and drop the rest."""
    first_index: dict[str, int] = {}
    for index, name in enumerate(df.columns):
        first_index.setdefault(snake_case_header(name), index)
    numbered = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    return numbered.select(
        *(F.col(f"column_{index}").alias(name) for name, index in first_index.items())
    )


def filter_valid_date_partitions(raw: DataFrame) -> DataFrame:
    """Keep rows whose `dt` partition value is a valid date, and cast `dt` to a date."""
    return raw.filter(parse_date(F.col("dt")).isNotNull()).withColumn(
        "dt", F.col("dt").try_cast("date")
    )


def parse_trips(raw: DataFrame) -> DataFrame:
    """Parse timestamps and measures and normalize area codes. Other columns are unchanged."""
    return raw.withColumns(_build_parse_expressions())


@cache_per_jvm
def _build_parse_expressions() -> dict[str, Column]:
    parsers = {
        TIME_FIELDS: parse_timestamp,
        MEASURE_FIELDS: parse_number,
        AREA_FIELDS: normalize_area_code,
    }
    return {
        name: parse(F.col(name)) for names, parse in parsers.items() for name in names
    }


def parse_and_key_trips(raw: DataFrame) -> DataFrame:
    """Apply `parse_trips` and add the `business_key` column."""
    return parse_trips(raw).withColumn("business_key", business_key())


def deduplicate_trips(
    raw: DataFrame,
    arrival: Column,
    keep: str = "first",
    extra_keys: Sequence[str] = (),
    store: Store | None = None,
) -> DataFrame:
    """Parse trips and deduplicate by `dt`, business key and `extra_keys`, adding a `copies` count.

    The earliest arrival is kept by default, so re-ingesting a trip never changes it. Use
    `keep="last"` to pick up corrections to tips and payment types instead.

    If `store` is given, the parsed rows are materialized and only their keys are shuffled, so the
    result preserves the layout of `raw`. In that case, null arrivals sort first.
    """
    trips = parse_and_key_trips(raw)
    keys = ["dt", "business_key", *extra_keys]
    if store is None:
        return DEDUP_STRATEGIES[keep](trips, keys, arrival)
    located = with_row_location(store(trips))
    key_rows = located.select(
        compact_key_hash().alias("tag"),
        "dt",
        *extra_keys,
        *PLACE,
        arrival.alias("arrival"),
    )
    retained = DEDUP_STRATEGIES[keep](
        key_rows, ["tag", "dt", *extra_keys], F.struct("arrival")
    )
    retained = store(retained.select(*PLACE, "copies"))
    # Grouping tells Spark that row locations are unique, so it prunes the join if `copies` is unused.
    dup_counts = (
        retained.filter("copies > 1")
        .groupBy(*PLACE)
        .agg(F.max("copies").alias("copies"))
    )
    deduped = semi_join_by_location(located, retained, store).join(
        dup_counts, list(PLACE), "left"
    )
    copies = F.coalesce("copies", F.lit(1)).alias("copies")
    return deduped.select(*keys, *trips.drop(*keys).columns, copies)


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Add calendar columns, and outlier flags computed within each `dt` partition."""
    return with_outlier_flags(trips.withColumns(calendar_columns(F.col(START))), "dt")
