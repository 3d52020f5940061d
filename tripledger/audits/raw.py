"""Audits that profile the raw layer and reconcile its row counts and revenue with the marts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.keys import key_text
from tripledger.functions.measures import (
    exact_sum,
    kpi_columns,
    revenue,
    revenue_excluding,
    sum_if,
    sum_columns,
)
from tripledger.functions.parsing import parse_date, parse_number, parse_timestamp
from tripledger.functions.text import strip
from tripledger.operators.cleaning import (
    filter_valid_date_partitions,
    parse_and_key_trips,
    parse_trips,
)
from tripledger.schemas import (
    CHARGE_FIELDS,
    MEASURE_FIELDS,
    START,
    TEXT_LIMITS,
    TIME_FIELDS,
    TRIP_FIELDS,
)

# 2**16 HyperLogLog registers: at most 64 KB per daily partition, with a standard error of 0.4%.
SKETCH_BITS = 16


def stage_audit(raw_df: DataFrame) -> DataFrame:
    """Count files, rows in, rows out and duplicates per partition; a null `dt` marks the total."""
    by_day = parse_and_key_trips(filter_valid_date_partitions(raw_df)).groupBy("dt")
    input_counts = by_day.agg(
        F.count_distinct("file_no").alias("files"), F.count("*").alias("rows_in")
    )
    output_counts = by_day.agg(
        F.count_distinct(F.unhex("business_key")).alias("rows_out")
    )
    # Emit each day under its own `dt` and under the total. A zero row ensures a total for empty input.
    counts = input_counts.join(output_counts, "dt").withColumn(
        "dt", F.explode(F.array("dt", F.lit(None)))
    )
    zero_counts = raw_df.sparkSession.sql("VALUES (NULL, 0, 0, 0)")
    return (
        counts.union(zero_counts)
        .groupBy("dt")
        .agg(*sum_columns("files", "rows_in", "rows_out"))
        .withColumn("duplicates_removed", F.col("rows_in") - F.col("rows_out"))
    )


def estimate_duplicates(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct trips and the duplicate rate per raw partition without shuffling keys."""
    row_count = F.count("*")
    approx_distinct = F.least(
        F.hll_sketch_estimate(F.hll_sketch_agg("key_text", SKETCH_BITS)), row_count
    )
    keys_df = parse_trips(filter_valid_date_partitions(raw_df)).select(
        "dt", key_text().alias("key_text")
    )
    return keys_df.groupBy("dt").agg(
        row_count.alias("rows_in"),
        approx_distinct.alias("distinct_trips"),
        ((row_count - approx_distinct) / row_count).alias("duplicate_rate"),
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each trip field, counting values nulled by staging or truncated on load."""
    field, text = F.col("field_name"), F.col("text")
    # Each check runs once per distinct value, weighted by that value's frequency.
    value_counts = (
        raw_df.unpivot([], list(TRIP_FIELDS), "field_name", "text")
        .groupBy(field, text)
        .count()
    )
    all_fields = F.explode(F.lit(list(TRIP_FIELDS)))
    zero_counts = raw_df.sparkSession.sql("VALUES (NULL, 0)").select(all_fields, "*")

    is_timestamp = field.isin(*TIME_FIELDS)
    is_numeric = field.isin(*MEASURE_FIELDS, *CHARGE_FIELDS)
    parse_failed = (is_timestamp & parse_timestamp(text).isNull()) | (
        is_numeric & parse_number(text).isNull()
    )
    unparseable_count = sum_if(parse_failed & (strip(text) != ""), "count")
    length_limit = F.coalesce(
        *(F.when(field == name, length) for name, length in TEXT_LIMITS.items())
    )
    truncated_count = sum_if(F.length(strip(text)) > length_limit, "count")
    return (
        value_counts.union(zero_counts)
        .groupBy(field)
        .agg(
            F.sum("count").alias("total_rows"),
            sum_if(text.isNull(), "count").alias("null_rows"),
            sum_if(strip(text) == "", "count").alias("blank_rows"),
            F.when(is_timestamp | is_numeric, unparseable_count).alias(
                "unreadable_rows"
            ),
            F.when(length_limit.isNotNull(), truncated_count).alias("overlong_rows"),
            F.count(text).alias("distinct_values"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def reconcile_with_marts(raw_df: DataFrame) -> DataFrame:
    """Total raw rows and revenue by partition and outcome; only `counted` rows reach the marts."""
    is_valid_partition = parse_date(F.col("dt")).isNotNull()
    key_totals = (
        parse_and_key_trips(raw_df)
        .groupBy("dt", "business_key")
        .agg(
            F.count("*").alias("copies"),
            exact_sum("fare", "tips").alias("revenue"),
            *(
                F.min_by(name, "ingest_seq").alias(name)
                for name in (START, "fare", "tips")
            ),
        )
    )
    # After aggregation, each key has at most one row per `dt` partition.
    latest_dt = F.max(F.when(is_valid_partition, F.col("dt"))).over(
        Window.partitionBy("business_key")
    )
    outcome = (
        F.when(F.col("dt") < latest_dt, "overwritten")
        .when(F.col(START).isNull(), "undated")
        .otherwise("counted")
    )
    first_record = F.struct("fate", F.lit(1).alias("rows"), revenue().alias("revenue"))
    duplicates = F.struct(
        F.lit("duplicate").alias("fate"),
        (F.col("copies") - 1).alias("rows"),
        revenue_excluding("fare", "tips").alias("revenue"),
    )
    return (
        key_totals.withColumn("fate", outcome)
        .select("dt", F.inline(F.array(first_record, duplicates)))
        .filter(F.col("rows") > 0)
        .groupBy(
            "dt",
            F.when(is_valid_partition, F.col("fate"))
            .otherwise("bad_folder")
            .alias("fate"),
        )
        .agg(*sum_columns("rows", "revenue"))
        .select(
            "dt",
            "fate",
            F.col("rows").alias("row_count"),
            *kpi_columns("total_revenue"),
        )
    )


def find_misfiled_rows(raw_df: DataFrame) -> DataFrame:
    """Count raw rows whose partition does not match their start date, grouped by both.

    Staging either applies another day's outlier thresholds to these rows or never reads them.
    """
    return (
        raw_df.groupBy(
            "dt", F.to_date(parse_timestamp(F.col(START))).alias("trip_date")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingest_seq").alias("first_ingest_seq"),
        )
        .filter(F.col("dt") != F.col("trip_date").cast("string"))
        .withColumn("is_staged", parse_date(F.col("dt")).isNotNull())
    )
