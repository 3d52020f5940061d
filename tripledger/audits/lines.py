"""Audits of unparsed raw lines for malformed files and field name drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.measures import sum_if
from tripledger.functions.parsing import parse_date
from tripledger.functions.text import snake_case
from tripledger.operators.drift import (
    decode_lines,
    filter_data_file_lines,
    is_complete_data_file,
)


def file_audit(lines: DataFrame) -> DataFrame:
    """Report whether staging would read, skip or fail on each raw file, and its first bad line."""
    malformed_line_id = F.when(F.col("fields").isNull(), F.col("line_id"))
    is_skipped = parse_date(F.col("dt")).isNull() | ~is_complete_data_file(
        F.col("file_name")
    )
    return (
        decode_lines(lines, verbatim=False)
        .select("dt", "file_name", malformed_line_id.alias("broken"))
        .groupBy("dt", "file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count("broken").alias("broken_lines"),
            F.min("broken").alias("first_broken_line_id"),
        )
        .withColumn(
            "status",
            F.when(is_skipped, "skipped")
            .when(F.col("broken_lines") > 0, "broken")
            .otherwise("ok"),
        )
    )


def field_name_drift(lines: DataFrame) -> DataFrame:
    """Report each raw field name, when it occurred and how many values name collisions dropped.

    When several names in a partition normalize to the same snake_case name, the first is kept.
    """
    decoded = decode_lines(filter_data_file_lines(lines), verbatim=False)
    # A non-outer explode would make Spark parse each line again in a filter for empty maps.
    entries = decoded.select(
        "dt",
        "line_id",
        F.posexplode_outer("fields").alias("place", "field_name", "text"),
    )
    daily_counts = (
        entries.filter(F.col("place").isNotNull())
        .groupBy("dt", "field_name", "place")
        .agg(
            F.count("*").alias("lines"),
            F.count("text").alias("filled"),
            F.min("line_id").alias("line_id"),
        )
    )
    collision_window = Window.partitionBy("dt", "snake_name").orderBy(
        "line_id", "place"
    )
    return (
        daily_counts.withColumn("snake_name", snake_case(F.col("field_name")))
        .withColumn(
            "ignored",
            F.first("field_name").over(collision_window) != F.col("field_name"),
        )
        .groupBy("field_name", "snake_name")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("dt").alias("day_count"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            sum_if(F.col("ignored"), "filled").alias("ignored_values"),
        )
    )
