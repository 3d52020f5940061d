"""Classify paginated API responses to find the processed pages and each pull's outcome.

A pull reads pages sequentially from 0. A page's first usable attempt determines its outcome, and
the pull stops at the first page with no valid records. Responses are classified before the
shuffle, so only small status rows are shuffled rather than multi-megabyte bodies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.measures import sum_if
from tripledger.functions.parsing import format_utc, is_json, parse_timestamp
from tripledger.operators.drift import other_fields, deduplicate_fields
from tripledger.operators.groups import top_n_per_group, with_group_totals
from tripledger.schemas import START, TRIP_FIELDS
from tripledger.scratch import materialize
from tripledger.sources.api import FIRST_ERROR_STATUS, MAX_ATTEMPTS

LANDED = "landed"
COMPLETE = "complete"
EXHAUSTED = "exhausted"
NOT_A_LIST = "not_a_list"
BAD_START = "bad_start"


def _classify_attempts(responses: DataFrame) -> DataFrame:
    """Return each attempt's `outcome` (null if it needs a retry), record count and latest start."""
    body, start_times = F.col("body"), F.col("starts")
    is_usable = (F.col("http_status") < FIRST_ERROR_STATUS) & is_json(body)
    outcome = (
        F.when(~body.rlike(r"^\s*\["), NOT_A_LIST)
        .when(body.rlike(r"^\s*\[\s*\]"), COMPLETE)
        .when(F.forall(start_times, F.isnotnull), LANDED)
        .otherwise(BAD_START)
    )
    records = F.from_json(body, f"array<struct<{START}:string>>")
    return responses.withColumn(
        "starts", F.transform(records[START], parse_timestamp)
    ).select(
        "pull_id",
        "page_no",
        "response_id",
        F.when(is_usable, outcome).alias("outcome"),
        F.size(start_times).alias("records"),
        F.array_max(start_times).alias("latest_start"),
    )


def _classify_pages(responses: DataFrame) -> DataFrame:
    """Return one row per received or expected page, with its first usable attempt's result."""
    page_keys = ["pull_id", "page_no"]
    attempts = top_n_per_group(
        _classify_attempts(responses), page_keys, [F.col("response_id")], MAX_ATTEMPTS
    )
    attempt_result = F.struct(
        "place", "outcome", "response_id", "records", "latest_start"
    )
    received_pages = attempts.groupBy(*page_keys).agg(
        F.min(F.when(F.col("outcome").isNotNull(), attempt_result)).alias("decision"),
        F.count("*").alias("attempts"),
    )
    # Page 0 and the page after a landed one are expected even if no response was recorded.
    next_page = F.when(F.col("decision.outcome") == LANDED, F.col("page_no") + 1)
    expected_pages = F.array_distinct(
        F.array_compact(F.array("page_no", F.lit(0), next_page))
    )
    is_same_page = F.col("due") == F.col("page_no")
    return (
        received_pages.withColumn("due", F.explode(expected_pages))
        .filter(F.col("due") >= 0)
        .groupBy("pull_id", "due")
        .agg(
            *(
                F.max(F.when(is_same_page, F.col(name))).alias(name)
                for name in ("decision", "attempts")
            )
        )
        .select(
            "pull_id",
            F.col("due").alias("page_no"),
            F.coalesce("decision.outcome", F.lit(EXHAUSTED)).alias("outcome"),
            F.coalesce(F.col("decision.place") - 1, "attempts", F.lit(0)).alias(
                "retries"
            ),
            "decision.response_id",
            "decision.records",
            "decision.latest_start",
        )
    )


def get_processed_pages(responses: DataFrame) -> DataFrame:
    """Return each pull's landed pages and the page at which it stopped."""
    terminal_page = F.when(F.col("outcome") != LANDED, F.col("page_no"))
    pages = materialize(_classify_pages(responses))
    pages = with_group_totals(pages, "pull_id", last_page=F.min(terminal_page))
    return pages.filter(F.col("page_no") <= F.col("last_page")).drop("last_page")


def summarize_pulls(pages: DataFrame) -> DataFrame:
    """Aggregate `get_processed_pages` output into each pull's outcome, totals and end watermark."""
    is_landed = F.col("outcome") == LANDED
    outcome = F.max(F.when(~is_landed, F.col("outcome")))
    latest_start = F.max(F.when(is_landed, F.col("latest_start")))
    return pages.groupBy("pull_id").agg(
        outcome.alias("outcome"),
        F.count_if(is_landed).alias("total_pages"),
        sum_if(is_landed, "records").alias("total_rows"),
        F.sum("retries").alias("retries"),
        F.when(outcome == COMPLETE, format_utc(latest_start)).alias("end_watermark"),
    )


def extract_landed_records(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Explode landed pages into records with their position, trip fields and `other_fields`."""
    landed_response_ids = pages.filter(F.col("outcome") == LANDED).select("response_id")
    elements = F.posexplode_outer(F.from_json("body", "array<map<string,string>>"))
    record = F.col("record")
    return (
        responses.join(landed_response_ids, "response_id", "left_semi")
        .select("pull_id", "page_no", elements.alias("row_no", "record"))
        .withColumn("record", deduplicate_fields(record))
        .withColumns({field: record[field] for field in TRIP_FIELDS})
        .withColumn("other_fields", other_fields(record, F.lit(list(TRIP_FIELDS))))
        .drop("record")
    )
