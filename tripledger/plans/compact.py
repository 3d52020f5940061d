"""Compaction: copy the raw layer into fewer files, removing exact duplicates."""

from pyspark.sql import functions as F

from tripledger.functions.parsing import parse_json_object
from tripledger.operators.groups import keep_first
from tripledger.plans.stage import set_aside_broken
from tripledger.schemas import RAW_TRIP, Columns
from tripledger.scratch import materialize_temporarily
from tripledger.sources.files import Folder, observe_metrics
from tripledger.sources.raw import RawLayer

COMPACTED_TRIP: Columns = {"copies": "bigint", **RAW_TRIP}


def compact_raw(
    raw: RawLayer, target: Folder, quarantine: Folder | None = None
) -> RawLayer:
    """Write the first occurrence of each distinct line to a new folder, with its count in `copies`.

    Lines are compared and copied verbatim, preserving corrections, alternate spellings, explicit
    nulls and unknown fields. Each records its arrival order, so staging the copy yields the same
    trips. Malformed lines are written to `quarantine`, or fail the job if it is not provided.
    """
    if target.count("*"):
        raise FileExistsError(f"{target.path} is not empty")
    is_malformed = parse_json_object(F.col("json_text")).isNull()
    # Give each malformed line a unique deduplication key so that it keeps its file name.
    lines = raw.read_lines().withColumn(
        "broken_id", F.when(is_malformed, F.col("line_id"))
    )
    deduplicated_df = keep_first(
        lines, ["dt", "json_text", "broken_id"], F.col("line_id")
    )
    deduplicated_df, metrics = observe_metrics(
        deduplicated_df, broken=F.count("broken_id")
    )
    with materialize_temporarily(deduplicated_df) as deduplicated_df:
        if metrics.get["broken"]:
            set_aside_broken(deduplicated_df.dropna(subset="broken_id"), quarantine)
        compacted = RawLayer(target.create(), COMPACTED_TRIP, raw.lines_per_file)
        compacted.append(
            deduplicated_df.filter(F.col("broken_id").isNull()).select(
                "dt",
                "json_text",
                "copies",
                F.col("line_id").alias("ingest_seq"),
                F.zeroifnull("stamps.ingest_batch").alias("ingest_batch"),
                "stamps.record_id",
            )
        )
    return compacted
