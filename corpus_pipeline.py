"""Five-stage pipeline that turns a snapshot's raw `documents` into sharded training data.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the snapshot directory. All stages but the last preserve the input columns, including extra ones,
and all return an empty result for empty input. Text is never truncated or modified.
"""

from pyspark.sql import DataFrame, SparkSession

from tripledger.llm.decontamination import drop_contaminated
from tripledger.llm.jaccard_join import drop_near_duplicates
from tripledger.llm.mixing import apply_mix, plan_mix
from tripledger.llm.queries import SHARDS, STANDARD_MIX, standard_weights
from tripledger.llm.sharding import assign_shards
from tripledger.llm.toxicity import drop_toxic, fit_toxicity_model
from tripledger.scratch import Workspace, materialize
from tripledger.session import configure
from tripledger.sources.snapshot import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the snapshot's labelled documents.

    Rows are scored independently. Null and empty texts are kept; rows with a null language use the
    default threshold.
    """
    examples, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity_model(examples, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the one with the lowest ID, even if it is repeated.

    Rows with no words or a null ID are never treated as duplicates and are kept.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains an item from the snapshot's benchmark, regardless of ID.

    Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, returning each zero, one or two times.

    A null source counts as its own source, duplicate rows count as one document, and rows with no
    words are dropped.
    """
    configure(spark)
    return apply_mix(docs, plan_mix(docs, standard_weights, STANDARD_MIX))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row, overwriting any existing columns with those names.

    Rows with the same ID (including null) go to the same shard and get distinct slots.
    """
    configure(spark)
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the snapshot's `documents`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by
    the next stage. It is deleted once the next stage's output has been written.
    """
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        docs = workspace.store(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in middle_stages:
            docs = workspace.replace(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
