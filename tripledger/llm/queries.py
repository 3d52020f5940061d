"""Queries that apply each corpus operator to a full snapshot table, one result row per input row.

The tables are `documents`, `labels`, `benchmark`, `pages` and `embeddings`.
"""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.decontamination import find_contamination
from tripledger.llm.embedding_dedup import find_near_duplicate_vectors
from tripledger.llm.html_extraction import extract_main_text
from tripledger.llm.jaccard_join import find_jaccard_components
from tripledger.llm.language_id import fit_language_model, with_language
from tripledger.llm.license_scan import scan_licenses
from tripledger.llm.mixing import MixSettings, Source, plan_mix
from tripledger.llm.secret_scan import BASE_RULES, RULES, scan_secrets
from tripledger.llm.sharding import assign_shards, shard_for_key
from tripledger.llm.toxicity import fit_toxicity_model, with_toxicity
from tripledger.llm.training import in_fold
from tripledger.sources.snapshot import read_table

SHARDS = 8

# A token budget of 1.5x the corpus, with at most two epochs per source.
STANDARD_MIX = MixSettings(budget=1.5, max_epochs=2, shards=SHARDS)


def standard_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 3, 1 and 2."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


def page_main_texts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each page's main content as plain text, with its length in code points."""
    pages = extract_main_text(read_table(spark, snapshot, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum coverage."""
    documents = read_table(spark, snapshot, "documents")
    matches = find_contamination(documents, read_table(spark, snapshot, "benchmark"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.array_join(F.sort_array(F.collect_set("item_id")), ",").alias("items"),
        F.max("coverage").alias("coverage"),
    )
    return (
        documents.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("coverage").isNotNull().alias("contaminated"),
            F.zeroifnull("coverage").alias("coverage"),
            F.coalesce("items", F.lit("")).alias("items"),
        )
    )


def document_languages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    documents = read_table(spark, snapshot, "documents")
    held_out = in_fold(5, 0)
    predictions = with_language(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def document_toxicity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of three folds from training.

    `predicted` uses the default threshold; `rejected` uses the per-language threshold.
    """
    documents = read_table(spark, snapshot, "documents")
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(
        documents, read_table(spark, snapshot, "labels").filter(~held_out)
    )
    return with_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= model.default_threshold).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def document_shards(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build an eight-shard manifest, including each document's shard after resharding to nine.

    `size` is the text's length in bytes plus one separator byte. Null text is treated as empty.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_table(spark, snapshot, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = shard_for_key(F.col("doc_id"), SHARDS + 1)
    return assign_shards(manifest, SHARDS).withColumn("grown_shard", new_shard)


def source_mix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's sampled word count and its source's target in the standard mix."""
    mix = plan_mix(
        read_table(spark, snapshot, "documents"), standard_weights, STANDARD_MIX
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_licenses(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's best-matching license, its Dice coefficient and all licenses found.

    `license` and `dice` are null when nothing matches.
    """
    documents = read_table(spark, snapshot, "documents")
    licenses_by_doc = (
        scan_licenses(documents)
        .groupBy("doc_id")
        .agg(
            F.min_by("license", F.struct(-F.col("dice"), "license")).alias("license"),
            F.max("dice").alias("dice"),
            F.array_join(F.sort_array(F.collect_set("license")), ",").alias("licenses"),
        )
    )
    return (
        documents.select("doc_id")
        .join(licenses_by_doc, "doc_id", "left")
        .fillna({"licenses": ""})
    )


def document_secrets(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus base-rule counts and a digest."""
    documents = read_table(spark, snapshot, "documents")
    rule_rank = F.array_position(
        F.lit([rule.kind for rule in RULES]), F.col("kind")
    ).alias("rank")
    secrets_by_doc = (
        scan_secrets(documents)
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", rule_rank, "kind", "end"))
            ).alias("found")
        )
    )

    def format_spans(kinds: list[str]) -> Column:
        spans = F.filter("found", lambda span: span["kind"].isin(kinds))
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.coalesce(formatted, F.array())

    base_kinds = [rule.kind for rule in BASE_RULES]
    return (
        documents.select("doc_id")
        .join(secrets_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *(
                F.size(format_spans([kind])).cast("long").alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(F.array_join(format_spans(base_kinds), ","), 256).alias(
                "base_sha256"
            ),
            F.array_join(format_spans([rule.kind for rule in RULES]), ",").alias(
                "spans"
            ),
        )
    )


def near_duplicate_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return find_jaccard_components(read_table(spark, snapshot, "documents"))


def near_duplicate_embeddings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    return find_near_duplicate_vectors(read_table(spark, snapshot, "embeddings"))
