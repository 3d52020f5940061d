"""Detect licences in documents using the Dice coefficient of word bigrams, in pure Spark SQL.

A licence may be a whole file or one sentence of a long text, so the full text and its paragraphs,
lines and sentences are each compared with the templates. The Dice coefficient of two bigram
multisets is twice their overlap divided by their total size. It can reach `t` only if their size
ratio is at most `(2 - t) / t`, so a length filter prunes most templates before counting overlaps.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.corpus import document_key
from tripledger.llm.license_templates import NO_LICENSE, TEMPLATES

PARAGRAPH_BREAK = r"\n[ \t\r]*\n"
SENTENCE_BREAK = r"\n|[.!?] "

# Templates are broadcast, so reject template sets larger than this.
MAX_TEMPLATE_CHARACTERS = 10_000_000


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.75,
) -> DataFrame:
    """Return one row per document and detected licence.

    `templates` maps each licence to its text variants. The output columns are `document`, `doc_id`,
    `license` and `dice`, the highest coefficient of any passage, which is at least `threshold`.
    Each passage counts only toward its best-matching licence, with ties going to the name that
    sorts first. Matching ignores case, punctuation and the "licence"/"license" spelling.

    Text that is null or shorter than two words matches nothing. Text is never truncated, and ids
    may be null. Rows are deduplicated by id and text. Other columns are not read. Empty input
    returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    index = _build_template_index(documents.sparkSession, templates, threshold)
    max_bigrams = index.agg(F.max("longest")).first()[0] or 0

    passages = documents.select(
        document_key(), F.posexplode(_split_passages()).alias("passage", "text")
    )
    bigrams = _explode_bigrams(passages, ["document", "passage"], max_bigrams)
    matches = bigrams.join(F.broadcast(index), "bigram").filter(
        F.col("size").between(F.col("shortest"), F.col("longest"))
    )
    pair_keys = ["document", "passage", "size", "license", "template", "template_size"]
    overlaps = (
        matches.repartition("document")
        .groupBy(*pair_keys, "bigram", "times")
        .agg(F.count_distinct("at").alias("found"))
        .groupBy(*pair_keys)
        .agg(F.sum(F.least("found", "times")).alias("shared"))
    )
    total_size = F.col("size") + F.col("template_size")
    scored = overlaps.withColumn("dice", 2 * F.col("shared") / total_size)
    best_matches = (
        scored.filter(F.col("dice") >= threshold)
        .groupBy("document", "passage")
        .agg(
            F.min_by("license", F.struct(-F.col("dice"), "license")).alias("license"),
            F.max("dice").alias("dice"),
        )
    )
    license_matches = best_matches.filter(F.col("license") != NO_LICENSE)
    detections = license_matches.groupBy("document", "license").agg(
        F.max("dice").alias("dice")
    )
    return detections.select("document", "document.doc_id", "license", "dice")


def _split_passages() -> Column:
    text = F.col("text")
    parts = (
        F.split(text, delimiter)
        for delimiter in (PARAGRAPH_BREAK, "\n", SENTENCE_BREAK)
    )
    return F.array_distinct(F.concat(F.array(text), *parts))


def _explode_bigrams(
    texts: DataFrame, key_cols: list[str], max_bigrams: int | None = None
) -> DataFrame:
    """Return one row per normalised `bigram`, with its position `at` and the text's `size`."""
    normalised = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    words = F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0)
    # Use a generator to tokenize only once; the optimizer would duplicate a plain expression.
    tokenized = texts.select(*key_cols, F.explode(F.array(words)).alias("words"))
    size = F.size("words") - 1
    in_range = size > 0 if max_bigrams is None else size.between(1, max_bigrams)
    positions = tokenized.withColumn(
        "at", F.explode(F.when(in_range, F.sequence(F.lit(1), size)))
    )
    bigram = F.xxhash64(F.col("words")[F.col("at") - 1], F.col("words")[F.col("at")])
    return positions.select(*key_cols, size.alias("size"), "at", bigram.alias("bigram"))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], threshold: float
) -> DataFrame:
    """Build an index of each template's bigram counts (`times`) and the size bounds for a match."""
    templates_json = json.dumps(dict(templates))
    if len(templates_json) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError("too many templates for one scan; scan for them in parts")
    licenses = F.explode(
        F.from_json(F.lit(templates_json), "map<string,array<string>>")
    )
    template_texts = (
        spark.range(0, 1, numPartitions=1)
        .select(licenses.alias("license", "wordings"))
        .select("license", F.posexplode("wordings").alias("template", "text"))
    )
    counts = (
        _explode_bigrams(template_texts, ["license", "template"])
        .groupBy("license", "template", F.col("size").alias("template_size"), "bigram")
        .agg(F.count("*").alias("times"))
    )
    ratio = (2 - threshold) / threshold
    size = F.col("template_size")
    return counts.withColumns(
        {"shortest": F.floor(size / ratio), "longest": F.ceil(size * ratio)}
    )
