"""Detect credentials in documents with a trigram inverted index, using only Spark SQL.

Each rule's regex is converted to a Boolean trigram query. The queries are evaluated against each
document's postings, and a rule's regex runs only on documents that satisfy its query. A rule with
no required trigrams runs on every document.
"""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.corpus import document_key
from tripledger.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    extract_trigrams,
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost, non-overlapping Java regex matches.

    A match is dropped unless its capture `group` has at least `min_length` characters. The pattern
    must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |ENCRYPTED )?PRIVATE KEY-----",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{4,128}@"),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret: `document`, `doc_id`, `kind`, `start` and exclusive `end`.

    Offsets are zero-based code point positions covering the full match. Each kind is scanned
    independently, so spans can overlap. `index` is the materialized `build_trigram_index` output
    for the same documents; if omitted, only the postings that the rules need are built.

    Null or empty text has no secrets, and long text is never truncated. Ids may be null. Rows are
    deduplicated on id and text. No other columns are read, and empty input produces no rows.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("there must be rules, each of a kind of its own")
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    texts = documents.select(document_key(), "text")
    if indexed_queries:
        query_trigrams = set().union(*map(extract_trigrams, indexed_queries.values()))
        postings = (
            build_trigram_index(documents, query_trigrams) if index is None else index
        )
        texts = texts.join(
            find_candidates(postings, indexed_queries).hint("shuffle_hash"),
            "document",
            "left",
        )

    match_exprs = [
        (
            F.when(F.array_contains("kinds", rule.kind), _extract_matches(rule))
            if rule.kind in indexed_queries
            else _extract_matches(rule)
        )
        for rule in rules
    ]
    match_array = F.concat(*(F.coalesce(expr, F.array()) for expr in match_exprs))
    matches = texts.select("document", F.inline(match_array)).distinct()
    cumulative_window = Window.partitionBy("document", "kind").orderBy("number")
    spans = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
    )
    start = (F.col("end") - F.col("length")).alias("start")
    return spans.filter("valid").select(
        "document", "document.doc_id", "kind", start, "end"
    )


def build_trigram_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return distinct (`trigram`, `document`) postings for byte trigrams of the lowercased text.

    If `trigrams` is given, only those trigrams are indexed.
    """
    # Use bytes because accessing the nth character of a string requires a linear scan.
    text_bytes = F.explode(F.array(F.lower("text").cast("binary"))).alias("content")
    last_position = F.length("content") - 2
    positions = documents.select(document_key(), text_bytes).withColumn(
        "at", F.explode(F.when(last_position > 0, F.sequence(F.lit(1), last_position)))
    )
    postings = positions.select(
        F.substring("content", F.col("at"), 3).alias("trigram"), "document"
    )
    return (
        postings if trigrams is None else _filter_postings(postings, trigrams)
    ).distinct()


def find_candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return each `document` that satisfies any query, with the matching query names in `kinds`."""
    postings = _filter_postings(
        index, set().union(*map(extract_trigrams, queries.values()))
    )
    doc_trigrams = postings.groupBy("document").agg(
        F.collect_set(F.col("trigram").cast("string")).alias("trigrams")
    )
    matched_kinds = F.array(
        *(F.when(_satisfies_query(query), kind) for kind, query in queries.items())
    )
    return doc_trigrams.select(
        "document", F.array_compact(matched_kinds).alias("kinds")
    ).filter(F.size("kinds") > 0)


def _filter_postings(index: DataFrame, trigrams: Collection[str]) -> DataFrame:
    return index.filter(F.col("trigram").cast("string").isin(sorted(trigrams)))


def _satisfies_query(query: Query) -> Column:
    if isinstance(query, str):
        return F.array_contains("trigrams", query)
    combine = operator.and_ if isinstance(query, AllOf) else operator.or_
    return reduce(combine, map(_satisfies_query, query.parts))


def _extract_matches(rule: SecretRule) -> Column:
    """Return the rule's matches in order, each with its `length` and preceding `gap`; null if none.

    Spark does not expose match offsets, so they are derived from a cumulative sum of these fields.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part, match_index: F.struct(
            F.lit(rule.kind).alias("kind"),
            match_index.alias("number"),
            F.length(part["before"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            (F.length(part["value"]) >= rule.min_length).alias("valid"),
        ),
    )
    return F.when(F.col("text").rlike(rule.pattern), matches)
