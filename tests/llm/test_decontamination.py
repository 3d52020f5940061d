from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tests.support import make_df, collect_sorted
from tripledger.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_contamination,
)

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{a} walks {n} {u} to the market and meets {b} there. If {a} walks another {m} {u} with {b}, "
    "how far beyond the first {n} {u} has {a} walked?"
)
QUESTION = QUESTION_TEMPLATE.format(a="Ann", b="Bob", n=12, m="3.5", u="miles")
PASSAGE = random_text(Random(1), 60)
NUMERIC_TABLE = "12 7 19 4 4 8 30 1 31 6 2 8"
BENCHMARK = [
    (0, QUESTION),
    (1, PASSAGE),
    (2, "why is the sky blue"),
    (3, NUMERIC_TABLE),
    (4, "yes"),
]


def find_matches(spark, texts, benchmark=BENCHMARK, rules=MatchRules()):
    matches_df = find_contamination(
        documents(spark, texts), make_df(spark, ITEM_SCHEMA, benchmark), rules
    )
    return collect_sorted(matches_df, "doc_id", "item_id", "reparameterised")


def embed_in_random_text(text: str) -> str:
    return f"{random_text(Random(2), 30)} {text} {random_text(Random(3), 30)}"


@pytest.mark.parametrize("rules", [MatchRules(), MatchRules(broadcast_tokens=100)])
def test_matching_ignores_case_and_punctuation(spark, rules):
    words = PASSAGE.split()
    texts = [
        QUESTION,
        embed_in_random_text(QUESTION.upper().replace(" ", "!! ")),
        embed_in_random_text(QUESTION.lower().replace(" ", "\n")),
        embed_in_random_text(" ".join(words[20:33])),
        " ".join(words[:9] + ["inserted"] + words[9:18]),
        embed_in_random_text("Why is the sky blue?"),
        embed_in_random_text(NUMERIC_TABLE),
    ]
    expected = [
        (doc_id, item_id, False) for doc_id, item_id in enumerate([0, 0, 0, 1, 1, 2, 3])
    ]
    assert find_matches(spark, texts, rules=rules) == expected


def test_reparameterised_match_requires_consistent_substitutions(spark):
    consistent = QUESTION_TEMPLATE.format(
        a="Mary Lee", b="Émile", n="1,200", m="seven", u="km"
    )
    inconsistent = (
        "Al walks 1 km to the market and meets Bo there. If Cy walks another 2 feet with Di, "
        "how far beyond the first 3 yards has Ed walked?"
    )
    assert find_matches(
        spark, [embed_in_random_text(consistent), embed_in_random_text(inconsistent)]
    ) == [(0, 0, True)]


def test_clean_documents_are_not_flagged(spark):
    texts = [
        embed_in_random_text("yes"),
        embed_in_random_text(" ".join(PASSAGE.split()[20:30])),
        embed_in_random_text("5 5 10 6 1 7 20 2 22 9 9 18"),
        "Ann walks 12 miles to the coast and has a swim.",
        " ".join(reversed(PASSAGE.split())),
    ]
    assert find_matches(spark, texts) == []


def test_edge_case_rows_are_filtered_by_text_regardless_of_id(spark):
    long_text = random_text(Random(4), 150_000)
    clean_rows = [
        (0, None),
        (1, ""),
        (2, "fine"),
        (2, "fine"),
        (None, "fine"),
        (3, long_text),
        (5, "\x01"),
    ]
    contaminated_rows = [
        (2, QUESTION),
        (None, QUESTION),
        (4, f"{long_text} {QUESTION}"),
        (6, PASSAGE),
        (6, PASSAGE),
    ]
    corpus = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    items = [(None, QUESTION), (1, None), (2, ""), (3, PASSAGE), (3, PASSAGE)]
    benchmark = make_df(spark, ITEM_SCHEMA, items)
    result_df = drop_contaminated(corpus, with_conflicting_columns(benchmark))
    assert collect_sorted(result_df) == collect_sorted(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert (
        find_matches(spark, []) == find_matches(spark, [QUESTION], benchmark=[]) == []
    )
    assert find_matches(spark, [], rules=MatchRules(broadcast_tokens=100)) == []


def test_corpus_is_not_rescanned_per_benchmark_chunk(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string", useArrow=False)
    def count_reads(text):
        read_count.add(1)
        return text

    reparameterised = QUESTION_TEMPLATE.format(a="Cy", b="Di", n=5, m=8, u="km")
    rows = [(None, reparameterised), (0, None), (1, embed_in_random_text("yes"))] + [
        (i, NUMERIC_TABLE) for i in range(2, 122)
    ]
    corpus = documents(spark, rows).coalesce(1)
    corpus = corpus.withColumn("text", count_reads.asNondeterministic()("text"))
    # Split the benchmark into three chunks and undersize the filter to force false positives.
    rules = MatchRules(broadcast_tokens=60, filter_cells=2)
    matches_df = find_contamination(
        corpus, make_df(spark, ITEM_SCHEMA, BENCHMARK), rules
    )
    expected = {(None, 0, True)} | {(i, 3, False) for i in range(2, 122)}
    assert (
        set(collect_sorted(matches_df, "doc_id", "item_id", "reparameterised"))
        == expected
    )
    assert read_count.value == 2 * len(rows)
