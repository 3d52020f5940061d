from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import collect_sorted
from tripledger.llm.mixing import (
    MixSettings,
    allocate_capped_targets,
    apply_mix,
    plan_mix,
    apportion_sainte_lague,
)

WEIGHTS = {"web": 1, "books": 3, None: 1}
RULES = MixSettings(budget=1, shards=4, block_tokens=16, min_blocks=20)


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 30)), max_size=6),
    st.integers(0, 90),
)
def test_sainte_lague_assigns_seats_to_highest_quotients(parties, total_seats):
    quotients = sorted(
        (-Fraction(votes, 2 * seat + 1), party)
        for party, (votes, cap) in enumerate(parties)
        for seat in range(cap if votes else 0)
    )
    expected_seats = Counter(party for _, party in quotients[:total_seats])
    actual = apportion_sainte_lague(
        [votes for votes, _ in parties], total_seats, [cap for _, cap in parties]
    )
    assert actual == [expected_seats[party] for party in range(len(parties))]


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    assert allocate_capped_targets(Fraction(120), [3, 1, 2, 0], [30, 500, 50, 9]) == [
        30,
        40,
        50,
        0,
    ]
    assert allocate_capped_targets(Fraction(120), [1, 1], [10, 20]) == [10, 20]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(5)
    sources = rng.choices(
        ["web", "books", None, "spam"], weights=[70, 10, 15, 5], k=400
    )
    rows = [
        (i, "w\t " * rng.randint(1, 60), None, source)
        for i, source in enumerate(sources)
    ]
    rows += [
        (400, None, None, "web"),
        (401, " \n", None, "empty"),
        (None, "a b", None, "books"),
    ]
    rows += [(402, "w " * 3000, None, "web"), rows[0]]
    return with_conflicting_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_mix(corpus, WEIGHTS, RULES)


def test_source_token_counts_are_close_to_targets(mix):
    totals_df = mix.documents.groupBy("source", "source_size", "target").agg(
        F.sum("taken")
    )
    sizes, targets, sampled_tokens = (
        {row[0]: row[i] for row in collect_sorted(totals_df)} for i in (1, 2, 3)
    )
    assert (
        targets["books"] == 2 * sizes["books"]
        and sampled_tokens["spam"] == sampled_tokens["empty"] == 0
    )
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert sampled_tokens == pytest.approx(targets, abs=2 * mix.block_tokens)
    assert all(
        0 <= sampled <= 2 * size
        for size, sampled in collect_sorted(mix.documents, "size", "taken")
    )
    assert mix.documents.count() == 404


def test_shard_token_counts_match_quotas(mix):
    pieces_df = mix.documents.select("source", F.inline("pieces"))
    totals_df = pieces_df.groupBy("source", "shard").agg(
        F.sum(F.col("end") - F.col("start"))
    )
    assert collect_sorted(totals_df) == collect_sorted(
        mix.quotas.filter("blocks > 0"), "source", "shard", "tokens"
    )
    block_counts = [
        count for _, count in collect_sorted(mix.quotas.groupBy("shard").sum("blocks"))
    ]
    assert mix.block_tokens == 16 and max(block_counts) - min(block_counts) <= 1


def test_sampling_depends_on_seed_but_not_partitioning(corpus, mix):
    def collect_selection(plan):
        return collect_sorted(plan.documents, "doc_id", "taken")

    assert collect_selection(
        plan_mix(corpus.repartition(3), WEIGHTS, RULES)
    ) == collect_selection(mix)
    assert collect_selection(
        plan_mix(corpus, WEIGHTS, MixSettings(**vars(RULES) | {"seed": 1}))
    ) != collect_selection(mix)


def test_apply_mix_repeats_documents_according_to_plan(corpus, mix):
    mixed_df = apply_mix(corpus, mix)
    plan_rows = collect_sorted(
        mix.documents.filter("size > 0"), "doc_id", "taken", "size"
    )
    expected = Counter(
        {(doc_id,): int(sampled / size + 0.5) for doc_id, sampled, size in plan_rows}
    )
    assert Counter(collect_sorted(mixed_df, "doc_id")) == expected
    assert mixed_df.columns == corpus.columns and set(collect_sorted(mixed_df)) <= set(
        collect_sorted(corpus)
    )


@pytest.mark.parametrize("rows", [[], [None, ""]])
def test_corpus_without_tokens_produces_empty_mix(spark, rows):
    corpus = documents(spark, rows)
    mix = plan_mix(corpus, WEIGHTS)
    assert collect_sorted(mix.documents, "taken") == [(0,)] * len(rows)
    assert apply_mix(corpus, mix).count() == 0
