import re
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, uses_python_udf, with_conflicting_columns
from tests.support import collect_sorted
from tripledger.llm.secret_scan import (
    RULES,
    find_candidates,
    scan_secrets,
    build_trigram_index,
)
from tripledger.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, build_trigram_query

# Complete and partial credentials. All of them are fake.
TEXT_FRAGMENTS = [
    "PassWord = 'made-up-value'",
    "token: secret: made-up-value",
    "api_key=",
    "APIKEY",
    "secret",
    'passwd":',
    "AKIA" + "EXAMPLE" * 2,
    "AKIA12345678901",
    "0123456789abcdef",
    "f" * 31,
    "=",
    ":",
    " ",
    "\n",
    "é",
    "🚕",
    "İ",
    "ſecret=made-up-value",
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 12,
    "-----BEGIN EC PRIVATE KEY-----",
    "sk_live_" + "x" * 16,
    "AIza" + "x" * 35,
    "Bearer " + "x" * 20,
    "ftp://nobody:made-up@example.org",
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
]


def reference_scan(rows) -> set[tuple]:
    return {
        (doc_id, rule.kind, *match.span())
        for doc_id, text in rows
        for rule in RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    }


def collect_spans(matches_df) -> list[tuple]:
    return collect_sorted(matches_df, "doc_id", "kind", "start", "end")


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_trigram_query_extracts_required_trigrams():
    assert build_trigram_query("AKIA[A-Z]+") == AllOf(frozenset({"aki", "kia"}))
    assert build_trigram_query(r"(abc|x[yz]1)\d") == AnyOf(
        frozenset({"abc", "xy1", "xz1"})
    )
    for pattern in ("[0-9a-f]{32,}", "abc|d", "(abc)*", r"\p{L}abc", "[a-z&&[^b]]cde"):
        assert build_trigram_query(pattern) == MATCH_ALL
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "[ab]", "[^a]", ".", "[a-c]", "é"]),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.tuples(children, children).map("({0[0]}|{0[1]})".format),
        st.tuples(children, st.sampled_from(["?", "+", "{2}", "{0,2}"])).map(
            "({0[0]}){0[1]}".format
        ),
    ),
    max_leaves=8,
)


@settings(database=None, deadline=None, derandomize=True)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_scan_matches_regex_search_with_and_without_prebuilt_index(spark):
    rng = Random(8)
    rows = [
        (i, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9))))
        for i in range(400)
    ]
    corpus = documents(spark, rows)
    expected = reference_scan(rows)
    assert {kind for _, kind, *_ in expected} == {rule.kind for rule in RULES}
    assert set(collect_spans(scan_secrets(corpus))) == expected
    assert (
        set(collect_spans(scan_secrets(corpus, index=build_trigram_index(corpus))))
        == expected
    )
    assert not uses_python_udf(scan_secrets(corpus))


def test_candidates_must_contain_all_query_trigrams(spark):
    index = build_trigram_index(
        documents(spark, ["khaki", "Nokia", "akin to a kiang", "AKIA"])
    )
    candidates_df = find_candidates(index, {"access": build_trigram_query("AKIA")})
    assert collect_sorted(candidates_df, "document.doc_id") == [(2,), (3,)]


def test_handles_edge_case_rows(spark):
    long_text = "é token=made-up-value " * 20_000
    rows = [
        (0, None),
        (1, ""),
        (2, TEXT_FRAGMENTS[0]),
        (2, TEXT_FRAGMENTS[0]),
        (2, "f" * 40),
        (None, long_text),
    ]
    actual = collect_spans(
        scan_secrets(with_conflicting_columns(documents(spark, rows)))
    )
    assert len(actual) == 20_002 and set(actual) == reference_scan(rows)
    assert collect_spans(scan_secrets(documents(spark, []))) == []
