"""Boolean trigram queries that prefilter documents for a regular expression search.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
ASCII. Unsupported syntax is treated as matching any text, so a query can produce false positives
but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

# A subpattern is expanded into an exact set only if it matches at most this many distinct strings.
MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())

# Either the exact set of strings a subpattern matches, or a query that all of them satisfy.
_ExactSetOrQuery = set[str] | Query

# Java parses these differently from Python: nested character classes, intersections and `\v`.
_JAVA_ONLY_SYNTAX = re.compile(r"(?<!\\)\[(?:\\.|[^\\\]])*(?:\[|&&)|\\v")


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def extract_trigrams(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(extract_trigrams, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    operands = frozenset(parts) - {MATCH_ALL}
    return next(iter(operands)) if len(operands) == 1 else AllOf(operands)


def _any_of(parts: Iterable[Query]) -> Query:
    operands = frozenset(parts)
    if MATCH_ALL in operands:
        return MATCH_ALL
    return next(iter(operands)) if len(operands) == 1 else AnyOf(operands)


def _as_query(known: _ExactSetOrQuery) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _ExactSetOrQuery:
    """Concatenate the exact sets of adjacent nodes, since trigrams can span node boundaries."""
    completed, current = [], {""}
    for result in map(_analyze_node, nodes):
        if not isinstance(result, set):
            completed += [current, result]
            current = {""}
        elif len(current) * len(result) > MAX_EXACT_STRINGS:
            completed.append(current)
            current = result
        else:
            current = {left + right for left in current for right in result}
    return _all_of(map(_as_query, [*completed, current])) if completed else current


def _analyze_alternation(branches: list[_ExactSetOrQuery]) -> _ExactSetOrQuery:
    if all(isinstance(branch, set) for branch in branches):
        exact_set = set().union(*branches)
        if len(exact_set) <= MAX_EXACT_STRINGS:
            return exact_set
    return _any_of(map(_as_query, branches))


def _analyze_node(node: tuple) -> _ExactSetOrQuery:
    match node:
        case (syntax.LITERAL, code) if code < 128:
            return {chr(code).lower()}
        case (syntax.IN, members):
            return _analyze_alternation([_analyze_node(member) for member in members])
        case (syntax.BRANCH, (_, branches)):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case (syntax.SUBPATTERN, (_, _, _, body)) | (syntax.ATOMIC_GROUP, body):
            return _analyze_sequence(body)
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, repeat):
            min_repeats, max_repeats, body = repeat
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return {""}
    return MATCH_ALL
