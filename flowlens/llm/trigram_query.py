"""Compile a regular expression into a query for the trigrams that any matching text must contain.

The analysis follows Cox, "Regular expression matching with a trigram index" (2012). Trigrams are three bytes of
ASCII-lowercased UTF-8, so one index serves patterns of either case. A query may return false positives but has
no false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

# Alternatives are not enumerated beyond these limits, which only makes a query less selective.
_MAX_STRINGS = 32
_MAX_CLASS = 12


@dataclass(frozen=True)
class AllOf:
    """AND query: matches texts that satisfy all ``parts``."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """OR query: matches texts that satisfy at least one of ``parts``."""

    parts: frozenset["Query"]


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for ``pattern`` under ``re.ASCII``, or return ``MATCH_ALL`` if no trigram is required."""
    return _analyze_sequence(syntax.parse(pattern, re.ASCII)).loosened().query


def all_of(queries: Iterable[Query]) -> Query:
    """Return the flattened conjunction of ``queries``."""
    return _flatten(AllOf, queries)


def any_of(queries: Iterable[Query]) -> Query:
    """Return the flattened disjunction of ``queries``."""
    alternatives = set(queries)
    return MATCH_ALL if MATCH_ALL in alternatives else _flatten(AnyOf, alternatives)


def _flatten(query_type: type[AllOf | AnyOf], queries: Iterable[Query]) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, query_type) else [query])
    )
    return next(iter(parts)) if len(parts) == 1 else query_type(parts)


def _contains_any(strings: Iterable[bytes]) -> Query:
    return any_of(
        all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in strings
    )


@dataclass(frozen=True)
class _Matches:
    """Pattern analysis result: every match has a prefix in ``heads``, a suffix in ``tails`` and satisfies ``query``.

    If ``exact``, ``heads`` and ``tails`` both hold the complete set of matching strings.
    """

    heads: frozenset[bytes]
    tails: frozenset[bytes]
    query: Query = MATCH_ALL
    exact: bool = False

    def loosened(self) -> "_Matches":
        """Return an inexact copy with all trigrams moved into the query.

        Prefixes and suffixes are trimmed to the two bytes that can form a trigram with an adjacent element.
        """
        query = all_of(
            [self.query, _contains_any(self.heads), _contains_any(self.tails)]
        )
        return _Matches(
            frozenset(prefix[:2] for prefix in self.heads),
            frozenset(suffix[-2:] for suffix in self.tails),
            query,
        )


def _exact_matches(strings: Iterable[bytes]) -> _Matches:
    exact_set = frozenset(strings)
    return _Matches(exact_set, exact_set, exact=True)


_EMPTY = _exact_matches([b""])
_UNKNOWN = _EMPTY.loosened()


def _analyze_sequence(elements: Iterable[tuple]) -> _Matches:
    return reduce(
        _analyze_concatenation,
        (_analyze_element(*element) for element in elements),
        _EMPTY,
    )


def _analyze_element(opcode: int, operand: object) -> _Matches:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, operand)])
        case syntax.IN:
            return _analyze_char_class(operand)
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.SUBPATTERN if not operand[1] & re.UNICODE:
            return _analyze_sequence(operand[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(operand)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = operand
            return _analyze_repeat(_analyze_sequence(body), min_count, max_count)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY
    return _UNKNOWN


def _analyze_char_class(members: list[tuple]) -> _Matches:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return _UNKNOWN
    spans = [
        range(value[0], value[1] + 1) if opcode == syntax.RANGE else [value]
        for opcode, value in members
    ]
    if sum(map(len, spans)) > _MAX_CLASS:
        return _UNKNOWN
    return _exact_matches(
        chr(codepoint).encode(errors="surrogatepass").lower()
        for span in spans
        for codepoint in span
    )


def _analyze_repeat(body: _Matches, min_count: int, max_count: int) -> _Matches:
    if min_count == 0:
        return _analyze_alternation([body, _EMPTY]) if max_count == 1 else _UNKNOWN
    unrolled = reduce(_analyze_concatenation, [body] * min(min_count, 3))
    return unrolled if min_count == max_count <= 3 else unrolled.loosened()


def _analyze_alternation(branches: list[_Matches]) -> _Matches:
    if (
        all(branch.exact for branch in branches)
        and sum(len(branch.heads) for branch in branches) <= _MAX_STRINGS
    ):
        return _exact_matches(string for branch in branches for string in branch.heads)
    inexact_branches = [branch.loosened() for branch in branches]
    return _Matches(
        frozenset(prefix for branch in inexact_branches for prefix in branch.heads),
        frozenset(suffix for branch in inexact_branches for suffix in branch.tails),
        any_of(branch.query for branch in inexact_branches),
    )


def _analyze_concatenation(left: _Matches, right: _Matches) -> _Matches:
    if len(left.tails) * len(right.heads) > _MAX_STRINGS:
        left, right = left.loosened(), right.loosened()
        return _Matches(left.heads, right.tails, all_of([left.query, right.query]))
    cross_product = frozenset(
        suffix + prefix for suffix in left.tails for prefix in right.heads
    )
    if left.exact and right.exact:
        return _exact_matches(cross_product)
    query = all_of([left.query, right.query, _contains_any(cross_product)])
    return _Matches(
        cross_product if left.exact else left.heads,
        cross_product if right.exact else right.tails,
        query,
    ).loosened()
