"""Derive the trigrams that every match of a regex must contain (Cox, "Matching with a trigram index", 2012).

Patterns are parsed with the standard library. A query may produce false positives, but never false negatives.
Trigrams are UTF-8 bytes with ASCII letters lowercased, so one index serves rules regardless of case.
"""

import re
from collections.abc import Iterable
from itertools import product
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

# Maximum number of exact strings tracked for one subexpression.
_MAX_EXACT_STRINGS = 32


class Query(NamedTuple):
    """A boolean query over trigrams and subqueries: AND if `needs_all` is set, otherwise OR."""

    needs_all: bool
    parts: frozenset["bytes | Query"]


MATCH_ALL = Query(True, frozenset())

# Analysis result for a subexpression: either the exact set of strings it can match, or a query.
MatchInfo = frozenset[bytes] | Query


def trigram_query(pattern: re.Pattern[str]) -> Query:
    """Build the trigram query for a pattern; return `MATCH_ALL` if no trigram is required."""
    return _as_query(
        _analyze_sequence(_parser.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


def _combine(needs_all: bool, parts: Iterable[bytes | Query]) -> Query:
    parts = frozenset(parts)
    if not needs_all and MATCH_ALL in parts:
        return MATCH_ALL
    return Query(needs_all, parts - {MATCH_ALL})


def _as_query(known: MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _combine(
        False,
        (
            _combine(True, (text[i : i + 3] for i in range(len(text) - 2)))
            for text in known
        ),
    )


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> MatchInfo:
    return _concatenate(
        part
        for opcode, argument in nodes
        for part in _analyze_node(opcode, argument, flags)
    )


def _concatenate(parts: Iterable[MatchInfo]) -> MatchInfo:
    """Concatenate adjacent exact string sets up to the size limit, and AND the resulting parts together."""
    required, exact_strings = [], frozenset({b""})
    for part in parts:
        if isinstance(part, Query):
            required += [exact_strings, part]
            exact_strings = frozenset({b""})
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required.append(exact_strings)
            exact_strings = part
        else:
            exact_strings = frozenset(map(b"".join, product(exact_strings, part)))
    return (
        _combine(True, map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_node(opcode: int, argument, flags: int) -> list[MatchInfo]:
    """Analyze one parse tree node and return the match info for its consecutive parts."""
    match opcode:
        case syntax.LITERAL:
            return [_analyze_char_class([argument], flags)]
        case syntax.IN if all(
            kind in (syntax.LITERAL, syntax.RANGE) for kind, _ in argument
        ):
            bounds = [
                value if kind == syntax.RANGE else (value, value)
                for kind, value in argument
            ]
            return [
                _analyze_char_class(
                    [code for low, high in bounds for code in range(low, high + 1)],
                    flags,
                )
            ]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return []
        case syntax.SUBPATTERN:
            _, add_flags, del_flags, body = argument
            return [_analyze_sequence(body, (flags | add_flags) & ~del_flags)]
        case syntax.ATOMIC_GROUP:
            return [_analyze_sequence(argument, flags)]
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch, flags) for branch in argument[1]]
            if any(isinstance(branch, Query) for branch in branches):
                return [_combine(False, map(_as_query, branches))]
            return [frozenset().union(*branches)]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            body_info = _analyze_sequence(body, flags)
            if (min_repeats, max_repeats) == (0, 1) and not isinstance(
                body_info, Query
            ):
                return [body_info | {b""}]
            return [body_info] * min(min_repeats, 3) + (
                [] if min_repeats == max_repeats <= 3 else [MATCH_ALL]
            )
    return [MATCH_ALL]


def _analyze_char_class(code_points: list[int], flags: int) -> MatchInfo:
    # Unicode case folding equates letters that the index treats as distinct, such as "k" and the Kelvin sign.
    uses_unicode_folding = flags & re.IGNORECASE and flags & re.UNICODE
    if uses_unicode_folding or len(code_points) > _MAX_EXACT_STRINGS:
        return MATCH_ALL
    return frozenset(
        chr(code).encode(errors="surrogatepass").lower() for code in code_points
    )
