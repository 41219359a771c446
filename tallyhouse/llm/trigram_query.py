"""Compile a regular expression to a Boolean query over the trigrams that a match requires (Cox, 2012).

Queries may produce false positives but never false negatives. Trigrams are three bytes of ASCII-lowercased UTF-8, so
one index serves both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

# Subpatterns that match more strings than this are not expanded into literals.
_MAX_EXPANSIONS = 32
_MAX_CHAR_CLASS_SIZE = 8


@dataclass(frozen=True)
class AllOf:
    """Logical AND of ``parts``, each a trigram or a nested query."""

    parts: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of ``parts``."""

    parts: tuple["Query", ...]


Query = bytes | AllOf | AnyOf

MATCH_ALL = AllOf(())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a pattern compiled with ``re.ASCII``. Return ``MATCH_ALL`` if no trigram is required."""
    return _build_sequence_query(_parser.parse(pattern, re.ASCII))


def trigrams_of(query: Query) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else {trigram for part in query.parts for trigram in trigrams_of(part)}
    )


def _build_sequence_query(nodes: Iterable[tuple]) -> Query:
    """Build a query by expanding runs of nodes into small literal sets; a match contains one literal from each set."""
    subqueries, literals = [], {b""}
    for operator, argument in nodes:
        expansions = _expand_sequence([(operator, argument)])
        if expansions and len(literals) * len(expansions) <= _MAX_EXPANSIONS:
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
            continue
        subqueries.append(_build_literals_query(literals))
        literals = expansions or {b""}
        if not expansions:
            subqueries.append(_build_subpattern_query(operator, argument))
    return _combine(AllOf, [*subqueries, _build_literals_query(literals)])


def _build_subpattern_query(operator: object, argument: tuple) -> Query:
    match operator:
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return _build_sequence_query(argument[3])
        case syntax.BRANCH:
            return _combine(
                AnyOf, [_build_sequence_query(branch) for branch in argument[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _build_sequence_query(list(argument[2]) * min(argument[0], 3))
    return MATCH_ALL


def _expand_sequence(nodes: Iterable[tuple]) -> set[bytes] | None:
    """Return all strings the nodes can match, or None if there are too many or they cannot be enumerated."""
    expansions = {b""}
    for operator, argument in nodes:
        choices = _expand_node(operator, argument)
        if None in choices:
            return None
        expansions = {
            prefix + suffix
            for prefix in expansions
            for choice in choices
            for suffix in choice
        }
        if len(expansions) > _MAX_EXPANSIONS:
            return None
    return expansions


def _expand_node(operator: object, argument: object) -> list[set[bytes] | None]:
    match operator:
        case syntax.LITERAL:
            return [{chr(argument).encode(errors="surrogatepass").lower()}]
        case syntax.RANGE if argument[1] - argument[0] < _MAX_CHAR_CLASS_SIZE:
            return [
                _expand_sequence([(syntax.LITERAL, code)])
                for code in range(argument[0], argument[1] + 1)
            ]
        case syntax.IN if len(argument) <= _MAX_CHAR_CLASS_SIZE:
            return [_expand_sequence([member]) for member in argument]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return [{b""}]
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return [_expand_sequence(argument[3])]
        case syntax.BRANCH:
            return [_expand_sequence(branch) for branch in argument[1]]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT if (
            argument[1] <= 3
        ):
            return [
                _expand_sequence(list(argument[2]) * count)
                for count in range(argument[0], argument[1] + 1)
            ]
    return [None]


def _build_literals_query(literals: set[bytes]) -> Query:
    minimal_literals = [
        text
        for text in sorted(literals)
        if not any(other in text for other in literals - {text})
    ]
    return _combine(
        AnyOf,
        [
            _combine(AllOf, [text[i : i + 3] for i in range(len(text) - 2)])
            for text in minimal_literals
        ],
    )


def _combine(query_type: type, parts: list[Query]) -> Query:
    if query_type is AnyOf and MATCH_ALL in parts:
        return MATCH_ALL
    operands = tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    return operands[0] if len(operands) == 1 else query_type(operands)
