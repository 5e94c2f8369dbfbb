"""Derive the trigrams a text must contain to match a regular expression (Cox, 2012).

A query is a single trigram, or an AND or OR of subqueries. It acts as a prefilter that may produce false
positives but never false negatives. Trigrams are lowercase printable ASCII.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of literal expansions per pattern segment. Exceeding it starts a new segment.
_MAX_EXPANSIONS = 16


@dataclass(frozen=True)
class AllOf:
    parts: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple["Query", ...]


Query = str | AllOf | AnyOf
ANY_TEXT = AllOf(())


def trigram_query(pattern: str) -> Query:
    """Build a trigram query that every text matching ``pattern`` satisfies.

    Returns ``ANY_TEXT`` if no trigram is required or the pattern uses Java-specific syntax.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return (
                ANY_TEXT
                if r"\0" in pattern
                else _sequence_query(syntax.parse(pattern, re.ASCII))
            )
    except (re.error, ValueError, FutureWarning):
        return ANY_TEXT


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _sequence_query(sequence: Iterable[tuple]) -> Query:
    clauses, literals = [], {""}
    for operator, argument in sequence:
        expansions = _expand_sequence([(operator, argument)])
        if expansions and len(literals) * len(expansions) <= _MAX_EXPANSIONS:
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
            continue
        clauses.append(_literals_query(literals))
        literals = expansions or {""}
        if not expansions:
            clauses.append(_operator_query(operator, argument))
    return _all_of([*clauses, _literals_query(literals)])


def _operator_query(operator, argument) -> Query:
    if operator is syntax.BRANCH:
        return _any_of(map(_sequence_query, argument[1]))
    if operator is syntax.SUBPATTERN or (_is_repeat(operator) and argument[0] > 0):
        return _sequence_query(argument[-1])
    return ANY_TEXT


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    """Return all strings the sequence matches, or None if they cannot be enumerated within ``_MAX_EXPANSIONS``."""
    expansions = {""}
    for operator, argument in sequence:
        alternatives = _expand_operator(operator, argument)
        if not all(alternatives):
            return None
        expansions = {
            prefix + suffix
            for prefix in expansions
            for suffixes in alternatives
            for suffix in suffixes
        }
        if len(expansions) > _MAX_EXPANSIONS:
            return None
    return expansions


def _expand_operator(operator, argument) -> list[set[str] | None]:
    if operator is syntax.LITERAL and 32 <= argument < 127:
        return [{chr(argument).lower()}]
    if operator in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return [{""}]
    if operator is syntax.IN:
        if (syntax.LITERAL, ord("[")) in argument:
            raise ValueError("Java may read this as a class within a class")
        return [_expand_sequence([member]) for member in argument]
    if operator is syntax.SUBPATTERN:
        if argument[1] & re.UNICODE:
            raise ValueError("Java folds case beyond ASCII here")
        return [_expand_sequence(argument[-1])]
    if operator is syntax.BRANCH:
        return [_expand_sequence(branch) for branch in argument[1]]
    if _is_repeat(operator) and argument[1] <= _MAX_EXPANSIONS:
        min_repeats, max_repeats, body = argument
        return [
            _expand_sequence(list(body) * repeats)
            for repeats in range(min_repeats, max_repeats + 1)
        ]
    return [None]


def _is_repeat(operator) -> bool:
    return operator in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def _literals_query(literals: set[str]) -> Query:
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in sorted(literals)
    )


def _all_of(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(part for part in parts if part != ANY_TEXT))
    return parts[0] if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    return (
        ANY_TEXT if ANY_TEXT in parts else parts[0] if len(parts) == 1 else AnyOf(parts)
    )
