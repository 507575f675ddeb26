"""Boolean trigram queries that every match of a regular expression satisfies.

A query is a trigram, ``("and", parts)``, ``("or", parts)`` or ``ANY``. Trigrams are in lower
case, so one index serves patterns of either case.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column

ANY = ("and", ())
_MAX_STRINGS = 64

Query = str | tuple[str, tuple]


def _all(parts: list[Query]) -> Query:
    own = tuple(dict.fromkeys(p for p in parts if p != ANY))
    return own[0] if len(own) == 1 else ("and", own)


def _any(parts: list[Query]) -> Query:
    own = tuple(dict.fromkeys(parts))
    return ANY if ANY in own or not own else own[0] if len(own) == 1 else ("or", own)


def _needs(strings: set[str]) -> Query:
    """What a text needs to hold one of the strings."""
    return _any([_all([s[i:i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _strings(kind, value) -> set[str] | None:
    """The few strings that a part of a pattern stands for, in lower case; None if not few."""
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and value[0][0] is not op.NEGATE and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _sequence_strings(value[-1])
    if kind is op.BRANCH:
        own = [_sequence_strings(branch) for branch in value[1]]
        return None if None in own else set().union(*own)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[1] <= 1:
        own = _sequence_strings(value[2])
        return own and (own | {""} if value[0] == 0 else own)
    return None


def _sequence_strings(parts) -> set[str] | None:
    found = {""}
    for kind, value in parts:
        own = _strings(kind, value)
        if own is None or len(found) * len(own) > _MAX_STRINGS:
            return None
        found = {a + b for a in found for b in own}
    return found


def _sequence(parts) -> Query:
    """Runs of known strings give trigrams; between them each part has its own needs."""
    needs, run = [], {""}
    for kind, value in parts:
        own = _strings(kind, value)
        if own is not None and len(run) * len(own) <= _MAX_STRINGS:
            run = {a + b for a in run for b in own}
            continue
        needs.append(_needs(run))
        run = {""} if own is None else own
        if own is None:
            needs.append(_part(kind, value))
    return _all([*needs, _needs(run)])


def _part(kind, value) -> Query:
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        return _any([_sequence(branch) for branch in value[1]])
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
        return _sequence(value[2])
    return ANY


def trigram_query(pattern: str) -> Query:
    return _sequence(parser.parse(pattern))


def trigrams(query: Query) -> Iterator[str]:
    if isinstance(query, str):
        yield query
    else:
        for part in query[1]:
            yield from trigrams(part)


def condition(query: Query, held: Callable[[str], Column]) -> Column:
    """The query as a condition on what ``held`` says of each trigram; not for ``ANY``."""
    if isinstance(query, str):
        return held(query)
    own = [condition(part, held) for part in query[1]]
    return reduce(Column.__and__ if query[0] == "and" else Column.__or__, own)
