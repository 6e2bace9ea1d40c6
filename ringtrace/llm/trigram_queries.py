"""Derive the trigrams a text must contain to match a regular expression (Cox, 2012).

A query is in disjunctive normal form: an OR of clauses, each an AND of lowercase trigrams. It may
produce false positives but never false negatives.
"""

from __future__ import annotations

from itertools import product
from re import _constants as syntax
from re import _parser as parser

Query = frozenset[frozenset[str]]

MATCH_ALL: Query = frozenset({frozenset()})
# Above this many literals or clauses, fall back to a less selective query.
MAX_ALTERNATIVES = 16
REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a regex written in the syntax common to Java and Python.

    Returns ``MATCH_ALL`` if the pattern can match without any specific trigram.
    """
    tree = parser.parse(pattern)
    if tree.getwidth()[0] == 0:
        raise ValueError(f"{pattern!r} can match the empty string")
    return _sequence_query(tree)


def _sequence_query(nodes) -> Query:
    """AND the trigrams from runs of nodes with small literal sets with the other nodes' queries."""
    query, run_literals = MATCH_ALL, {""}
    for node in nodes:
        literals = _node_literals(node)
        if extended := _concat_literals(run_literals, literals):
            run_literals = extended
            continue
        query = _and_queries(query, _literals_query(run_literals))
        run_literals = literals or {""}
        if not literals:
            query = _and_queries(query, _node_query(node))
    return _and_queries(query, _literals_query(run_literals))


def _node_query(node) -> Query:
    match node:
        case (syntax.SUBPATTERN, (*_, inner)) | (syntax.ATOMIC_GROUP, inner):
            return _sequence_query(inner)
        case (syntax.BRANCH, (_, branches)):
            return _simplify_query(
                {clause for inner in branches for clause in _sequence_query(inner)}
            )
        case (op, (min_count, _, inner)) if op in REPEATS:
            return _sequence_query(inner) if min_count else MATCH_ALL
    return MATCH_ALL


def _node_literals(node) -> set[str] | None:
    """Return the lowercased strings a node can match if they form a small ASCII set, else None."""
    match node:
        case (syntax.LITERAL, code) if code < 128:
            return {chr(code).lower()}
        case (syntax.RANGE, (first, last)) if last < 128:
            return {chr(code).lower() for code in range(first, last + 1)}
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return {""}
        case (syntax.IN, members):
            return _union_literals(map(_node_literals, members))
        case (syntax.SUBPATTERN, (*_, inner)):
            return _sequence_literals(inner)
        case (syntax.BRANCH, (_, branches)):
            return _union_literals(map(_sequence_literals, branches))
        case (op, (min_count, max_count, inner)) if (
            op in REPEATS and max_count < MAX_ALTERNATIVES
        ):
            return _union_literals(
                _sequence_literals([*inner] * n)
                for n in range(min_count, max_count + 1)
            )
    return None


def _sequence_literals(nodes) -> set[str] | None:
    literals = {""}
    for node in nodes:
        literals = _concat_literals(literals, _node_literals(node))
    return literals


def _concat_literals(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if not prefixes or not suffixes or len(prefixes) * len(suffixes) > MAX_ALTERNATIVES:
        return None
    return {prefix + suffix for prefix, suffix in product(prefixes, suffixes)}


def _union_literals(literal_sets) -> set[str] | None:
    literal_sets = list(literal_sets)
    if (
        None in literal_sets
        or len(literals := set().union(*literal_sets)) > MAX_ALTERNATIVES
    ):
        return None
    return literals


def _literals_query(literals: set[str]) -> Query:
    return _simplify_query(
        {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in literals}
    )


def _and_queries(left: Query, right: Query) -> Query:
    if len(left) * len(right) > MAX_ALTERNATIVES and MATCH_ALL not in (left, right):
        return min(left, right, key=len)
    return _simplify_query({a | b for a, b in product(left, right)})


def _simplify_query(clauses: set[frozenset[str]]) -> Query:
    """Drop redundant clauses that are strict supersets of another clause."""
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )
