"""Helpers for building columns from SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build one column per keyword, for ``agg`` and ``select``: ``aliased_exprs(n="count(*)")``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def to_sql_list(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated SQL argument list."""
    return ", ".join(expressions)


def finite_or_null(column: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"IF(abs({column}) < double('Infinity'), {column}, NULL)"


def uniform(*keys: object) -> str:
    """Return SQL that hashes ``keys`` to a pseudo-random number strictly between 0 and 1.

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    bits = f"shiftrightunsigned(xxhash64({to_sql_list(map(str, keys))}), 12)"
    return f"(({bits} + 0.5D) / {2**52}D)"
