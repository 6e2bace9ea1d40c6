"""Column expressions shared by several operators. All of them run inside the JVM."""

from __future__ import annotations

import codecs
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression referenced directly inside a higher-order function is re-evaluated per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, scanning left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def extract_words(text: Column) -> Column:
    """Split on ASCII whitespace, returning the matches of ``WORD_PATTERN`` without using a regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def index_range(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if ``count`` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def array_cumsum(numbers: Column) -> Column:
    """Return an integer array's cumulative sum, using a doubling scan: O(n log n), not O(n^2)."""

    def add_shifted(sums: Column, step: Column) -> Column:
        shift = F.pow(2, step).cast("int")
        shifted = F.concat(
            F.array_repeat(F.lit(0), shift), F.slice(sums, 1, F.size(sums) - shift)
        )
        return F.zip_with(sums, shifted, lambda x, y: x + y)

    def scan(values: Column) -> Column:
        num_steps = F.when(F.size(values) > 1, F.length(F.bin(F.size(values) - 1)))
        return F.aggregate(index_range(num_steps), values, add_shifted)

    return let(numbers, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return regex matches as (``found``, ``start``, ``end``) in code points, end exclusive.

    The pattern must not match the empty string.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(match.alias("found"), start.alias("start"), end.alias("end"))

    def locate_matches(all_matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(all_matches))
        lengths = F.zip_with(
            gaps, all_matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        end_offsets = F.when(F.size(all_matches) > 0, array_cumsum(lengths)).otherwise(
            F.array()
        )
        return F.zip_with(all_matches, end_offsets, build_span)

    return let(matches(text, pattern), locate_matches)


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring for each (start, end) span.

    Spans are sliced from UTF-32, since locating a code point in UTF-8 requires a linear scan.
    """

    def decode_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(utf32, 4 * span.start + 1, 4 * (span.end - span.start))
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    encoded = F.encode(text, "UTF-32")
    return let(
        encoded, lambda utf32: F.transform(spans, lambda span: decode_span(utf32, span))
    )
