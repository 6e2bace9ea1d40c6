"""Find and redact credentials using a trigram index.

Each rule's regex is converted to a Boolean query over trigrams. Intersecting their posting lists
gives a small set of candidate documents to run the regex on; a rule with no required trigrams
falls back to a full scan. Each posting is a 64-bit bitmap over a block of IDs, so frequent trigrams
do not cause skew. The implementation uses only the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.llm.expressions import (
    extract_spans,
    index_range,
    let,
    find_match_spans,
    null_to_empty,
)
from ringtrace.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from ringtrace.runtime.scratch import materialize

SPAN_FIELDS = ("kind", "start", "end")
BLOCK_BITS = 6
STRIP_BYTES = 256


@dataclass(frozen=True)
class SecretRule:
    """A match of ``pattern`` is a secret if its ``group`` has ``min_length`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Generic secret patterns: assignments to sensitive names, cloud access keys and long hex keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(\r?\n[A-Za-z0-9+/=\r\n]*)?(-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", r"(?<!\w)gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"
    ),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return (trigram, block, bitmap) postings for the byte trigrams of each lowercased text.

    The result is lazy. Persist it to rescan with new rules; otherwise the scan's ``trigram`` filter
    is pushed down, and only the postings the rules need are shuffled.
    """

    # Chunk the text to keep rows small, since each row is repeated for every position.
    def split_into_chunks(text: Column) -> Column:
        chunk_indices = index_range(
            F.ceil((F.length(text) - 2) / STRIP_BYTES).cast("int")
        )
        chunk_length = STRIP_BYTES + 2
        return F.transform(
            chunk_indices,
            lambda i: F.substring(text, i * STRIP_BYTES + 1, chunk_length),
        )

    lower_bytes = F.lower(null_to_empty("text")).cast("binary")
    return (
        docs.select(
            *_bitmap_position(),
            F.explode(let(lower_bytes, split_into_chunks)).alias("strip"),
        )
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.length("strip") - 2)))
        .groupBy(
            F.substring("strip", "position", 3).cast("string").alias("trigram"), "block"
        )
        .agg(F.bit_or("bit").alias("bitmap"))
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return (doc_id, spans) for each (doc_id, text) row.

    ``index`` is an optional persisted result of ``build_trigram_index``.

    A span is a full match as (kind, start, end) in code points, end exclusive. Each rule finds its
    leftmost non-overlapping matches, then filters by ``min_length``. Spans are sorted by start,
    then by rule. Null or empty texts have no spans. Rows with duplicate or null IDs are scanned
    independently.
    """
    return _scan(docs.select("doc_id", "text"), rules, index).select(
        "document.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace secrets with ``placeholder``, merging overlapping spans. Other data is unchanged."""
    text = F.col("document.text")
    spans = F.col("spans")
    redacted = F.array_join(
        extract_spans(text, _uncovered_spans(spans, F.length(text))), placeholder
    )
    output_text = F.when(F.size(spans) > 0, redacted).otherwise(text)
    document = F.col("document").withField("text", output_text).alias("document")
    return _scan(docs, rules, index).select(document).select("document.*")


def candidate_bitmaps(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return (block, candidates), with one bitmap per query, for blocks that have any candidate."""

    def evaluate_query(query: Query) -> Column:
        def get_bitmap(trigram: str) -> Column:
            return F.coalesce(F.col("postings")[trigram], F.lit(0))

        bitmaps = (
            reduce(_bitwise_and, map(get_bitmap, sorted(clause)))
            for clause in sorted(query, key=sorted)
        )
        return reduce(_bitwise_or, bitmaps)

    trigrams = sorted(
        {trigram for query in queries for clause in query for trigram in clause}
    )
    return (
        index.where(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap"))).alias(
                "postings"
            )
        )
        .select(
            "block",
            F.array(*map(evaluate_query, queries))
            .cast("array<long>")
            .alias("candidates"),
        )
        .where(F.exists("candidates", lambda bitmap: bitmap != 0))
    )


def _bitwise_and(one: Column, other: Column) -> Column:
    return one.bitwiseAND(other)


def _bitwise_or(one: Column, other: Column) -> Column:
    return one.bitwiseOR(other)


def _bitmap_position() -> tuple[Column, Column]:
    """Return a row's block and bit mask. Collisions only produce extra candidates."""
    doc_id = "coalesce(bigint(doc_id), 0L)"
    block = F.expr(f"shiftright({doc_id}, {BLOCK_BITS})")
    bit = F.expr(f"shiftleft(1L, int(pmod({doc_id}, {1 << BLOCK_BITS})))")
    return block.alias("block"), bit.alias("bit")


def _scan(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    queries = {rule: query for rule, query in queries.items() if query != MATCH_ALL}
    index = build_trigram_index(docs) if index is None else index
    bitmaps = materialize(candidate_bitmaps(index, list(queries.values())))

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        spans = _find_rule_spans(null_to_empty("document.text"), rule, rule_index)
        if rule not in queries:
            return spans
        bitmap = F.col("candidates")[list(queries).index(rule)]
        return F.when(bitmap.bitwiseAND(F.col("bit")) != 0, spans).otherwise(F.array())

    sorted_spans = F.sort_array(
        F.concat(*(apply_rule(*indexed_rule) for indexed_rule in enumerate(rules)))
    )
    spans = F.transform(
        sorted_spans, lambda span: F.struct(*(span[x].alias(x) for x in SPAN_FIELDS))
    )
    return (
        docs.select(F.struct("*").alias("document"), *_bitmap_position())
        .join(bitmaps, "block", "left")
        .select("document", spans.alias("spans"))
    )


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    def to_span(match: Column) -> Column:
        fields = {
            "start": match.start,
            "rule": rule_index,
            "kind": rule.kind,
            "end": match.end,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def filter_by_min_length(groups: Column) -> Column:
        return F.filter(matches, lambda _, i: F.length(groups[i]) >= rule.min_length)

    matches = find_match_spans(text, rule.pattern)
    if rule.min_length:
        matches = let(
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group),
            filter_by_min_length,
        )
    return F.transform(matches, to_span)


def _uncovered_spans(spans: Column, length: Column) -> Column:
    """Return the (start, end) gaps before, between and after groups of overlapping spans.

    No span covers the range from the n-th smallest end to the (n + 1)-th smallest start.
    """
    starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    ends = F.concat(spans["start"], F.array(length))
    gaps = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return F.filter(gaps, lambda gap: gap.start <= gap.end)
