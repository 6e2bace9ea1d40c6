"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. Suffix sums over these
rows give totals, quantiles and the effect of any context limit without rescanning the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import aliased_exprs
from ringtrace.llm.kernels import tokens
from ringtrace.llm.tables import with_prefix_sums
from ringtrace.llm.vocabulary import Vocabulary
from ringtrace.runtime.scratch import materialize_with_metrics


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (doc_id, n_tokens) for each (doc_id, text) row. Null or empty text has 0 tokens."""
    kernel = partial(tokens.count, encoder=vocabulary.encoder(docs.sparkSession))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(kernel, "doc_id long, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct ``n_tokens``.

    Duplicate rows are counted separately. Empty input produces an empty result.

    ``n_docs``             documents of exactly this length
    ``longer_docs``        documents above this length; ``longer_tokens`` is their total token count
    ``truncated_tokens``   corpus token count if every document is truncated to this length
    ``cumulative_share``   fraction of documents at or below this length
    ``total_docs``, ``total_tokens``   corpus-wide totals
    """
    counts, totals = materialize_with_metrics(
        lengths.groupBy("n_tokens").agg(*aliased_exprs(n_docs="count(*)")),
        total_docs="coalesce(sum(n_docs), 0)",
        total_tokens="coalesce(sum(n_docs * n_tokens), 0)",
    )
    suffix_sums = with_prefix_sums(
        counts,
        [F.desc("n_tokens")],
        longer_docs=F.col("n_docs"),
        longer_tokens=F.col("n_docs") * F.col("n_tokens"),
    )
    return suffix_sums.withColumns(
        {k: F.lit(v).cast("long") for k, v in totals.items()}
    ).selectExpr(
        "n_tokens",
        "n_docs",
        "longer_docs",
        "longer_tokens",
        "total_tokens - longer_tokens + n_tokens * longer_docs AS truncated_tokens",
        "(total_docs - longer_docs) / total_docs AS cumulative_share",
        *totals,
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return (share, n_tokens): the smallest length with a cumulative share >= each probability."""
    decimal_probs = F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
    return (
        histogram.withColumn("share", F.explode(decimal_probs))
        .where("total_docs - longer_docs >= share * total_docs")
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(*aliased_exprs(n_tokens="min(n_tokens)"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return (context_limit, cut_docs, kept_tokens, lost_tokens) for each truncation limit."""

    def total_over_limit(suffix_sum: str) -> str:
        return f"max(if(n_tokens > context_limit, {suffix_sum}, 0))"

    agg_exprs = aliased_exprs(
        cut_docs=total_over_limit("longer_docs + n_docs"),
        their_tokens=total_over_limit("longer_tokens + n_docs * n_tokens"),
        total_tokens="max(total_tokens)",
    )
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit")
        .agg(*agg_exprs)
        .withColumn("lost_tokens", F.expr("their_tokens - context_limit * cut_docs"))
        .withColumn("kept_tokens", F.expr("total_tokens - lost_tokens"))
        .select("context_limit", "cut_docs", "kept_tokens", "lost_tokens")
    )
