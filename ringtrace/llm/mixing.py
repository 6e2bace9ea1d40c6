"""Build a training mix that samples an exact, weighted word budget from each source.

Each source's documents are ordered by a seeded hash, and distributed prefix sums give their word
offsets in that order. The source's budget consists of full passes over its documents (epochs) plus
a remainder that ends within one document. Text is only shuffled when the plan is applied.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import aliased_exprs
from ringtrace.llm.expressions import WORD_PATTERN, index_range, null_to_empty
from ringtrace.llm.tables import (
    null_safe_lookup,
    row_key,
    with_documents,
    with_prefix_sums,
)
from ringtrace.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_scoped,
)

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words ``taken`` from each (doc_id, text, source) row across all epochs.

    ``weights`` is either a mapping from source to weight (0 if omitted) or a sequence assigned
    round-robin to the sources in code point order, nulls last. The total budget, ``volume`` times
    the corpus word count, is split by weight. Each ``target`` is capped at ``max_epochs`` times its
    ``source_size``, and the excess is redistributed to the other sources. A source's ``taken``
    values sum to its target, rounded to an integer.

    Null or blank text has ``size`` 0. Null is treated as a regular source, and every row counts as
    a document, including duplicates and rows with a null id. The plan is deterministic for the
    given rows and ``seed``.
    """

    def compute() -> DataFrame:
        size = (
            F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        sort_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot")
        doc_sizes = materialize(
            docs.select("doc_id", row_key(), "source", size, sort_key)
        )
        sources = _assign_weights(
            doc_sizes.groupBy("source").agg(*aliased_exprs(source_size="sum(size)")),
            weights,
        )
        targets = materialize(_allocate_budgets(sources, volume, max_epochs))
        doc_offsets = with_prefix_sums(
            doc_sizes, ["lot", "row_key"], ["source"], before=F.col("size")
        )
        budget = "bigint(round(target))"
        epoch_size = "greatest(source_size, 1)"
        remainder = f"least(size, greatest({budget} % {epoch_size} - before, 0))"
        sampled_words = F.expr(f"size * ({budget} DIV {epoch_size}) + {remainder}")
        plan = null_safe_lookup(doc_offsets, targets, ["source"]).withColumn(
            "taken", sampled_words
        )
        return plan.drop("lot", "before")

    return materialize_scoped(docs.sparkSession, compute)


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` selected by ``plan``, repeated once per epoch.

    The copy that exhausts a source's budget is truncated after its last sampled word.
    """
    epochs = index_range(F.ceil(F.col("taken") / F.col("size")))
    text = F.col("document.text")
    words_left = F.col("taken") - F.col("epoch") * F.col("size")
    sampled_text = F.when(
        words_left < F.col("size"), _truncate_to_words(text, words_left)
    ).otherwise(text)
    return (
        with_documents(plan.where("taken > 0").select("row_key", "size", "taken"), docs)
        .withColumn("epoch", F.explode(epochs))
        .select(F.col("document").withField("text", sampled_text).alias("document"))
        .select("document.*")
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        pairs = (
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        )
        weight_map = F.create_map(*map(F.lit, chain(*pairs))).cast(
            "map<string, double>"
        )
        weight = F.when(source.isNull(), weights.get(None)).otherwise(
            weight_map[source]
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked = with_prefix_sums(sources, [source.asc_nulls_last()], place=F.lit(1))
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[F.col("place") % len(weights)]
    ).drop("place")


def _allocate_budgets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Allocate word budgets by water-filling and return (source, source_size, target).

    Sources hit their caps in ascending order of cap / weight. A candidate level is computed for
    each source, assuming only the preceding ones are capped. The maximum is the true water level.
    """
    sources, totals = materialize_with_metrics(
        sources.withColumn("cap", max_epochs * F.col("source_size").cast("double")),
        words="coalesce(sum(source_size), 0)",
        weight="coalesce(sum(weight), 0)",
    )
    prefix_sums = with_prefix_sums(
        sources.where("weight > 0"),
        [F.expr("cap / weight"), "source"],
        capped_words=F.col("cap"),
        capped_weight=F.col("weight"),
    )
    remaining_budget = volume * totals["words"] - F.col("capped_words")
    level = prefix_sums.agg(
        F.max(remaining_budget / (totals["weight"] - F.col("capped_weight")))
    ).first()[0]
    target = F.least("cap", (level or 0.0) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    suffix = F.element_at(F.split(text, WORD_PATTERN, (n_words + 1).cast("int")), -1)
    return F.left(text, F.length(text) - F.length(suffix))
