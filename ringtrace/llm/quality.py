"""Quality rules whose cutoffs provably reject few good documents, in every stratum.

This is "learn then test" (Angelopoulos, Bates, Candès, Jordan and Lei, 2021). A part of the
labelled texts suggests how strict each rule should be. That fixes a path from the lenient cutoffs
to the suggested ones, and the held-out rest decides how far a stratum may follow it: step by step,
an exact binomial test must rule out that more than ``risk`` of its good documents are rejected.
Testing in a fixed order corrects for the many cutoffs, and Bonferroni's rule for the many strata.

All of it is DataFrame code, and no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtrace.functions.columns import aliased_exprs, uniform
from ringtrace.llm.expressions import index_range, null_to_empty
from ringtrace.llm.tables import null_safe_lookup
from ringtrace.llm.text_signals import text_counts
from ringtrace.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_scoped,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
CALIBRATION_STEPS = 40
MAX_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class QualityRule:
    """Rejects texts whose ratio of two ``text_counts`` reaches a cutoff from lenient to strict."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, strictness: Column) -> Column:
        return (
            self.lenient + (self.strict - self.lenient) * strictness / CALIBRATION_STEPS
        )

    def failing_strictness(self, counts: Column) -> Column:
        """The least strictness that rejects a text, from 1; above ``STEPS`` if none does."""
        ratio = F.try_divide(counts[self.count], counts[self.per])
        steps = F.ceil(
            (ratio - self.lenient) / (self.strict - self.lenient) * CALIBRATION_STEPS
        )
        return F.greatest(F.least(steps, F.lit(CALIBRATION_STEPS + 1)), F.lit(1)).cast(
            "int"
        )


DEFAULT_RULES = (
    QualityRule("many_symbols", "n_symbols", "word_chars", lenient=0.4, strict=0.01),
    QualityRule("many_capitals", "n_capitals", "n_letters", lenient=1.0, strict=0.2),
    QualityRule("few_letters", "n_letters", "word_chars", lenient=0.0, strict=0.8),
    QualityRule("long_words", "word_chars", "n_words", lenient=50.0, strict=10.0),
    QualityRule("short_words", "word_chars", "n_words", lenient=1.0, strict=3.0),
    QualityRule("repeated_lines", "n_dup_lines", "n_words", lenient=1.0, strict=0.05),
)


@dataclass(frozen=True)
class RiskControl:
    """With probability ``confidence``, no ``stratum`` loses over ``risk`` of its good documents.

    That holds for the documents that pass the fixed base rules, if the labelled texts are a random
    sample of the distinct texts.
    """

    rules: tuple[QualityRule, ...] = DEFAULT_RULES
    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.95
    tuning_share: float = 0.3


def calibrate(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """One row for each stratum whose labels (doc_id, quality 0 or 1) can certify any cutoffs.

    It has a ``strictness`` per rule, 0 for off, the resulting ``cutoffs``, and the evidence:
    ``holdout_good``, ``holdout_rejected`` and ``p_value``. Null labels are ignored, copies of a
    text count once, and a text with conflicting labels counts as good. Null is a stratum like any
    other.
    """

    def compute() -> DataFrame:
        examples = materialize(_build_labeled_examples(docs, labels, control))
        goals, n_strata = materialize_with_count(
            _fit_target_strictness(examples.where("tuning"))
        )
        level = (1 - control.confidence) / max(n_strata, 1)
        certified = _certify_strictness(
            examples.where("good AND NOT tuning"), goals, control.risk, level
        )
        strictness = [
            F.nullifzero(F.col("strictness")[n]) for n in range(len(control.rules))
        ]
        cutoffs = (
            rule.cutoff(s).alias(rule.name)
            for rule, s in zip(control.rules, strictness)
        )
        return certified.withColumn("cutoffs", F.struct(*cutoffs))

    return materialize_scoped(docs.sparkSession, compute)


def evaluate_quality(
    docs: DataFrame, calibration: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """For each row of (doc_id, text, stratum): its ``text_counts`` and the verdict.

    ``base_failed`` marks texts that are too short, as null and empty ones are, or too repetitive.
    ``failed_rules`` names the calibrated rules that reject it, and ``kept`` says that nothing does.
    In a stratum without certified cutoffs only the base rules apply. Repeated rows are judged
    alike.
    """
    judged = _apply_rules(
        docs.select("doc_id", "text", control.stratum), calibration, control
    )
    return judged.select(
        "document.doc_id", "counts.*", "base_failed", "failed_rules", "kept"
    )


def drop_low_quality(
    docs: DataFrame, calibration: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps."""
    return _apply_rules(docs, calibration, control).where("kept").select("document.*")


def binomial_cdf(successes: Column, trials: Column, chance: float) -> Column:
    """The exact probability of at most ``successes``, summed in logarithms against underflow."""

    def logs(term: Column, total: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"))

    def add_term(last: Column, i: Column) -> Column:
        term = last.term + F.ln((trials - i) / (i + 1) * (chance / (1 - chance)))
        return logs(
            term,
            F.greatest(term, last.total) + F.log1p(F.exp(-F.abs(term - last.total))),
        )

    none = trials * F.log1p(F.lit(-chance))
    return F.exp(F.aggregate(index_range(successes), logs(none, none), add_term).total)


def _compute_metrics(
    docs: DataFrame, control: RiskControl, *others: Column | str
) -> DataFrame:
    """``others`` beside each row's counts and, per rule, the least ``failing`` strictness."""
    counts = F.col("counts")
    repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    # Behind a generator, the counts are not computed again by each filter that reads them.
    once = F.explode_outer(F.array(text_counts(null_to_empty("text")))).alias("counts")
    return docs.select(
        *others, F.col(control.stratum).alias("stratum"), once
    ).withColumns(
        {
            "base_failed": (counts.n_words < MIN_WORDS) | repetitive,
            "failing": F.array(
                *(rule.failing_strictness(counts) for rule in control.rules)
            ),
        }
    )


def _apply_rules(
    docs: DataFrame, calibration: DataFrame, control: RiskControl
) -> DataFrame:
    measured = _compute_metrics(docs, control, F.struct("*").alias("document"))
    names = F.lit([rule.name for rule in control.rules])
    failed = F.filter(names, lambda _, n: F.col("failing")[n] <= F.col("strictness")[n])
    return (
        null_safe_lookup(
            measured, calibration.select("stratum", "strictness"), ["stratum"]
        )
        .withColumn("failed_rules", failed)
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def _build_labeled_examples(
    docs: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    """(stratum, failing, good, tuning) for the distinct labelled texts that pass the base rules."""
    verdicts, n_labels = materialize_with_count(
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_exprs(good="max(quality) > 0"))
    )
    docs = docs.select("doc_id", "text", control.stratum)
    if n_labels <= MAX_BROADCAST_LABELS:
        docs = docs.join(F.broadcast(verdicts), "doc_id", "left_semi")
    return (
        _compute_metrics(docs, control, "doc_id", F.xxhash64("text").alias("text_hash"))
        .where("NOT base_failed")
        .join(verdicts, "doc_id")
        .groupBy("stratum", "text_hash", "failing")
        .agg(*aliased_exprs(good="any(good)"))
        .withColumn("tuning", F.expr(uniform("text_hash")) < control.tuning_share)
    )


def _fit_target_strictness(examples: DataFrame) -> DataFrame:
    """(stratum, goal): per rule, the middle of the strictnesses that best part bad from good."""
    gains = (
        examples.select(
            "stratum", "good", F.posexplode("failing").alias("rule", "failing")
        )
        .groupBy("stratum", "rule", "failing")
        .agg(*aliased_exprs(gain="sum(if(good, -1, 1))"))
        .withColumn(
            "strictness", F.explode(F.sequence(F.lit(0), F.lit(CALIBRATION_STEPS)))
        )
        .groupBy("stratum", "rule", "strictness")
        .agg(*aliased_exprs(gain="sum(if(failing <= strictness, gain, 0))"))
        .withColumn("best", F.max("gain").over(Window.partitionBy("stratum", "rule")))
    )
    middle = (
        "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY if(best > 0, strictness, 0)))"
    )
    return (
        gains.where("gain = best")
        .groupBy("stratum", "rule")
        .agg(*aliased_exprs(goal=middle))
        .groupBy("stratum")
        .agg(*aliased_exprs(goal="sort_array(collect_list(struct(rule, goal))).goal"))
    )


def _certify_strictness(
    holdout: DataFrame, goals: DataFrame, risk: float, level: float
) -> DataFrame:
    """The last step towards each stratum's goal at which a risk above ``risk`` is ruled out.

    A step rejects all that the one before it does, so p-values only rise along the path, and the
    last step that passes is the one before the first that fails.
    """
    strictness = f"transform(goal, g -> int(g * step DIV {CALIBRATION_STEPS}))"
    rejected = "array_contains(zip_with(failing, strictness, (f, s) -> f <= s), true)"
    evidence = ["strictness", "holdout_good", "holdout_rejected", "p_value"]
    p_value = binomial_cdf(F.col("holdout_rejected"), F.col("holdout_good"), risk)
    return (
        null_safe_lookup(
            holdout.groupBy("stratum", "failing").count(), goals, ["stratum"]
        )
        .where("goal IS NOT NULL")
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(CALIBRATION_STEPS))))
        .withColumn("strictness", F.expr(strictness))
        .groupBy("stratum", "step", "strictness")
        .agg(
            *aliased_exprs(
                holdout_good="sum(count)",
                holdout_rejected=f"sum(if({rejected}, count, 0))",
            )
        )
        .withColumn("p_value", p_value)
        .where(F.col("p_value") <= level)
        .groupBy("stratum")
        .agg(F.max_by(F.struct(*evidence), "step").alias("last"))
        .select("stratum", "last.*")
    )
