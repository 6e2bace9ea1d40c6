from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ringtrace.llm import quality, queries
from ringtrace.runtime.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    make_documents,
    generate_text,
    uses_python_udf,
    split_words,
)
from tests.support import records, rows

LABEL_SCHEMA = "doc_id long, quality int"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def generate_text_with_symbols(seed: object, n_symbols: int) -> str:
    """Generate text with ``n_symbols`` ``#`` characters appended as noise."""
    return f"{generate_text(seed, 50)} {'#' * n_symbols}"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents, quality labels and a calibration fitted on the even document IDs.

    Symbol counts separate the classes in "en" and overlap in the null stratum.
    The "xx" stratum is too small to calibrate.
    """
    rng, docs, labels = random.Random(1), [], []
    doc_specs = [
        *[("en", 1, (0, 5))] * 600,
        *[("en", 0, (60, 90))] * 150,
        *[(None, 1, (0, 60))] * 2000,
        *[(None, 0, (30, 70))] * 2000,
        *[("xx", 1, (0, 5))] * 20,
        *[("xx", 0, (60, 90))] * 20,
    ]
    for doc_id, (lang, label, symbol_range) in enumerate(doc_specs):
        docs.append(
            document(
                doc_id,
                generate_text_with_symbols(doc_id, rng.randint(*symbol_range)),
                lang,
            )
        )
        labels.append((doc_id, label))
    docs = documents(spark, docs)
    labels = create_small_dataframe(spark, labels, LABEL_SCHEMA)
    return docs, labels, quality.calibrate(docs, labels.where("doc_id % 2 = 0"))


def test_metrics_match_reference(spark, labelled):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "<é> ", "\r\n", "A "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(200)]
    corpus = make_documents([*texts, "x " * 20_000]) + EDGE_CASE_DOCUMENTS
    evaluated_df = quality.evaluate_quality(documents(spark, corpus), labelled[2])
    expected = Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text, *_ in corpus
    )
    assert Counter(rows(evaluated_df.select("doc_id", *METRIC_COLUMNS))) == expected
    assert evaluated_df.where("base_failed AND kept").isEmpty() and not uses_python_udf(
        evaluated_df
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (1, 1), (0, 90), (3, 200), (20, 200), (950, 20_000)]
    cdf_col = quality.binomial_cdf(F.col("k"), F.col("n"), 0.05)
    for k, n, actual in rows(
        create_small_dataframe(spark, cases, "k long, n long").select("k", "n", cdf_col)
    ):
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_false_rejection_rate_is_bounded_on_holdout_set(labelled):
    docs_df, labels_df, calibration_df = labelled
    holdout_df = (
        quality.evaluate_quality(docs_df, calibration_df)
        .where("doc_id % 2 = 1")
        .join(labels_df, "doc_id")
    )
    grouped = holdout_df.join(docs_df.select("doc_id", "lang"), "doc_id").groupBy(
        "lang", "quality"
    )
    rejection_rates = {
        (lang, label): rate
        for lang, label, rate in rows(grouped.agg(F.expr("avg(int(NOT kept))")))
    }
    assert (rejection_rates["en", 1], rejection_rates["en", 0]) == (0, 1)
    assert rejection_rates[None, 1] <= 0.05 < 0.15 < rejection_rates[None, 0]
    assert (rejection_rates["xx", 1], rejection_rates["xx", 0]) == (0, 0)


def test_calibration_applies_bonferroni_correction_across_strata(labelled):
    by_stratum = {row["stratum"]: row for row in records(labelled[2])}
    assert set(by_stratum) == {"en", None}
    assert all(row["p_value"] <= 0.05 / 3 for row in by_stratum.values())
    assert 5 / 305 < by_stratum["en"]["cutoffs"]["many_symbols"] < 60 / 360
    assert by_stratum["en"]["cutoffs"]["many_capitals"] is None


def test_calibration_is_unaffected_by_duplicates_and_join_strategy(
    spark, labelled, monkeypatch
):
    docs_df, labels_df, calibration_df = labelled
    monkeypatch.setattr(quality, "MAX_BROADCAST_LABELS", 0)
    train_labels_df = labels_df.where("doc_id % 2 = 0")
    noisy_labels_df = train_labels_df.union(train_labels_df).union(
        create_small_dataframe(spark, [(None, 0), (1, None), (0, 0)], LABEL_SCHEMA)
    )
    recalibrated_df = quality.calibrate(docs_df.union(docs_df), noisy_labels_df)
    assert sorted(rows(recalibrated_df), key=str) == sorted(
        rows(calibration_df), key=str
    )


def test_only_base_rules_apply_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = quality.drop_low_quality(
        docs_df,
        quality.calibrate(docs_df, create_small_dataframe(spark, [], LABEL_SCHEMA)),
    )
    expected = [
        row for row in EDGE_CASE_DOCUMENTS if not compute_expected_metrics(row[1])[-1]
    ]
    assert filtered_df.columns == docs_df.columns
    assert Counter(row[:5] for row in rows(filtered_df)) == Counter(expected)


def test_quality_verdicts_reject_low_quality_and_keep_high_quality(
    spark, sample_tables
):
    labels_df = spark.read.parquet(f"{sample_tables}/labels.parquet")
    evaluated_df = queries.quality_verdicts(spark, sample_tables).where(
        "NOT base_failed"
    )
    by_label = evaluated_df.join(labels_df, "doc_id").groupBy("quality")
    retention_rates = dict(rows(by_label.agg(F.expr("avg(int(kept))"))))
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.6
