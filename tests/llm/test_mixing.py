from __future__ import annotations

from collections import Counter
from itertools import cycle

import pytest

from ringtrace.llm import queries
from ringtrace.llm.mixing import apply_mix_plan, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    generate_text,
    split_words,
)
from tests.support import records, rows

SOURCES = ["hot"] * 6 + ["B", "a", "\uffff", "😀"]
CORPUS = [
    document(n, generate_text(n, n % 50), source=SOURCES[n % 10]) for n in range(400)
] + EDGE_CASE_DOCUMENTS


def compute_source_sizes(corpus: list[tuple]) -> Counter:
    sizes = Counter()
    for _, text, _, source, *_ in corpus:
        sizes[source] += len(split_words(text))
    return sizes


def compute_expected_targets(
    sizes: Counter, weights: dict, volume: float, max_epochs: int
) -> dict:
    targets = {source: 0 for source in sizes if not weights.get(source)}
    caps = {source: max_epochs * size for source, size in sizes.items()}
    while unallocated := [source for source in sizes if source not in targets]:
        scale = (volume * sizes.total() - sum(targets.values())) / sum(
            map(weights.get, unallocated)
        )
        capped = {
            source: caps[source]
            for source in unallocated
            if scale * weights[source] > caps[source]
        }
        targets |= capped or {source: scale * weights[source] for source in unallocated}
    return targets


def assign_round_robin_weights(sizes: Counter) -> dict:
    return dict(
        zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle((3, 1, 2)))
    )


def assert_exact_budgets(
    plan_df, corpus: list[tuple], targets: dict, max_epochs: int
) -> None:
    sampled_words = Counter()
    truncated_counts = Counter()
    sizes = compute_source_sizes(corpus)
    plan_rows = records(plan_df)
    expected = Counter((row[0], len(split_words(row[1]))) for row in corpus)
    assert Counter((row["doc_id"], row["size"]) for row in plan_rows) == expected
    for row in plan_rows:
        source = row["source"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert 0 <= row["taken"] <= max_epochs * row["size"]
        sampled_words[source] += row["taken"]
        truncated_counts[source] += bool(row["size"] and row["taken"] % row["size"])
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(truncated_counts.values()) <= 1


@pytest.mark.parametrize("volume, max_epochs", [(1.5, 2), (0.1, 1), (9.0, 3)])
def test_plan_meets_word_budgets_exactly(spark, volume, max_epochs):
    sizes = compute_source_sizes(CORPUS)
    plan_df = plan_mix(documents(spark, CORPUS), (3, 1, 2), volume, max_epochs)
    targets = compute_expected_targets(
        sizes, assign_round_robin_weights(sizes), volume, max_epochs
    )
    assert_exact_budgets(plan_df, CORPUS, targets, max_epochs)


def test_applied_mix_matches_planned_word_counts(spark):
    docs_df = documents(spark, CORPUS)
    weights = {"hot": 1, "a": 0.7, None: 0.05, "absent": 9}
    plan_df = plan_mix(docs_df, weights, 0.1, 3)
    targets = compute_expected_targets(compute_source_sizes(CORPUS), weights, 0.1, 3)
    assert_exact_budgets(plan_df, CORPUS, targets, 3)
    mixed_df = apply_mix_plan(docs_df, plan_df)
    sampled_rows = rows(mixed_df)
    text_by_id = {row[0]: row[1] for row in CORPUS}
    assert mixed_df.columns == docs_df.columns
    assert compute_source_sizes(sampled_rows) == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert all(
        f"{text_by_id[row[0]]} ".startswith(f"{row[1]} ") for row in sampled_rows
    )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    def collect_plan(partitions: int, seed: int) -> Counter:
        return Counter(
            rows(plan_mix(documents(spark, CORPUS, partitions), [1], 0.1, seed=seed))
        )

    assert collect_plan(1, seed=0) == collect_plan(7, seed=0) != collect_plan(1, seed=1)


def test_source_mix_meets_budgets_on_sample_data(spark, sample_tables):
    corpus = rows(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    targets = compute_expected_targets(
        compute_source_sizes(corpus),
        assign_round_robin_weights(compute_source_sizes(corpus)),
        1.5,
        2,
    )
    assert_exact_budgets(queries.source_mix(spark, sample_tables), corpus, targets, 2)
