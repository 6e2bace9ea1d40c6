from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ringtrace.llm import near_duplicates
from ringtrace.llm.kernels import minhash
from ringtrace.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_documents,
    generate_text,
)
from tests.support import rows


def shingles_of(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicate_groups(corpus: list[tuple]) -> Counter:
    shingle_sets = [shingles_of(row[1]) for row in corpus]
    groups = [{i} for i in range(len(corpus))]
    for a, b in combinations(range(len(corpus)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    component_ids = [
        min({corpus[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    assignments = zip((row[0] for row in corpus), map(len, shingle_sets), component_ids)
    return Counter(
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, n_shingles, component_id in assignments
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text(rng.random(), 1)
    return " ".join(words)


def test_matches_brute_force_on_edge_cases_and_threshold_boundary(spark):
    words = generate_text("edge", 104).split()
    texts = [
        " ".join(word_slice)
        for word_slice in (words, words[:79], words[26:], words[:4], words[:5])
    ]
    corpus = make_documents([*texts, "É x", "é x"]) + EDGE_CASE_DOCUMENTS
    actual = Counter(rows(find_near_duplicates(documents(spark, corpus))))
    assert actual == brute_force_duplicate_groups(corpus)
    assert {(1, 75, 0, False), (2, 74, 2, True)} <= set(actual)


def test_finds_all_duplicates_when_bucket_hub_is_dissimilar(spark, monkeypatch):
    """With all documents in one LSH bucket, later star rounds must find nearly every edge."""

    def build_single_star(nodes_df):
        members_df = nodes_df.where("buckets IS NOT NULL").selectExpr(
            "0L AS bucket", "node AS dst"
        )
        return members_df.selectExpr("*", f"{members_df.first().dst}L AS src").where(
            "src != dst"
        )

    monkeypatch.setattr(near_duplicates, "_stars", build_single_star)
    monkeypatch.setattr(near_duplicates, "HUB_GROWTH", 3)
    rng = random.Random(3)
    base_text = generate_text("base", 120)
    chain_words = generate_text("chain", 400).split()
    variants = [
        apply_random_edits(base_text, rng.randint(1, 4), rng) for _ in range(80)
    ]
    corpus = make_documents(
        variants + [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    )
    actual = Counter(rows(find_near_duplicates(documents(spark, corpus))))
    assert actual == brute_force_duplicate_groups(corpus)


def test_comparison_count_is_bounded_for_duplicates_and_boilerplate(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    rng = random.Random(4)
    base_text = generate_text("base", 100)
    boilerplate = generate_text("boilerplate", 80)
    texts = [base_text] * 500 + [
        apply_random_edits(base_text, 1, rng) for _ in range(500)
    ]
    texts += [f"{boilerplate} {generate_text(n, 20)}" for n in range(500)]
    groups_df = find_near_duplicates(documents(spark, make_documents(texts)))
    assert sorted(rows(groups_df.select("component_id"))) == [(0,)] * 1000 + [
        *zip(range(1000, 1500))
    ]
    assert sum(pair_counts) < 25 * 1000


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_ids = [
        9001,
        9002,
        9003,
        9004,
        9006,
        9007,
        9008,
        9009,
        9009,
        None,
        None,
        -(2**63),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[0] for row in rows(deduplicated_df)) == Counter(expected_ids)


@pytest.mark.parametrize("n_words", [12, 60, 2000])
def test_densified_signatures_estimate_jaccard_similarity(n_words):
    ranks, errors = minhash.probe_ranks(200), []
    for seed in range(60):
        words = generate_text(seed, n_words).split()
        texts = [" ".join(words), " ".join(words[: n_words * 5 // 6])]
        full_signature, prefix_signature = minhash.compute_signatures(
            minhash.hash_shingles(pa.array(texts), 5), ranks
        )
        assert minhash.EMPTY_BIN not in full_signature
        full_shingles, prefix_shingles = map(shingles_of, texts)
        errors.append(
            np.mean(full_signature == prefix_signature)
            - len(prefix_shingles) / len(full_shingles)
        )
    assert abs(np.mean(errors)) < 0.02
