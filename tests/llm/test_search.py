from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex

from ringtrace.llm import queries, search
from ringtrace.llm.kernels import postings, wand
from ringtrace.runtime.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, make_documents
from tests.support import rows

QUERY_SCHEMA = "query_id long, text string"


def extract_terms(text: str | None) -> list[str]:
    return regex.findall(
        r"[\p{L}\p{M}\p{N}]+", "".join(c.lower()[0] for c in text or "")
    )


def brute_force_search(corpus: list[tuple], query_rows: list[tuple], k: int) -> dict:
    term_freqs = [Counter(extract_terms(row[1])) for row in corpus]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    idf = {
        term: math.log1p((len(corpus) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    doc_lengths = np.array([tf.total() for tf in term_freqs])
    norms = 1.2 * (0.25 + 0.75 * doc_lengths / doc_lengths.mean())
    query_terms = defaultdict(set)
    hits = {}
    for query_id, text in query_rows:
        query_terms[query_id].update(extract_terms(text))
    for query_id, terms in query_terms.items():
        scores = [
            math.fsum(idf[t] * 2.2 * tf[t] / (tf[t] + norm) for t in terms & tf.keys())
            for tf, norm in zip(term_freqs, norms)
        ]
        ranked = sorted(
            (-s, r[0] is None, r[0] or 0, r[0]) for s, r in zip(scores, corpus) if s
        )
        for rank, (neg_score, *_, doc_id) in enumerate(ranked[:k], 1):
            hits[query_id, rank] = (doc_id, pytest.approx(-neg_score, rel=1e-6))
    return hits


def collect_hits(hits_df) -> dict:
    return {
        (query_id, rank): (doc_id, score)
        for query_id, rank, doc_id, score in rows(hits_df)
    }


def generate_zipf_texts(n_texts: int, max_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = [f"W{n}" for n in range(1, 1500)]
    weights = [1 / n for n in range(1, 1500)]
    lengths = (rng.randint(1, max_words) for _ in range(n_texts))
    return [", ".join(rng.choices(vocabulary, weights, k=length)) for length in lengths]


@pytest.mark.parametrize(
    "k, partitions, block_terms", [(1, 1, 10**6), (5, 40, 1500), (2000, 3, 10**6)]
)
def test_top_k_matches_brute_force_regardless_of_sharding(
    spark, monkeypatch, k, partitions, block_terms
):
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    texts = generate_zipf_texts(900, 120, seed=10)
    corpus = make_documents(texts + texts[:1] * 40 + ["w1"] * 20) + EDGE_CASE_DOCUMENTS
    query_rows = [
        *enumerate([*texts[:30], *generate_zipf_texts(30, 3, seed=11), "w1", "unknown"])
    ]
    query_rows += [row[:2] for row in EDGE_CASE_DOCUMENTS if row[0] != 9007]
    index = search.build_index(documents(spark, corpus, partitions))
    hits_df = search.search(
        index, create_small_dataframe(spark, query_rows, QUERY_SCHEMA), k
    )
    assert collect_hits(hits_df) == brute_force_search(corpus, query_rows, k)


def test_persisted_indexes_merge_with_global_statistics(spark, tmp_path):
    corpus = make_documents(generate_zipf_texts(60, 30, seed=12))
    paths = [str(tmp_path / name) for name in "ab"]
    search.build_index(documents(spark, corpus[:50]), paths[0])
    search.build_index(documents(spark, corpus[50:]), paths[1])
    index = search.open_index(spark.read.parquet(*paths))
    query_rows = [(1, "w2 w9 w30")]
    hits_df = search.search(
        index, create_small_dataframe(spark, query_rows, QUERY_SCHEMA)
    )
    assert collect_hits(hits_df) == brute_force_search(corpus, query_rows, 10)


def test_documents_without_terms_never_match(spark):
    corpus = make_documents([None, "", "?!", "found"])
    index = search.build_index(documents(spark, corpus).repartitionByRange(4, "doc_id"))
    hits_df = search.search(
        index, create_small_dataframe(spark, [(1, "found ?!")], QUERY_SCHEMA)
    )
    assert [row[:3] for row in rows(hits_df)] == [(1, 1, 3)]


def test_wand_prunes_most_candidates_before_full_scoring(monkeypatch):
    texts = generate_zipf_texts(3000, 120, seed=13)
    batch = pa.record_batch({"doc_id": range(3000), "text": texts})
    (shard_batch,) = postings.build_shards([batch], 10**7)
    terms = pa.array(["w1", "w2", "w3", "w400"])
    idf = np.array([0.1, 0.2, 0.3, 4.0])
    block = wand.QueryBlock(terms, idf, np.arange(4), np.array([0, 4]))
    shard = wand.Shard(shard_batch.to_struct_array()[0], block, 60.0, 1.2, 0.75)
    scored_docs = []
    original_complete = shard._complete
    monkeypatch.setattr(
        shard,
        "_complete",
        lambda *args: scored_docs.extend(args[2]) or original_complete(*args),
    )
    top_docs, _ = shard.search(block.codes, 5, 0.0)
    assert len(scored_docs) < 100
    assert top_docs.tolist() == shard.search(block.codes, 3000, 0.0)[0][:5].tolist()


def test_similar_documents_query_matches_brute_force(spark, sample_tables):
    corpus = rows(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    query_rows = [row[:2] for row in corpus if row[0] % 50 == 0]
    hits_df = queries.similar_documents(spark, sample_tables)
    assert collect_hits(hits_df) == brute_force_search(corpus, query_rows, 10)
