from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from ringtrace.llm import queries, token_counts
from ringtrace.llm.kernels.packing import OpenWindows, DocumentChunk, pack
from ringtrace.llm.packing import pack_documents, explode_chunks
from ringtrace.llm.vocabulary import Vocabulary, load_word_vocabulary
from ringtrace.runtime.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    make_documents,
    generate_text,
)
from tests.support import records, rows

load_cached_tokenizer = cache(Tokenizer.from_file)


def get_token_ids(text: str | None, vocabulary: Vocabulary | None = None) -> list[int]:
    tokenizer = load_cached_tokenizer((vocabulary or load_word_vocabulary()).path)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_piece(doc_id: int, size: int) -> DocumentChunk:
    return DocumentChunk(doc_id, doc_id, size, 0, np.full(size, doc_id))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    symbols = [*"aB'sé1.😀Σ \n\u00a0\u0301\u0085", "'ll", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(symbols, k=rng.randrange(60))) for _ in range(150)
    ]
    return (
        make_documents(random_texts + [generate_text(n, n) for n in range(100)])
        + EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_token_counts_match_full_text_tokenization(spark, corpus, by_word):
    byte_vocabulary = Vocabulary(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    vocabulary = load_word_vocabulary() if by_word else byte_vocabulary
    counts_df = token_counts.count_tokens(documents(spark, corpus), vocabulary)
    assert Counter(rows(counts_df)) == Counter(
        (r[0], len(get_token_ids(r[1], vocabulary))) for r in corpus
    )


def test_computes_truncated_totals_and_quantiles_from_histogram(spark):
    lengths = sorted([0, 0, 10**6, *random.Random(7).choices(range(40), k=97)])
    histogram_df = token_counts.length_histogram(
        create_small_dataframe(spark, zip(lengths), "n_tokens long")
    )
    limits = [0, 1, 17, 500, 10**6, 10**7]
    percentiles = [0, 7, 50, 99, 100]
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    assert sorted(rows(token_counts.truncated_totals(histogram_df, limits))) == [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]
    quantiles_df = token_counts.length_quantiles(
        histogram_df, [p / 100 for p in percentiles]
    )
    assert sorted(rows(quantiles_df)) == [
        (p / 100, lengths[max(p - 1, 0)]) for p in percentiles
    ]


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(8)
    open_windows = OpenWindows(20)

    def compute_sum_of_squares(level: int, size: int) -> int:
        counts = Counter(
            {fill: len(windows) for fill, windows in enumerate(open_windows.windows)}
        )
        counts.update({level: -1, level + size: 1})
        return sum(counts[fill] ** 2 for fill in range(1, 20))

    for doc_id in range(500):
        size = rng.randint(1, 20)
        candidate_levels = [
            level
            for level in range(21 - size)
            if level == 0 or open_windows.windows[level]
        ]
        expected_level = min(
            candidate_levels,
            key=lambda level: (compute_sum_of_squares(level, size), -level),
        )
        assert open_windows.best_level(size) == expected_level
        open_windows.place(make_piece(doc_id, size))


def test_documents_are_split_only_to_meet_padding_limit():
    chunks = [make_piece(doc_id, 60) for doc_id in range(300)]
    assert [len(window) for window in pack(chunks, 100, max_padding=math.inf)] == [
        1
    ] * 300
    for max_padding in (0.2, 0.0):
        lengths = [
            sum(len(chunk.ids) for chunk in window)
            for window in pack(chunks, 100, max_padding)
        ]
        assert (sum(lengths), max(lengths), len(lengths)) == (
            18_000,
            100,
            round(180 * (1 + max_padding)),
        )


def test_packing_round_trips_every_document(spark, corpus):
    def pack_corpus(num_partitions: int):
        docs_df = documents(spark, corpus, num_partitions)
        return pack_documents(
            docs_df, load_word_vocabulary(), 96, pad_id=7, lane_documents=60
        )

    token_ids_by_doc = defaultdict(list)
    for chunk in records(explode_chunks(pack_corpus(3)).orderBy("start")):
        ids = token_ids_by_doc[chunk["doc_id"], chunk["row_id"], chunk["doc_tokens"]]
        assert len(ids) == chunk["start"]
        ids += np.frombuffer(chunk["ids"], "<u4").tolist()
    assert all(len(ids) == key[2] for key, ids in token_ids_by_doc.items())
    restored = Counter((key[0], *ids) for key, ids in token_ids_by_doc.items())
    assert restored == Counter(
        (doc_id, *get_token_ids(text), 1) for doc_id, text, *_ in corpus
    )

    sequences = sorted(rows(pack_corpus(3)))
    assert sequences == sorted(rows(pack_corpus(7)))
    for _, num_tokens, ids, _ in sequences:
        padding = 0 if num_tokens.bit_count() == 1 else 96 - num_tokens
        assert np.frombuffer(ids, "<u4")[num_tokens:].tolist() == [7] * padding


def test_duplicate_rows_are_distributed_across_lanes(spark):
    docs_df = documents(spark, [document(1, "same")] * 400, partitions=16)
    chunks_df = explode_chunks(
        pack_documents(docs_df, load_word_vocabulary(), 8, lane_documents=50)
    )
    rows_per_lane = Counter(
        row_id >> 32 for (row_id,) in rows(chunks_df.select("row_id").distinct())
    )
    assert rows_per_lane.total() == 400 and max(rows_per_lane.values()) <= 200


def test_queries_match_reference_tokenizer(spark, sample_tables):
    doc_rows = rows(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    token_ids_by_doc = {
        doc_id: np.array([*get_token_ids(text), 1], "<u4")
        for doc_id, text, *_ in doc_rows
    }
    lengths = np.array([len(ids) - 1 for ids in token_ids_by_doc.values()])
    histogram = records(queries.token_length_histogram(spark, sample_tables))
    assert {row["n_tokens"]: row["n_docs"] for row in histogram} == Counter(
        lengths.tolist()
    )
    for row in histogram:
        assert row["truncated_tokens"] == np.minimum(lengths, row["n_tokens"]).sum()
        assert row["cumulative_share"] == np.mean(lengths <= row["n_tokens"])

    seq_lengths = Counter()
    for chunk in records(queries.packed_pieces(spark, sample_tables).orderBy("offset")):
        expected_ids = token_ids_by_doc[chunk["doc_id"]][chunk["start"] :][
            : chunk["length"]
        ]
        assert (chunk["ids_crc32"], chunk["offset"]) == (
            zlib.crc32(expected_ids),
            seq_lengths[chunk["sequence_id"]],
        )
        seq_lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        max(seq_lengths.values()) == 2048 and seq_lengths.total() == (lengths + 1).sum()
    )
    assert 2048 * len(seq_lengths) <= 1.01 * seq_lengths.total()
