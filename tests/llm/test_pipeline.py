from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from ringtrace.llm import queries
from ringtrace.runtime.scratch import materialize
from ringtrace.runtime.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import records, rows, run_queries_concurrently

EMPTY_INPUT_QUERIES = [
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.secret_findings,
    queries.packed_pieces,
    queries.token_length_histogram,
    queries.shard_assignment,
    queries.similar_documents,
    queries.source_mix,
    corpus_pipeline.run,
]


def write_tables(spark, data_dir, corpus: list[tuple], labels: list[tuple]) -> str:
    documents(spark, corpus).write.parquet(f"{data_dir}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_docs = make_documents(generate_text(n, 60) for n in range(200))
    uppercase_docs = make_documents(
        (generate_text(n, 60).upper() for n in range(200, 240)), 200
    )
    duplicate_docs = make_documents([clean_docs[0][1], f"{clean_docs[1][1]} more"], 300)
    # The password is a dummy test value.
    secret_docs = make_documents(
        [f"{generate_text('leak', 60)} password=notarealone"], 400
    )
    labels = [(n, int(n < 200)) for n in range(230)]
    corpus = (
        clean_docs + uppercase_docs + duplicate_docs + secret_docs + EDGE_CASE_DOCUMENTS
    )
    data_dir = write_tables(spark, tmp_path, corpus, labels)

    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    input_dtypes = df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, data_dir))
        stage_outputs.append(records(df))
    filtered, deduplicated, redacted, mixed, packed = stage_outputs

    def count_ids(stage_rows) -> Counter:
        return Counter(row["doc_id"] for row in stage_rows)

    def count_words(stage_rows) -> int:
        return sum(len(split_words(row["text"])) for row in stage_rows)

    retained_ids = Counter([*range(200), 400, 9007, 9008, 9009, 9009, None, -(2**63)])
    assert count_ids(filtered) == retained_ids + Counter(
        [300, 301, 9006, 9008, 9008, 2**63 - 1]
    )
    assert (
        count_ids(deduplicated) == count_ids(redacted) == retained_ids + Counter([9006])
    )
    (changed_row,) = [row for row in redacted if row not in deduplicated]
    assert changed_row["text"].endswith(" [REDACTED]") and changed_row[
        "n_chars"
    ] == len(changed_row["text"])
    assert count_words(mixed) == pytest.approx(1.5 * count_words(redacted), abs=2)
    assert count_ids(piece for piece in packed if piece["start"] == 0) == count_ids(
        mixed
    )
    assert Counter(rows(corpus_pipeline.run(spark, data_dir))) == Counter(rows(df))


def test_empty_tables_produce_empty_results(spark, tmp_path):
    futures = run_queries_concurrently(
        spark, EMPTY_INPUT_QUERIES, write_tables(spark, tmp_path, [], [])
    )
    assert [len(future.result()) for future in futures.values()] == [0] * len(
        EMPTY_INPUT_QUERIES
    )
