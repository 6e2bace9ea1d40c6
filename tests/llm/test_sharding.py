from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import product

import pyarrow.parquet as pq

from ringtrace.llm import queries
from ringtrace.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, documents, generate_text
from tests.support import records


def group_by_shard(assignment_df) -> dict[int, list[dict]]:
    shards = defaultdict(list)
    for row in records(assignment_df.orderBy("shard", "slot")):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def compute_skew_ratio(shards: dict[int, list[dict]]) -> float:
    sizes = [sum(row["size"] for row in shard) for shard in shards.values()]
    return max(sizes) / min(sizes)


def test_splits_on_widest_dimension(spark):
    combinations = list(product(["de", "en"], ["books", "web"], [10, 20]))
    corpus = [(n, generate_text(n, 5), *combinations[n % 8]) for n in range(160)]
    shards = group_by_shard(assign_shards(documents(spark, corpus), n_shards=8))
    assert (
        sorted(len({row["doc_id"] % 8 for row in shard}) for shard in shards.values())
        == [1] * 8
    )


def test_shards_are_balanced_despite_source_skew_and_duplicate_rows(spark):
    corpus = [
        document(n, generate_text(n, 5 + n % 9), source=str(min(n % 9, 3)))
        for n in range(600)
    ]
    corpus += [document(7000, generate_text("flood", 9))] * 600
    total_bytes = sum(len(row[1]) + 1 for row in corpus)
    shards = group_by_shard(
        assign_shards(documents(spark, corpus), target_bytes=total_bytes // 5 + 1)
    )
    assert list(shards) == list(range(5)) and compute_skew_ratio(shards) < 1.02


def test_edge_case_rows_are_written_once_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    assignment_df = assign_shards(docs_df, n_shards=2)
    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    written_rows = []
    for shard, assigned_rows in group_by_shard(assignment_df).items():
        (shard_path,) = (tmp_path / "shards" / f"shard_={shard}").glob("*.parquet")
        for row, expected in zip(
            pq.ParquetFile(shard_path).read().to_pylist(), assigned_rows, strict=True
        ):
            text_bytes = (row["text"] or "").encode()
            assert list(row) == docs_df.columns and row["doc_id"] == expected["doc_id"]
            assert (len(text_bytes) + 1, zlib.crc32(text_bytes)) == (
                expected["size"],
                expected["text_crc32"],
            )
            written_rows.append(tuple(row.values())[:5])
    assert Counter(written_rows) == Counter(EDGE_CASE_DOCUMENTS)
    assert group_by_shard(
        assign_shards(docs_df.repartition(5), n_shards=2)
    ) == group_by_shard(assignment_df)


def test_shard_assignment_balances_eight_shards_and_colocates_duplicates(
    spark, sample_tables
):
    shards = group_by_shard(queries.shard_assignment(spark, sample_tables))
    assigned_rows = [row for shard in shards.values() for row in shard]
    assert (
        len(assigned_rows)
        == spark.read.parquet(f"{sample_tables}/documents.parquet").count()
    )
    assert list(shards) == list(range(8)) and compute_skew_ratio(shards) < 1.15
    checksum_shard_pairs = {(row["text_crc32"], row["shard"]) for row in assigned_rows}
    assert len(checksum_shard_pairs) == len(dict(checksum_shard_pairs))
