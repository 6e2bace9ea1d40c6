"""Exact top-k BM25 search over a sharded inverted index, with block-max WAND pruning.

Shards are built within each input partition, without a shuffle. All shards score with corpus-wide
statistics, so merging their top-k results gives the global top-k. Shards are searched in waves of
increasing size, each using the k-th best scores so far as its initial thresholds. This improves
pruning and keeps the number of candidates per query logarithmic in the number of shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import aliased_exprs
from ringtrace.llm.expressions import array_sum
from ringtrace.llm.kernels import postings, wand
from ringtrace.llm.kernels.words import lengths_to_offsets
from ringtrace.llm.tables import with_prefix_sums
from ringtrace.operators.ordering import top_per_group
from ringtrace.runtime.scratch import materialize, scratch_path, scratch_scope
from ringtrace.runtime.session import get_parallelism

SHARD_SCHEMA = """
    doc_ids array<long>, doc_lengths array<long>, terms array<string>, list_lengths array<long>,
    posting_docs binary, posting_counts binary
"""
HITS_SCHEMA = "query_id long, rank int, doc_id long, score double"
HIT_ORDER = "score DESC, doc_id NULLS LAST"
SHARD_POSTINGS = 2_500_000
BLOCK_TERMS = 2_000_000
WAVE_GROWTH = 8


@dataclass(frozen=True)
class SearchIndex:
    """A Parquet table of index shards (``SHARD_SCHEMA``) with corpus-wide statistics."""

    shards: DataFrame
    n_docs: int
    mean_length: float

    def idf(self) -> DataFrame:
        """Return (term, idf), where idf = ln(1 + (N - n + 0.5) / (n + 0.5)) is always positive."""
        doc_freq = F.sum("list_lengths")
        idf_expr = F.log1p((self.n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        term_stats = self.shards.select(F.inline(F.arrays_zip("terms", "list_lengths")))
        return term_stats.groupBy(F.col("terms").alias("term")).agg(
            idf_expr.alias("idf")
        )


def build_index(docs: DataFrame, path: str | None = None) -> SearchIndex:
    """Build an index from (doc_id, text) rows. Pass a new ``path`` to persist it across runs.

    Terms are lowercased runs of letters and digits. Every row is a document, including duplicates
    and rows with a null ID. Null or empty texts count toward the statistics but never match.
    """
    spark = docs.sparkSession
    path = path or scratch_path(spark, "index")
    kernel = partial(postings.build_shards, shard_size=SHARD_POSTINGS)
    shards = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        kernel, SHARD_SCHEMA
    )
    # Each row holds an entire shard, so the writer must check the page size after every row.
    shards.write.option("parquet.page.size.row.check.min", 1).parquet(
        path, compression="zstd"
    )
    return open_index(spark.read.schema(SHARD_SCHEMA).parquet(path))


def open_index(shards: DataFrame) -> SearchIndex:
    """Create an index from shards read from one or more ``build_index`` output paths."""
    n_docs, n_terms = shards.agg(
        F.sum(F.size("doc_lengths")), F.sum(array_sum(F.col("doc_lengths")))
    ).first()
    return SearchIndex(shards, n_docs or 0, n_terms / n_docs if n_terms else 1.0)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top ``k`` documents per (query_id, text) query as ``HITS_SCHEMA``, ranked from 1.

    Query terms are deduplicated. Rows with the same ``query_id``, including null, form one query.
    Only documents containing a query term match, so a query may have fewer than ``k`` hits or
    none. Ties are broken by ``doc_id``, nulls last.

    Queries are broadcast in blocks of ``BLOCK_TERMS`` terms, exceeded by at most one query's terms.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    path = scratch_path(spark, "hits")
    spark.createDataFrame([], HITS_SCHEMA).limit(0).write.parquet(path)
    with scratch_scope(spark):
        query_blocks = _build_query_blocks(index, queries)
        last_block_id = query_blocks.agg(F.coalesce(F.max("block"), F.lit(-1))).first()[
            0
        ]
        for block_id in range(last_block_id + 1):
            block = query_blocks.where(f"block = {block_id}").toArrow()
            if len(block):
                _search_block(index, block, k, k1, b).write.mode("append").parquet(path)
    return spark.read.schema(HITS_SCHEMA).parquet(path)


def _build_query_blocks(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return (query_id, terms, idf, block) for queries with at least one indexed term."""
    terms = (
        queries.select(F.col("query_id").cast("long"), "text")
        .mapInArrow(postings.list_terms, "query_id long, terms array<string>")
        .select("query_id", F.explode("terms").alias("term"))
        .join(materialize(index.idf()), "term")
    )
    query_terms = materialize(
        terms.groupBy("query_id").agg(
            *aliased_exprs(all="collect_set(struct(term, idf))")
        )
    )
    with_offsets = with_prefix_sums(query_terms, ["query_id"], before=F.size("all"))
    block_expr = f"before DIV {BLOCK_TERMS} AS block"
    return materialize(
        with_offsets.selectExpr(
            "query_id", "all.term AS terms", "all.idf AS idf", block_expr
        )
    )


def _search_block(
    index: SearchIndex, block: pa.Table, k: int, k1: float, b: float
) -> DataFrame:
    spark = index.shards.sparkSession
    queries_bc = spark.sparkContext.broadcast(tuple(_encoded(block)))
    kernel = partial(wand.search_shards, k=k, mean_length=index.mean_length, k1=k1, b=b)
    thresholds, top_hits = np.zeros(len(block)), None
    for shards in _iter_shard_waves(index.shards):
        if top_hits is not None:
            kth_hits = top_hits.where(f"rank = {k}").toArrow()
            thresholds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
        thresholds_bc = spark.sparkContext.broadcast(thresholds)
        hits = shards.mapInArrow(
            partial(kernel, block=queries_bc, thresholds=thresholds_bc),
            "query long, doc_id long, score double",
        )
        hits = hits if top_hits is None else hits.unionByName(top_hits.drop("rank"))
        top_hits = materialize(top_per_group(hits, ["query"], HIT_ORDER, k, "rank"))
        thresholds_bc.destroy()
    queries_bc.destroy()
    query_ids = pa.table(
        {"query": np.arange(len(block)), "query_id": block["query_id"]}
    )
    hits_with_ids = top_hits.join(spark.createDataFrame(query_ids), "query")
    return hits_with_ids.select("query_id", "rank", "doc_id", "score")


def _encoded(block: pa.Table) -> wand.QueryBlock:
    terms = pc.list_flatten(block["terms"]).combine_chunks().dictionary_encode()
    term_ids = terms.indices.to_numpy()
    idf = np.empty(len(terms.dictionary))
    idf[term_ids] = pc.list_flatten(block["idf"]).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(block["terms"]).to_numpy())
    return wand.QueryBlock(terms.dictionary, idf, term_ids, offsets)


def _iter_shard_waves(shards: DataFrame) -> Iterator[DataFrame]:
    """Read the index files in batches of increasing size, starting at the cluster's parallelism."""
    spark = shards.sparkSession
    files = sorted(shards.inputFiles())
    wave_size = get_parallelism(spark)
    while files:
        wave_size = wave_size if len(files) >= 2 * wave_size else len(files)
        yield spark.read.schema(SHARD_SCHEMA).parquet(*files[:wave_size])
        files = files[wave_size:]
        wave_size = wave_size * WAVE_GROWTH
