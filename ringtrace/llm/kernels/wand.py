"""Block-max WAND (Broder et al., 2003; Ding and Suel, 2011) on a single shard.

The pruning rules follow the papers. Advancing cursors one document at a time would be too slow in
Python, so each rule is vectorized over all of the shard's candidates instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from ringtrace.llm.kernels.postings import POSTING_TYPE
from ringtrace.llm.kernels.words import lengths_to_offsets, spans

BLOCK_DOCS = 32
# Block skipping pays off for posting lists that cover more than this fraction of the shard.
LONG_LIST_SHARE = 1 / 10
# Quantize term scores to this step so that sums are exact and identical documents tie in any shard.
SCORE_STEP = 2.0**-30


class QueryBlock(NamedTuple):
    """A batch of queries. Query ``i`` uses ``terms`` at ``codes[offsets[i]:offsets[i + 1]]``."""

    terms: pa.Array
    idf: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


class Shard:
    """A shard's posting lists for a batch of queries, with BM25 scores and their upper bounds."""

    def __init__(
        self, row, queries: QueryBlock, mean_length: float, k1: float, b: float
    ):
        self.doc_ids = row["doc_ids"].values
        self.tie_order = pc.rank(self.doc_ids, tiebreaker="first").to_numpy()
        self.width = -(-len(self.doc_ids) // BLOCK_DOCS) * BLOCK_DOCS

        all_lengths = np.r_[row["list_lengths"].values.to_numpy(), 0]
        term_indices = (
            pc.index_in(queries.terms, row["terms"].values).fill_null(-1).to_numpy()
        )
        matched_terms = np.flatnonzero(term_indices >= 0)
        self.list_of_term = np.where(
            term_indices >= 0, np.cumsum(term_indices >= 0) - 1, -1
        )
        lengths = all_lengths[term_indices[matched_terms]]
        positions = spans(
            lengths_to_offsets(all_lengths)[term_indices[matched_terms]], lengths
        )
        docs = np.frombuffer(row["posting_docs"].as_buffer(), POSTING_TYPE)[positions]
        term_freqs = np.frombuffer(row["posting_counts"].as_buffer(), POSTING_TYPE)[
            positions
        ]

        length_norms = k1 * (
            1 - b + b * row["doc_lengths"].values.to_numpy() / mean_length
        )
        scores = term_freqs / (length_norms[docs] + term_freqs)
        scores *= np.repeat(
            queries.idf[matched_terms] * ((k1 + 1) / SCORE_STEP), lengths
        )
        np.ceil(scores, out=scores)
        scores *= SCORE_STEP
        self._lay_out(docs, scores, lengths)

    def _lay_out(
        self, docs: np.ndarray, scores: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Pack short lists for full scans; give long ones random access and per-block maxima."""
        offsets = lengths_to_offsets(lengths)
        is_long = lengths > LONG_LIST_SHARE * self.width
        self.list_max = np.maximum.reduceat(scores, offsets[:-1])
        self.long_row = np.where(is_long, np.cumsum(is_long) - 1, -1)
        self.long_scores = np.zeros((is_long.sum(), self.width))
        self.short_docs, self.short_scores = np.empty((2, len(lengths)), object)
        for list_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
            if is_long[list_idx]:
                self.long_scores[self.long_row[list_idx], docs[start:end]] = scores[
                    start:end
                ]
            else:
                self.short_docs[list_idx] = docs[start:end].tobytes()
                self.short_scores[list_idx] = scores[start:end].tobytes()
        blocks = self.long_scores.reshape(-1, self.width // BLOCK_DOCS, BLOCK_DOCS)
        self.block_max = blocks.max(axis=2)

    def search(
        self, terms: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents and scores at or above ``threshold``, highest first."""
        top_docs = np.empty(0, np.int64)
        top_scores = np.empty(0)
        list_ids = self.list_of_term[terms]
        list_ids = list_ids[list_ids >= 0]
        if not len(list_ids) or self.list_max[list_ids].sum() < threshold:
            return top_docs, top_scores
        is_long = self.long_row[list_ids] >= 0
        partial_scores = self._read(list_ids[~is_long])
        long_lists = list_ids[is_long]
        long_lists = long_lists[self.list_max[long_lists].argsort()]
        rows = self.long_row[long_lists]
        if not threshold and k < self.width:
            seed_docs = partial_scores.argpartition(-k)[-k:]
            threshold = self._complete(partial_scores, rows, seed_docs).min()

        # Defer lists whose max scores sum to less than the threshold: they can't produce a pivot.
        n_deferred = np.searchsorted(self.list_max[long_lists].cumsum(), threshold)
        deferred_rows = rows[:n_deferred]
        for row in rows[n_deferred:]:
            partial_scores += self.long_scores[row]

        # A pivot must reach the threshold once its block maxima from the deferred lists are added.
        deferred_max = self.block_max[deferred_rows].sum(axis=0)
        upper_bounds = (
            partial_scores.reshape(-1, BLOCK_DOCS) + deferred_max[:, None]
        ).ravel()
        pivots = np.flatnonzero(upper_bounds >= max(threshold, SCORE_STEP))
        pivots = pivots[(-upper_bounds[pivots]).argsort()]
        step = 4 * k
        while len(pivots):
            top_docs = np.concatenate([top_docs, pivots[:step]])
            scores = np.concatenate(
                [
                    top_scores,
                    self._complete(partial_scores, deferred_rows, pivots[:step]),
                ]
            )
            selected = np.flatnonzero(scores >= threshold)
            selected = selected[
                np.lexsort((self.tie_order[top_docs[selected]], -scores[selected]))[:k]
            ]
            top_docs = top_docs[selected]
            top_scores = scores[selected]
            if len(top_docs) == k:
                threshold = top_scores[-1]
            pivots, step = pivots[step:], 16 * step
            pivots = pivots[upper_bounds[pivots] >= threshold]
        return top_docs, top_scores

    def _read(self, short_lists: np.ndarray) -> np.ndarray:
        docs = np.frombuffer(
            b"".join(self.short_docs[short_lists].tolist()), POSTING_TYPE
        )
        scores = np.frombuffer(b"".join(self.short_scores[short_lists].tolist()))
        return np.bincount(docs, scores, self.width).astype(np.float64, copy=False)

    def _complete(
        self, partial_scores: np.ndarray, rows: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Return the full scores of ``docs`` by adding the long posting lists in ``rows``."""
        return partial_scores[docs] + self.long_scores.take(
            rows[:, None] * self.width + docs
        ).sum(axis=0)


def search_shards(
    batches: Iterable[pa.RecordBatch],
    block: Broadcast,
    thresholds: Broadcast,
    k: int,
    **weighting,
) -> Iterator[pa.RecordBatch]:
    """Yield (query, doc_id, score) for each shard's top documents that meet the query's threshold.

    ``block`` holds the fields of a ``QueryBlock``; ``thresholds`` holds one threshold per query.
    """
    queries = QueryBlock(*block.value)
    min_scores = thresholds.value.copy()
    for row in (row for batch in batches for row in batch.to_struct_array()):
        yield _search_shard(Shard(row, queries, **weighting), queries, min_scores, k)


def _search_shard(
    shard: Shard, queries: QueryBlock, min_scores: np.ndarray, k: int
) -> pa.RecordBatch:
    results = []
    for query, (start, end) in enumerate(pairwise(queries.offsets)):
        docs, scores = shard.search(queries.codes[start:end], k, min_scores[query])
        results.append((np.full(len(docs), query), docs, scores))
        if len(docs) == k:
            min_scores[query] = scores[-1]
    query, docs, scores = map(np.concatenate, zip(*results))
    return pa.record_batch(
        {"query": query, "doc_id": shard.doc_ids.take(docs), "score": scores}
    )
