"""Nearest-neighbor search over the account embeddings in one size-bounded cell."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringtrace.kernels.arrays import index_in, to_matrix, to_vector
from ringtrace.kernels.network import Network, embed, input_width

_CHUNK_ROWS = 1024
_TIE_BREAK_EPSILON = 2e-9


class CellSplitConfig(NamedTuple):
    """Cell size limit, maximum pivots per cell, and replication factor for each remaining level."""

    max_accounts: int
    max_pivots: int
    copies: Sequence[int]


def assign_to_pivots(
    members: pa.Table, pivots: pa.Table, network: Network, num_replicas: int
) -> pa.Table:
    """Assign each member to the ``cells`` of its ``num_replicas`` nearest pivots."""
    pivots = pivots.sort_by("child")
    points = _compute_embeddings(members, network)
    centers = _compute_embeddings(pivots, network)
    hashes = to_vector(members["lot"]), to_vector(pivots["lot"])
    nearest = _nearest_pivots(points, centers, *hashes, num_replicas)
    offsets = np.arange(len(points) + 1, dtype=np.int32) * nearest.shape[1]
    children = pivots["child"].combine_chunks().take(nearest.ravel())
    cells = pa.ListArray.from_arrays(offsets, children)
    return members.select(["acc_num", "inputs"]).append_column("cells", cells)


def nearest_in_cell(
    members: pa.Table,
    fallbacks: pa.Table,
    network: Network,
    k: int,
    split_config: CellSplitConfig,
) -> pa.Table:
    """Return each member's nearest neighbors (``others``) and their ``distances``.

    Candidates are the members plus a few ``fallbacks``. The cell is split recursively using the
    members' per-level hashes in ``lots`` and ``pivot_lots``. Each member keeps the ``k`` nearest
    candidates across all of its partitions, including ties.
    """
    member_ids = members["acc_num"].combine_chunks()
    non_members = fallbacks.filter(
        pc.invert(pc.is_in(fallbacks["acc_num"], member_ids))
    )
    candidates = members.select(fallbacks.column_names)
    candidates = pa.concat_tables([candidates, non_members.cast(candidates.schema)])
    points = _compute_embeddings(candidates, network)
    candidate_ids = candidates["acc_num"].combine_chunks()
    fallback_rows = index_in(fallbacks["acc_num"], candidate_ids)
    hashes = [
        to_matrix(members[name], len(split_config.copies)).T
        for name in ("lots", "pivot_lots")
    ]
    levels = list(zip(*hashes, split_config.copies))
    partitions = _split_cell(np.arange(len(member_ids)), points, levels, split_config)
    results = [
        matches
        for partition in partitions
        for matches in _search_partition(partition, fallback_rows, points, k)
    ]
    rows, neighbors, distances = map(np.concatenate, zip(*results))

    unique_idx = np.unique(rows * len(points) + neighbors, return_index=True)[1]
    unique_idx = unique_idx[np.lexsort((distances[unique_idx], rows[unique_idx]))]
    kth_pos = (
        np.searchsorted(rows[unique_idx], rows[unique_idx])
        + min(k, len(points) - 1)
        - 1
    )
    top_k_idx = unique_idx[
        distances[unique_idx] <= distances[unique_idx[kth_pos]] + _TIE_BREAK_EPSILON
    ]
    offsets = np.searchsorted(rows[top_k_idx], np.arange(len(member_ids) + 1)).astype(
        np.int32
    )
    return pa.table(
        {
            "acc_num": member_ids,
            "others": pa.ListArray.from_arrays(
                offsets, candidate_ids.take(neighbors[top_k_idx])
            ),
            "distances": pa.ListArray.from_arrays(offsets, distances[top_k_idx]),
        }
    )


def _split_cell(
    rows: np.ndarray,
    points: np.ndarray,
    levels: list[tuple],
    split_config: CellSplitConfig,
) -> Iterator[np.ndarray]:
    if len(rows) <= split_config.max_accounts or not levels:
        yield rows
        return
    hashes, pivot_hashes, num_replicas = levels[0]
    num_pivots = min(
        len(rows) * 4 * num_replicas // split_config.max_accounts,
        split_config.max_pivots,
    )
    pivots = rows[np.argsort(hashes[rows])[:num_pivots]]
    nearest = _nearest_pivots(
        points[rows], points[pivots], hashes[rows], pivot_hashes[pivots], num_replicas
    )
    for child in np.unique(nearest):
        yield from _split_cell(
            rows[(nearest == child).any(axis=1)], points, levels[1:], split_config
        )


def _search_partition(
    partition: np.ndarray, fallback_rows: np.ndarray, points: np.ndarray, k: int
) -> Iterator[tuple]:
    """Yield (rows, nearest neighbors, distances), searching the partition and the fallback rows."""
    candidates = np.concatenate([partition, np.setdiff1d(fallback_rows, partition)])
    embeddings = points[candidates]
    for chunk in np.array_split(
        np.arange(len(partition)), -(-len(partition) // _CHUNK_ROWS)
    ):
        distances = _ranking_distances(embeddings[chunk], embeddings)
        distances[np.arange(len(chunk)), chunk] = np.inf
        nearest = _smallest_k_indices(distances, min(k, len(candidates) - 1))
        rows = np.repeat(chunk, nearest.shape[1])
        matches = nearest.ravel()
        yield partition[rows], candidates[matches], np.linalg.norm(
            embeddings[rows] - embeddings[matches], axis=1
        )


def _nearest_pivots(
    points: np.ndarray,
    pivots: np.ndarray,
    hashes: np.ndarray,
    pivot_hashes: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest pivots.

    A tiny pseudo-random jitter breaks ties, spreading identical embeddings across identical pivots.
    """
    pair_hashes = hashes[:, None] * (pivot_hashes | 1)
    jitter = (
        pair_hashes
        / 2.0**63
        * 1e-10
        * (1.0 + np.square(points).sum(axis=1, keepdims=True))
    )
    return _smallest_k_indices(_ranking_distances(points, pivots) + jitter, k)


def _compute_embeddings(table: pa.Table, network: Network) -> np.ndarray:
    return embed(network, to_matrix(table["inputs"], input_width(network)))


def _ranking_distances(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return squared distances, omitting a per-row constant that does not affect ranking."""
    return np.square(candidates).sum(axis=1) - 2.0 * points @ candidates.T


def _smallest_k_indices(matrix: np.ndarray, k: int) -> np.ndarray:
    k = min(k, matrix.shape[1])
    return np.argpartition(matrix, max(k - 1, 0), axis=1)[:, :k]
