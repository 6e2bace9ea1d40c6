"""Sparse aggregation, tiled so that the working set fits in the CPU cache."""

from __future__ import annotations

from itertools import pairwise
from types import SimpleNamespace as Tile
from typing import NamedTuple

import numpy as np

ROWS_IN_CACHE = 1536
# Patches are bucketed by sender offset into tiles, and then into strips, of these sizes.
TILE_SENDERS = 3072
STRIP_SENDERS = 384
# Receiver groups are bucketed by start row into patches; groups over MAX_GROUP_ROWS are split.
PATCH_ROWS = 8
MAX_GROUP_ROWS = 64


class SparseTerms(NamedTuple):
    """COO matrix entries: each adds a source row, times an integer factor, to its target's sum."""

    targets: np.ndarray
    sources: np.ndarray
    factors: np.ndarray


class Strip(NamedTuple):
    """Slices of a tile's senders and receivers, with each receiver's index among those senders.

    A patch holds a slice of the tile's means, a slice of the strip's senders, and the dense matrix
    of factors between them. Receivers with the same anchor share most of their senders, so a small
    matrix product is faster than a lookup per term.
    """

    senders: slice
    receivers: slice
    own: np.ndarray
    patches: list[tuple[slice, slice, np.ndarray]]


def build_tiles(
    receivers: np.ndarray,
    anchors: np.ndarray,
    degrees: np.ndarray,
    terms: SparseTerms,
    num_rows: int,
) -> list[Tile]:
    """Tile the sums for ``receivers``, which index into ``num_rows`` rows sorted by ``anchors``.

    A tile lists its ``receivers`` and the ``senders`` they depend on. If each depends only on
    itself, ``loop`` is the self-loop weight. Otherwise it is None and the tile is split into strips
    with ``split_into_strips``.

    Receivers in a patch with identical terms and degree share one mean. ``mean_of`` maps receivers
    to means, ``leaders`` holds the first receiver of each mean, and ``followers`` groups the rest.
    """
    is_loop = terms.targets == terms.sources
    is_linked = np.bincount(terms.targets[~is_loop], minlength=num_rows)[receivers] > 0
    loop_weights = np.bincount(terms.targets[is_loop], terms.factors[is_loop], num_rows)
    linked = receivers[is_linked]
    isolated = receivers[~is_linked]
    tiles = (
        _build_patched_tiles(linked, anchors, degrees, terms, num_rows)
        if len(linked)
        else []
    )
    for weight in np.unique(loop_weights[isolated]).tolist():
        matching = isolated[loop_weights[isolated] == weight]
        for chunk in np.array_split(matching, -(-2 * len(matching) // ROWS_IN_CACHE)):
            tiles.append(Tile(receivers=chunk, senders=chunk, loop=weight))
    return tiles


def split_into_strips(tile: Tile) -> list[Strip]:
    """Split a tile into strips of patches whose senders can be embedded and summed in cache."""
    factors, strips = tile.factors.astype(float), []
    bounds = tile.bounds.tolist()
    for first, end in pairwise(tile.strip_starts):
        receivers, _, senders, _ = map(slice, bounds[first], bounds[end])
        patches = []
        for (_, top, left, start), (_, bottom, right, stop) in pairwise(
            bounds[first : end + 1]
        ):
            col_slice = slice(left - senders.start, right - senders.start)
            matrix = factors[start:stop].reshape(bottom - top, -1)
            patches.append((slice(top, bottom), col_slice, matrix))
        strips.append(
            Strip(senders, receivers, tile.own[receivers] - senders.start, patches)
        )
    return strips


def build_sum_groups(
    rows: np.ndarray, terms: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group the rows of a sparse 0/1 matrix by term count, in cache-sized chunks."""
    terms = terms[np.lexsort((terms, rows))]
    unique_rows, counts = np.unique(rows, return_counts=True)
    starts = np.cumsum(counts) - counts
    groups = []
    for count in np.unique(counts):
        matching = np.flatnonzero(counts == count)
        chunk_size = max(ROWS_IN_CACHE // count, 1)
        for chunk in np.split(matching, range(chunk_size, len(matching), chunk_size)):
            groups.append(
                (unique_rows[chunk], terms[starts[chunk] + np.arange(count)[:, None]])
            )
    return groups


def accumulate_sparse_product(
    groups: list[tuple], values: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Add a ``build_sum_groups`` matrix times ``values`` to ``sums`` in place; return ``sums``."""
    for targets, terms in groups:
        sums[targets] += values.take(terms, axis=0).sum(axis=0)
    return sums


def _build_patched_tiles(
    receivers: np.ndarray,
    anchors: np.ndarray,
    degrees: np.ndarray,
    terms: SparseTerms,
    num_rows: int,
) -> list[Tile]:
    anchors = anchors[receivers]
    degrees = degrees[receivers]
    local_idx = np.arange(len(receivers))
    row_to_local = np.full(num_rows, -1)
    row_to_local[receivers] = local_idx
    term_mask = row_to_local[terms.targets] >= 0
    # Add zero-weight self-loops so that every receiver is also a sender in its patch.
    targets = np.concatenate([local_idx, row_to_local[terms.targets[term_mask]]])
    sources = np.concatenate([receivers, terms.sources[term_mask]])
    factors = np.concatenate([np.zeros(len(local_idx)), terms.factors[term_mask]])

    group_starts = (
        local_idx - (local_idx - np.searchsorted(anchors, anchors)) % MAX_GROUP_ROWS
    )
    _, row_offsets, patch_ids = np.unique(
        group_starts // PATCH_ROWS, return_index=True, return_inverse=True
    )
    row_offsets = np.append(row_offsets, len(local_idx))
    patch_ids = patch_ids[targets]
    senders, col_idx = np.unique(patch_ids * num_rows + sources, return_inverse=True)
    col_offsets = np.searchsorted(senders, np.arange(len(row_offsets)) * num_rows)
    widths = np.diff(col_offsets)
    data_offsets = np.append(0, np.cumsum(np.diff(row_offsets) * widths))
    flat_idx = (
        data_offsets[patch_ids]
        + (targets - row_offsets[patch_ids]) * widths[patch_ids]
        + col_idx
        - col_offsets[patch_ids]
    )
    matrices = np.bincount(flat_idx, factors, data_offsets[-1])
    matrices = matrices.astype(np.min_scalar_type(-int(np.abs(matrices).max()) - 1))

    receiver_patches = patch_ids[: len(local_idx)]
    first_indices = _first_duplicate_indices(
        matrices, widths, receiver_patches, degrees
    )
    leaders, mean_of = np.unique(first_indices, return_inverse=True)
    is_leader = leaders[mean_of] == local_idx
    matrices = matrices[np.repeat(is_leader, widths[receiver_patches])]
    mean_offsets = leaders.searchsorted(row_offsets)
    data_offsets = np.append(0, np.cumsum(np.diff(mean_offsets) * widths))

    bounds = np.column_stack([row_offsets, mean_offsets, col_offsets, data_offsets])
    tiles = []
    for first, end in pairwise(_run_starts(col_offsets, TILE_SENDERS)):
        row_slice, mean_slice, col_slice, data_slice = map(
            slice, bounds[first], bounds[end]
        )
        tile_mean_idx = mean_of[row_slice] - mean_slice.start
        followers = np.flatnonzero(~is_leader[row_slice])
        tiles.append(
            Tile(
                receivers=receivers[row_slice],
                senders=(senders[col_slice] % num_rows).astype(np.int32),
                loop=None,
                own=col_idx[row_slice] - col_slice.start,
                mean_of=tile_mean_idx,
                leaders=leaders[mean_slice] - row_slice.start,
                followers=build_sum_groups(tile_mean_idx[followers], followers),
                factors=matrices[data_slice],
                bounds=bounds[first : end + 1] - bounds[first],
                strip_starts=_run_starts(col_offsets[first : end + 1], STRIP_SENDERS),
            )
        )
    return tiles


def _run_starts(col_offsets: np.ndarray, run_size: int) -> list[int]:
    """Return the first patch of each run of about ``run_size`` senders, then the patch count."""
    return [
        *np.unique(col_offsets[:-1] // run_size, return_index=True)[1].tolist(),
        len(col_offsets) - 1,
    ]


def _first_duplicate_indices(
    matrices: np.ndarray,
    widths: np.ndarray,
    receiver_patches: np.ndarray,
    degrees: np.ndarray,
) -> list[int]:
    """Map each receiver to the first receiver with the same patch, degree and row of factors."""
    buffer = matrices.tobytes()
    ends = np.cumsum(widths[receiver_patches]) * matrices.itemsize
    factors = (buffer[start:stop] for start, stop in pairwise([0, *ends.tolist()]))
    keys = zip(receiver_patches.tolist(), degrees.tolist(), factors)
    first_seen = {}
    return [first_seen.setdefault(key, receiver) for receiver, key in enumerate(keys)]
