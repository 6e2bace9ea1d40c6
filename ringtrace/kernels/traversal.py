"""Graph traversal within a single task's bounded partition of the edges."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from ringtrace.kernels.arrays import index_in


def local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to its local connected component's root, the node with the lowest ``lot``."""
    batches = list(filter(len, batches))
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = [
        pa.table({"node": edges[side], "lot": edges[f"{side}_lot"]})
        for side in ("src", "dst")
    ]
    distinct = (
        pa.concat_tables(endpoints)
        .group_by(["node", "lot"], use_threads=False)
        .aggregate([])
    )
    nodes = distinct.sort_by([("lot", "ascending"), ("node", "ascending")])[
        "node"
    ].combine_chunks()
    left = index_in(edges["src"], nodes)
    right = index_in(edges["dst"], nodes)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    yield pa.record_batch({"node": nodes, "root": nodes.take(parent)})


def local_hops(seats: pa.Table) -> pa.Table:
    """Run a multi-source breadth-first search over (link, acc_num, source) membership rows.

    Starts from the accounts with a non-null source. Returns the other reachable accounts with their
    hop count and nearest source, choosing the smallest source on a tie.
    """
    links_by_account = defaultdict(list)
    members_by_link = defaultdict(list)
    frontier = {}
    columns = [seats[name].to_pylist() for name in ("link", "acc_num", "source")]
    for link, account, source in zip(*columns):
        links_by_account[account].append(link)
        members_by_link[link].append(account)
        if source is not None:
            frontier[account] = source
    visited, rows, hops = set(frontier), [], 0
    while frontier:
        next_frontier, hops = {}, hops + 1
        for account in sorted(frontier, key=frontier.get):
            for link in links_by_account[account]:
                for member in members_by_link.pop(link, ()):
                    if member not in visited:
                        visited.add(member)
                        next_frontier[member] = frontier[account]
        rows += [
            {"acc_num": a, "source": s, "hops": hops} for a, s in next_frontier.items()
        ]
        frontier = next_frontier
    schema = seats.select(["acc_num", "source"]).schema.append(
        pa.field("hops", pa.int32())
    )
    return pa.Table.from_pylist(rows, schema)
