"""Matrix operations for model inference, as ``mapInArrow`` functions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from ringtrace.kernels.arrays import to_lists, to_matrix, to_vector
from ringtrace.kernels.network import Network, classify, embed, input_width, scores
from ringtrace.kernels.tiles import accumulate_sparse_product, build_sum_groups


def embed_batches(
    batches: Iterable[pa.RecordBatch], network: Network
) -> Iterator[pa.RecordBatch]:
    """Replace the ``inputs`` column with its first-layer ``embedding``."""
    for batch in batches:
        hidden = embed(network, to_matrix(batch["inputs"], input_width(network)))
        yield batch.drop_columns("inputs").append_column("embedding", to_lists(hidden))


def sum_by_pool(
    batches: Iterable[pa.RecordBatch], networks: Mapping[str, Network]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial sums of signed embeddings by pool, with one column per network."""
    for batch in batches:
        pools = batch["pool"].dictionary_encode()
        columns = {"pool": pools.dictionary}
        for name, network in networks.items():
            hidden = embed(network, to_matrix(batch["inputs"], input_width(network)))
            totals = np.zeros((len(pools.dictionary), hidden.shape[1]))
            np.add.at(
                totals,
                to_vector(pools.indices),
                hidden * to_vector(batch["sign"])[:, None],
            )
            columns[name] = to_lists(totals)
        yield pa.record_batch(columns)


def score_batches(
    batches: Iterable[pa.RecordBatch],
    networks: Mapping[str, Network],
    outputs: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Score accounts from contiguous groups: neighbor and pool rows, then the account's own row.

    For pool rows, ``inputs`` holds the embedding sums of all networks; only they have an ``own``
    weight. A group may span batches, in which case only its running sum is carried over.
    """
    (width,) = set(map(input_width, networks.values()))
    unit_offsets = np.cumsum([network.first.shape[1] for network in networks.values()])
    carryover: dict[str | None, np.ndarray] = {}

    def finalize_sums(name: str | None, sums: np.ndarray) -> np.ndarray:
        sums[0] += carryover.get(name, 0.0)
        carryover[name] = sums[-1].copy()
        return sums[:-1]

    for batch in filter(len, batches):
        is_end, is_pool = (
            to_vector(batch[name].is_valid()) for name in ("account", "own")
        )
        is_edge, ends, group_ids = (
            ~is_end & ~is_pool,
            np.flatnonzero(is_end),
            is_end.cumsum(),
        )
        inputs, messages = (
            to_matrix(batch["inputs"].filter(mask), width) for mask in (is_end, is_edge)
        )
        pool_sums = np.hsplit(
            to_matrix(batch["inputs"].filter(is_pool), unit_offsets[-1]),
            unit_offsets[:-1],
        )
        edge_groups, pool_groups = (
            build_sum_groups(group_ids[mask], np.arange(mask.sum()))
            for mask in (is_edge, is_pool)
        )
        neighbors = [
            (targets, messages.take(terms.ravel(), axis=0))
            for targets, terms in edge_groups
        ]
        partial_weights = np.bincount(
            group_ids[is_pool], to_vector(batch["own"].drop_null()), len(ends) + 1
        )
        self_weights = finalize_sums(None, partial_weights.astype(float)[:, None])
        degrees = np.maximum(to_vector(batch["degree"].take(ends)), 1)[:, None]
        columns = {"account": batch["account"].take(ends)}
        for (name, network), network_pool_sums in zip(networks.items(), pool_sums):
            hidden = embed(network, inputs)
            sums = accumulate_sparse_product(
                pool_groups,
                network_pool_sums,
                np.zeros((len(ends) + 1, hidden.shape[1])),
            )
            for targets, rows in neighbors:
                sums[targets] += (
                    embed(network, rows)
                    .reshape(-1, len(targets), hidden.shape[1])
                    .sum(axis=0)
                )
            neighbor_mean = (
                finalize_sums(name, sums) - self_weights * hidden
            ) / degrees
            results = {
                "embedding": hidden,
                **scores(classify(network, np.hstack([neighbor_mean, hidden]))),
            }
            fields = [
                to_lists(r) if r.ndim > 1 else r for r in map(results.get, outputs)
            ]
            columns[name] = pa.StructArray.from_arrays(fields, outputs)
        yield pa.record_batch(columns)


def attribute_batches(
    batches: Iterable[pa.RecordBatch], network: Network
) -> Iterator[pa.RecordBatch]:
    """Attribute an embedding's effect on the ``predicted_class`` margin over class 0 to features.

    With the ReLU mask fixed the network is linear, so the contributions sum exactly. The last one
    comes from the first layer's biases. ``as_neighbor`` is the contribution to a neighboring
    account of degree 1, and ``as_self`` is the contribution to the account itself.
    """
    margin_weights = (network.second - network.second[:, :1])[:-1].T
    for batch in batches:
        inputs = to_matrix(batch["inputs"], input_width(network))
        relu_mask = embed(network, inputs) > 0
        gradients = np.split(
            margin_weights[to_vector(batch["predicted_class"])], 2, axis=1
        )
        batch = batch.drop_columns("inputs")
        for name, gradient in zip(("as_neighbor", "as_self"), gradients):
            input_gradient = (gradient * relu_mask) @ network.first.T
            neighbor_terms, self_terms = np.split(
                input_gradient[:, :-1] * inputs, 2, axis=1
            )
            contributions = np.hstack(
                [neighbor_terms + self_terms, input_gradient[:, -1:]]
            )
            batch = batch.append_column(name, to_lists(contributions))
        yield batch
