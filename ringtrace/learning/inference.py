"""The forward pass over a whole graph, for one or several networks at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import to_sql_list
from ringtrace.kernels.inference import embed_batches, score_batches, sum_by_pool
from ringtrace.kernels.network import Network
from ringtrace.learning.neighborhoods import Neighborhoods
from ringtrace.runtime.scratch import materialize

OUTPUT_TYPES = {
    "embedding": "array<double>",
    "logits": "array<double>",
    "normalized_logits": "array<double>",
    "probabilities": "array<double>",
    "predicted_class": "int",
    "class_prob": "double",
    "clean_prob": "double",
    "fraud_score": "double",
}
SCORES = ("predicted_class", "class_prob", "clean_prob", "fraud_score")


def embed_accounts(neighborhoods: Neighborhoods, network: Network) -> DataFrame:
    """Compute each account's first-layer ``embedding`` without a shuffle."""
    inputs = neighborhoods.accounts.select(*neighborhoods.graph.by, "acc_num", "inputs")
    schema = f"{inputs.drop('inputs').schema.toDDL()}, embedding array<double>"
    return inputs.mapInArrow(partial(embed_batches, network=network), schema)


def apply_network(
    neighborhoods: Neighborhoods,
    network: Network,
    outputs: Sequence[str] = SCORES,
    details: DataFrame | None = None,
) -> DataFrame:
    """Return one row per account with the requested ``OUTPUT_TYPES`` as columns."""
    scored = apply_networks(neighborhoods, {"result": network}, outputs, details)
    return scored.select(*scored.columns[:-1], "result.*")


def apply_networks(
    neighborhoods: Neighborhoods,
    networks: Mapping[str, Network],
    outputs: Sequence[str] = SCORES,
    details: DataFrame | None = None,
) -> DataFrame:
    """Return one row per account, with a struct of ``outputs`` under each network's name.

    The single shuffle moves 20 source inputs per edge rather than 128 values per network; the
    receiving task computes the embeddings. ``details``, a table keyed by account, is joined before
    the wide outputs are computed, and its columns are passed through to the result.
    """
    group_cols = list(neighborhoods.graph.by)
    graph = neighborhoods.graph
    account_key = [*group_cols, "acc_num"]
    accounts = neighborhoods.accounts.select(*account_key, "degree", "inputs")
    if details is not None:
        accounts = accounts.join(details, "acc_num", "left")
    passthrough_cols = [
        column for column in accounts.columns if column not in ("degree", "inputs")
    ]
    senders = neighborhoods.accounts.selectExpr(*group_cols, "acc_num AS src", "inputs")
    messages = graph.direct.join(senders, [*group_cols, "src"]).drop("src")
    if graph.pools:
        sums = _pool_sums(
            graph.pools.feeds.join(senders, [*group_cols, "src"]), networks
        )
        # Reuse ``inputs`` for the pool sums, as mostly null lists are slow to convert to Arrow.
        pool_messages = graph.pools.reads.join(sums, "pool").select(
            *group_cols, "dst", "own", "inputs"
        )
        messages = messages.unionByName(pool_messages, allowMissingColumns=True)
    sorted_rows = (
        accounts.unionByName(
            messages.withColumnRenamed("dst", "acc_num"), allowMissingColumns=True
        )
        .repartition(*account_key)
        .sortWithinPartitions(*account_key, F.asc_nulls_first("degree"))
        .selectExpr(
            f"IF(degree IS NULL, NULL, struct({to_sql_list(passthrough_cols)})) AS account",
            "degree",
            "inputs",
            "own" if graph.pools else "int(NULL) AS own",
        )
    )
    output_fields = to_sql_list(f"{name}: {OUTPUT_TYPES[name]}" for name in outputs)
    schema = [f"account {sorted_rows.schema['account'].dataType.simpleString()}"]
    schema += [f"`{name}` struct<{output_fields}>" for name in networks]
    kernel = partial(score_batches, networks=dict(networks), outputs=list(outputs))
    return sorted_rows.mapInArrow(kernel, to_sql_list(schema)).select(
        "account.*", *networks
    )


def _pool_sums(pool_inputs: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Sum embeddings by pool with map-side aggregation, concatenating the sums of all networks."""
    schema = to_sql_list(
        ["pool string", *[f"`{name}` array<double>" for name in networks]]
    )
    partial_sums = pool_inputs.select("pool", "sign", "inputs").mapInArrow(
        partial(sum_by_pool, networks=dict(networks)), schema
    )
    totals = [
        vector_to_array(Summarizer.sum(array_to_vector(F.col(name))))
        for name in networks
    ]
    return materialize(
        partial_sums.groupBy("pool").agg(F.concat(*totals).alias("inputs"))
    )
