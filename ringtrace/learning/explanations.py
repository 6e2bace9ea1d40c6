"""Explain flagged accounts with an exact attribution of the margin to neighbors and features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.kernels.inference import attribute_batches
from ringtrace.kernels.network import Network
from ringtrace.learning.inference import apply_network
from ringtrace.learning.neighborhoods import Neighborhoods
from ringtrace.operators.links import PAIR, Links
from ringtrace.runtime.scratch import materialize
from ringtrace.settings import FEATURES

_CLASS_KEY = ["predicted_class"]
_CONTRIBUTION_COLUMNS = [f"part_{index}" for index in range(len(FEATURES) + 1)]


def explain_flagged(
    neighborhoods: Neighborhoods, links: Links, network: Network, top_k: int = 3
) -> DataFrame:
    """Return one explanation row per account whose predicted class is not 0.

    ``margin`` is that class's logit minus the clean logit, and equals ``own_effect`` plus
    ``neighbor_effect`` plus ``bias_effect``. ``top_neighbors`` lists the largest contributors to
    ``neighbor_effect``, each with its link evidence. ``top_features`` lists the features that
    contribute most to the margin, summed over the account and its two-hop neighborhood.
    """
    graph = neighborhoods.graph
    flagged = materialize(
        apply_network(
            neighborhoods, network, ["predicted_class", "fraud_score", "logits"]
        )
        .where("predicted_class != 0")
        .selectExpr(
            "* EXCEPT (logits)", "logits[predicted_class] - logits[0] AS margin"
        )
    )
    attributions = materialize(
        materialize(graph.senders(flagged, _CLASS_KEY))
        .join(neighborhoods.accounts.select("acc_num", "inputs"), "acc_num")
        .mapInArrow(
            partial(attribute_batches, network=network),
            "acc_num string, predicted_class int, as_neighbor array<double>, as_self array<double>",
        )
    )
    messages = attributions.selectExpr(
        "acc_num",
        *_CLASS_KEY,
        *[
            f"as_neighbor[{i}] AS {column}"
            for i, column in enumerate(_CONTRIBUTION_COLUMNS)
        ],
    ).selectExpr("*", f"{' + '.join(_CONTRIBUTION_COLUMNS)} AS effect")
    neighbor_sums = graph.neighbor_sums(
        messages, [*_CONTRIBUTION_COLUMNS, "effect"], _CLASS_KEY, flagged
    ).drop(*_CLASS_KEY)
    top_neighbors = materialize(
        graph.top_neighbors(messages, "effect", top_k, _CLASS_KEY, flagged)
    )

    feature_effects = to_sql_list(
        f"named_struct('effect', as_self[{i}] + coalesce(part_{i} / neighbors, 0D),"
        f" 'name', '{name}')"
        for i, name in enumerate(FEATURES)
    )
    own_effect = "aggregate(as_self, 0D, (total, part) -> total + part)"
    neighbor_effect = "coalesce(effect / neighbors, 0D)"
    return (
        flagged.join(attributions.drop("as_neighbor"), ["acc_num", *_CLASS_KEY])
        .join(neighbor_sums, "acc_num", "left")
        .join(_collect_with_evidence(top_neighbors, links), "acc_num", "left")
        .select(
            *flagged.columns,
            *aliased_exprs(
                own_effect=own_effect,
                neighbor_effect=neighbor_effect,
                bias_effect=f"margin - {own_effect} - {neighbor_effect}",
                degree="coalesce(neighbors, 0)",
                top_features=f"""transform(slice(sort_array(array({feature_effects}), false), 1, {top_k}),
                    f -> named_struct('feature', f.name, 'effect', f.effect))""",
                top_neighbors="""coalesce(transform(strongest, n -> named_struct(
                    'acc_num', n.src, 'effect', n.effect / neighbors, 'shared_ips', n.shared_ips,
                    'shared_zips', n.shared_zips, 'bursts', n.bursts)), array())""",
            ),
        )
    )


def _collect_with_evidence(top_neighbors: DataFrame, links: Links) -> DataFrame:
    pairs = top_neighbors.selectExpr(
        "*", "least(src, dst) AS acc_a", "greatest(src, dst) AS acc_b"
    )
    neighbor_struct = "struct(place, src, effect, shared_ips, shared_zips, bursts)"
    return (
        pairs.join(links.evidence(pairs.select(*PAIR).distinct()), list(PAIR))
        .groupBy(*aliased_exprs(acc_num="dst"))
        .agg(*aliased_exprs(strongest=f"sort_array(collect_list({neighbor_struct}))"))
    )
