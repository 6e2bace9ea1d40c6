"""Update stored predictions by rescoring the graph built from the full transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringtrace.learning.inference import apply_network
from ringtrace.plans.batch import Batch
from ringtrace.runtime.scratch import scratch_scope
from ringtrace.settings import TRAINING_LINKS
from ringtrace.sources.models import Model
from ringtrace.sources.store import Store, Upsert

# Smaller score differences are floating-point noise caused by summation order.
SCORE_TOLERANCE = 1e-12


def update_predictions(
    store: Store, delivery_name: str, all_transactions: DataFrame, model: Model
) -> None:
    """Upsert changed rows into ``predictions``, unless the delivery has already been applied.

    ``all_transactions`` is the full history to date and is encoded with the model's encoder. Every
    account is rescored because a delivery's two-hop neighborhood covers most of the graph.
    """
    if delivery_name in store.applied:
        return
    with scratch_scope(store.spark):
        neighborhoods = Batch(
            all_transactions, TRAINING_LINKS, encoder=model.encoder
        ).neighborhoods
        scores = apply_network(
            neighborhoods, model.network, ["predicted_class", "fraud_score"]
        )
        if "predictions" in store.tables:
            stored = store.read("predictions").toDF("acc_num", "old_class", "old_score")
            is_unchanged = f"predicted_class = old_class AND abs(fraud_score - old_score) < {SCORE_TOLERANCE}"
            joined = scores.join(stored, "acc_num", "left")
            scores = joined.where(f"({is_unchanged}) IS NOT TRUE").select(
                *scores.columns
            )
        store.commit({"predictions": Upsert(scores, ["acc_num"])}, [delivery_name])
