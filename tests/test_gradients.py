"""Tests comparing the distributed loss, gradient and optimizer with a dense single-node reference."""

from __future__ import annotations
from dataclasses import replace

import numpy as np
import pytest
from ringtrace.kernels.network import Network
from ringtrace.learning.explanations import explain_flagged
from ringtrace.learning.training import init_network, get_model_shape, unflatten
from ringtrace.plans.batch import Batch
from ringtrace.queries.tables import Tables
from ringtrace.settings import FEATURES, TRAINING_LINKS, ModelShape
from tests.brute_force import DenseGraph
from tests.support import records, rows

SMALL_MODEL_SHAPE = ModelShape(hidden_units=6, classes=5)


@pytest.fixture(scope="module")
def dense(odd_tables):
    return DenseGraph.of(odd_tables)


def numerical_gradient(
    dense: DenseGraph, network: Network, dropout_mask=1.0
) -> np.ndarray:
    shape = get_model_shape(network)
    directions = [
        unflatten(basis_vector, shape) for basis_vector in np.eye(shape.parameters)
    ]
    return np.array(
        [dense.slope(network, direction, dropout_mask) for direction in directions]
    )


def unpersist_all_rdds(spark) -> None:
    for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
        rdd.unpersist(True)


def test_feature_effect_equals_margin_derivative_wrt_feature_scale(
    spark, odd_tables, dense
):
    network = init_network(SMALL_MODEL_SHAPE, 3)
    batch = Batch(Tables(spark, odd_tables).history(), TRAINING_LINKS)
    explanations = records(explain_flagged(batch.neighborhoods, batch.links, network))
    derivatives = [
        replace(dense, features=dense.features * (1 + 1e-20j * basis_vector))
        .logits(network)
        .imag
        / 1e-20
        for basis_vector in np.eye(len(FEATURES))
    ]
    assert explanations
    for row in explanations:
        account_derivatives = np.array(derivatives)[
            :, dense.accounts.index(row["acc_num"])
        ]
        effects = (
            account_derivatives[:, row["predicted_class"]] - account_derivatives[:, 0]
        )
        top_effects = {
            FEATURES[index]: effects[index] for index in np.argsort(effects)[-3:]
        }
        assert dict(map(dict.values, row["top_features"])) == pytest.approx(top_effects)
