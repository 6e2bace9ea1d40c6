"""Tests for the materialization cost of the similarity search on synthetic inputs."""

from __future__ import annotations

import numpy as np

from ringtrace.learning.neighborhoods import Neighborhoods
from ringtrace.learning.similarity import find_similar_accounts
from ringtrace.learning.training import init_network
from ringtrace.runtime.session import create_small_dataframe
from ringtrace.settings import ModelShape
from tests.stored import stored_rows
from tests.support import assert_same_rows


def test_cell_that_fits_one_task_is_split_locally_with_same_matches(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(200, 20)).tolist()
    account_vectors = [(str(i), vector) for i, vector in enumerate(vectors)]
    inputs_df = create_small_dataframe(
        spark, account_vectors, "acc_num string, inputs array<double>"
    )
    neighborhoods = Neighborhoods(inputs_df, graph=None)
    network = init_network(ModelShape(hidden_units=32, classes=3), seed=1)
    monkeypatch.setattr("ringtrace.learning.similarity.MAX_CELL_ACCOUNTS", 128)
    with stored_rows() as row_counts:
        single_task_df = find_similar_accounts(neighborhoods, network)
    assert max(row_counts) == 200 * 5

    monkeypatch.setattr("ringtrace.learning.similarity.MEMBERS_PER_TASK", 100)
    assert_same_rows(find_similar_accounts(neighborhoods, network), single_task_df)
