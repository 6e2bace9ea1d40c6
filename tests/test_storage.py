"""Tests for stores, scratch space, model persistence, reports and graph files."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from ringtrace.learning.training import flatten, init_network
from ringtrace.queries.tables import Tables
from ringtrace.runtime.files import SharedPath
from ringtrace.runtime.scratch import materialize, scratch_scope, get_checkpoint_dir
from ringtrace.runtime.session import run_in_parallel
from ringtrace.settings import ModelShape, TrainingSettings
from ringtrace.sources.models import (
    Model,
    ModelError,
    load_model,
    publish_valid_models,
    save_model,
)
from ringtrace.sources.property_graph import build_ring_tables, drop_dangling_edges
from ringtrace.sources.reports import read_report, build_ring_report, write_report_file
from ringtrace.sources.store import Append, Replace, Store, Upsert
from tests.support import assert_same_rows, rows

MEMBERS_SCHEMA = "fraud_ring_id bigint, acc_num string"
RINGS = [
    {"fraud_ring_id": -2, "accounts": ["[x]"]},
    {"fraud_ring_id": 9, "accounts": ["", ' "q"\\', "10", "9", "é"]},
    {"fraud_ring_id": 2**62 + 1, "accounts": ["a", "b\nc"]},
]


def create_members_df(spark, rings):
    pairs = [
        (ring["fraud_ring_id"], account)
        for ring in rings
        for account in ring["accounts"]
    ]
    return spark.createDataFrame(pairs[::-1], MEMBERS_SCHEMA)


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    Store(spark, tmp_path).commit({"a": Append(spark.range(2))}, applied=["first"])
    failing_df = spark.range(1).selectExpr("bigint(raise_error('stop')) AS id")
    with pytest.raises(Exception, match="stop"):
        Store(spark, tmp_path).commit(
            {"a": Append(spark.range(5)), "b": Append(failing_df)}, ["next"]
        )
    store = Store(spark, tmp_path)
    assert (store.tables, store.applied, store.read("a").count()) == (
        ["a"],
        ["first"],
        2,
    )
    assert store.unused_folders() and not set(store.unused_folders()) & set(
        store.paths("a")
    )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit({"a": Replace(spark.range(1))})
    with pytest.raises(FileExistsError):
        second_writer.commit({"a": Replace(spark.range(2))})


def test_compaction_preserves_upserts(spark, tmp_path, as_if_large):
    store, expected = Store(spark, tmp_path), {}
    for updates in (
        {1: "a", 2: "a", 3: "a"},
        {1: None, 2: "b"},
        {3: None, 4: "c"},
        {1: "d"},
    ):
        updates_df = spark.createDataFrame(
            list(updates.items()), "key int, value string"
        )
        store.commit({"t": Upsert(updates_df, ["key"], delete_if="value IS NULL")})
        expected.update(updates)
        assert_same_rows(
            store.read("t"), [item for item in expected.items() if item[1]]
        )
    assert len(store.paths("t")) == 1


def test_appends_are_compacted_without_rewriting_oldest_part(
    spark, tmp_path, as_if_large
):
    store = Store(spark, tmp_path)
    paths_by_commit = []
    for i in range(7):
        store.commit({"t": Append(spark.range(i, i + 1), lookup_by=["id"])})
        paths_by_commit.append(store.paths("t"))
    assert (
        list(map(len, paths_by_commit)) == [1, 1, 2, 1, 2, 2, 3]
        and paths_by_commit[3][0] == paths_by_commit[6][0]
    )
    assert_same_rows(store.read("t"), zip(range(7)))
    assert rows(store.read("t", spark.range(5, 6))) == [(5,)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (df,) = run_in_parallel(spark, lambda: materialize(spark.range(3)))
        scratch_file = SharedPath(spark, df.inputFiles()[0])
        assert scratch_file.exists() and get_checkpoint_dir(spark).removeprefix(
            "file:"
        ) in str(scratch_file)
    assert not scratch_file.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_external_path_cannot_be_removed(spark, tmp_path):
    with pytest.raises(PermissionError):
        SharedPath(spark, tmp_path).remove()


def test_model_save_and_load_round_trips(spark, tmp_path):
    model = Model(
        init_network(ModelShape(4, 3), 0), (0, -1, 2**62 + 1), TrainingSettings(4)
    )
    save_model(spark, tmp_path, model)
    loaded = load_model(spark, str(tmp_path))
    assert np.array_equal(flatten(loaded.network), flatten(model.network))
    assert (loaded.ring_ids, loaded.settings) == (model.ring_ids, model.settings)


def test_only_valid_models_are_loaded_or_published(spark, odd_tables, tmp_path):
    tables = Tables(spark, odd_tables)
    publish_valid_models(tables.read("model_weights"), tmp_path)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "model-current",
        "model-previous",
    ]
    expected_error = (
        "missing_rows=1031, unexpected_rows=2, wrong_width_rows=1, bad_values=2"
    )
    with pytest.raises(ModelError, match=expected_error):
        tables.model("broken")
    with pytest.raises(ModelError, match="does not exist"):
        tables.model("absent")
    with pytest.raises(ModelError, match="no model has been saved"):
        load_model(spark, str(tmp_path / "model-broken"))


@pytest.mark.parametrize("rings", [RINGS, []])
def test_reports_are_sorted_json(spark, tmp_path, rings):
    store = Store(spark, tmp_path)
    store.commit({"rings": build_ring_report(create_members_df(spark, rings))})
    (tmp_path / "rings.json").write_text("an earlier report")
    write_report_file(store, "rings", str(tmp_path / "rings.json"))
    assert (tmp_path / "rings.json").read_text() == json.dumps(rings, indent=2)
    assert_same_rows(read_report(store, "rings"), map(dict.values, rings))


@pytest.mark.parametrize("nested", [False, True])
def test_ring_spanning_part_files_remains_one_record(spark, tmp_path, nested):
    accounts = sorted(
        [*map(str, range(500)), '"fraud_ring_id": 3,\n', "\n  }", "\u2028😀\x1f\x7f\b/"]
    )
    rings = [RINGS[0], {"fraud_ring_id": 5, "accounts": accounts}, *RINGS[1:]]
    store = Store(spark, tmp_path)
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, False)
    try:
        store.commit(
            {"rings": build_ring_report(create_members_df(spark, rings), nested=nested)}
        )
    finally:
        spark.conf.unset(coalesce_conf_key)
    if nested:
        rings = [
            {**r, "accounts": [{"acc_num": account} for account in r["accounts"]]}
            for r in rings
        ]
    assert len(list(Path(store.paths("rings")[0]).glob("part-*"))) == 4
    write_report_file(store, "rings", str(tmp_path / "rings.json"))
    assert (tmp_path / "rings.json").read_text() == json.dumps(rings, indent=2)
    assert_same_rows(
        read_report(store, "rings", nested=nested), map(dict.values, rings)
    )


def test_drops_dangling_edges_but_keeps_ring_nodes(spark):
    tables = drop_dangling_edges(
        {
            "accounts": spark.createDataFrame([("a",), ("b",)], "acc_num string"),
            "related": spark.createDataFrame(
                map(tuple, ["ab", "ax", "xb"]), ["src", "dst"]
            ),
            **build_ring_tables(
                spark.createDataFrame([(1, "a"), (2, "x")], MEMBERS_SCHEMA)
            ),
        }
    )
    assert rows(tables["related"]) == [("a", "b")]
    assert rows(tables["in_fraud_ring"]) == [("a", 1, "IN_FRAUD_RING")]
    assert_same_rows(tables["rings"], [(1,), (2,)])
