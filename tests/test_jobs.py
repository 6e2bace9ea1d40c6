"""End-to-end job tests covering outputs, failures, restarts and idempotent reruns."""

from __future__ import annotations

import json
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ringtrace.cli import main
from ringtrace.learning.training import unflatten
from ringtrace.operators.labels import label_accounts
from ringtrace.plans import daily, incremental
from ringtrace.plans.discovery import discover_rings
from ringtrace.plans.scoring import run_scoring, score_days
from ringtrace.queries import stores_sql
from ringtrace.queries.scores_sql import SCORE_EACH_REQUEST_SQL, SCORE_RINGS_SQL
from ringtrace.queries.tables import Tables
from ringtrace.settings import SCORER_SHAPE
from ringtrace.sources.models import Model, ModelError, load_model, save_model
from ringtrace.sources.property_graph import count_nodes_and_edges_by_run
from ringtrace.sources.store import Append, Store
from ringtrace.sources.transactions import TRANSACTION_FIELDS
from tests import made_up
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_by_account,
    rows,
    run_sql,
    stop_at_commit,
    read_table_text,
)


@pytest.fixture(scope="module")
def tables(spark, odd_tables):
    return Tables(spark, odd_tables)


@pytest.fixture
def score(spark, tables, tmp_path):
    input_paths = map(tables.path, ("txn_incoming", "model_weights", "ring_overrides"))
    return partial(run_scoring, spark, *input_paths, str(tmp_path))


def read_reported_rings(store: Store, table_name: str = "rings") -> list[tuple]:
    return [
        tuple(ring.values()) for ring in json.loads(read_table_text(store, table_name))
    ]


def test_raw_transactions_and_overrides_produce_exact_report(spark, tmp_path):
    # Synthetic payments with no row sequence column and a non-default account column name.
    account_keys = [
        ("acc123", "1"),
        ("acc456", "1"),
        ("acc999", "1"),
        ("acc789", "2"),
        ("acc102", "3"),
    ]
    payments = [
        dict(
            zip(
                ["payer", *list(TRANSACTION_FIELDS)[1:]],
                (account, "t", 9, "NY", key, 5, time, key),
            )
        )
        for time, (account, key) in enumerate(
            [*account_keys, *account_keys, ("acc101", "2"), ("acc101", "0")]
        )
    ]
    input_dir = tmp_path / "in"
    model_dir = tmp_path / "model"
    overrides_path = tmp_path / "overrides.parquet"
    input_dir.mkdir()
    pq.write_table(pa.Table.from_pylist(payments[-1:]), input_dir / "b.parquet")
    pq.write_table(pa.Table.from_pylist(payments[:-1]), input_dir / "a.parquet")
    rings = {1: ["acc123", "acc456", "acc999"], 2: ["acc101", "acc789"]}
    override_rows = [
        (int(account[3:]), account, ring)
        for ring, accounts in rings.items()
        for account in accounts
    ]
    made_up.write_table(
        overrides_path,
        "ring_overrides",
        made_up.rows_to_dicts("ring_overrides", override_rows),
    )
    save_model(
        spark,
        model_dir,
        Model(unflatten(np.zeros(SCORER_SHAPE.parameters), SCORER_SHAPE)),
    )

    path_args = f"--input {input_dir} --model {model_dir} --overrides {overrides_path} --output {tmp_path}"
    report_path = tmp_path / "rings.json"
    assert (
        main(
            f"score {path_args} --column acc_num payer --report-file {report_path}".split()
        )
        == 0
    )
    expected_report = [
        {"fraud_ring_id": ring, "accounts": accounts}
        for ring, accounts in rings.items()
    ]
    assert report_path.read_text() == json.dumps(expected_report, indent=2)
    graph = Store(spark, tmp_path / "graph")
    first_zips = collect_by_account(graph.read("accounts"), "zip")
    assert (
        graph.read("related").count() == 13
        and first_zips["acc101"] == first_zips["acc789"]
    )


def test_scoring_appends_each_run_once_and_replaces_report(
    spark, score, odd_tables, tmp_path
):
    for run_id in ("monday", "tuesday", "tuesday"):
        result = score("current", run_id)
    assert read_reported_rings(result.reports) == sorted(
        rows(run_sql(odd_tables, SCORE_RINGS_SQL))
    )
    monday, tuesday = sorted(
        count_nodes_and_edges_by_run(
            Store(spark, tmp_path / "graph"), "run_id"
        ).collect()
    )
    assert monday[1:] == tuesday[1:] and min(monday[1:]) > 0


def test_invalid_model_fails_scoring_before_any_write(score, tmp_path):
    with pytest.raises(ModelError):
        score("broken")
    assert not list(tmp_path.iterdir())


def test_graph_write_failure_is_logged_and_report_is_still_written(
    score, tmp_path, caplog
):
    (tmp_path / "graph").write_text("a file where the folder should be")
    result = score("current")
    assert result.graph_error is not None and "was not updated" in caplog.text
    assert_same_rows(result.rings, read_reported_rings(result.reports))


def test_cli_trains_then_scores(spark, tables, tmp_path, capsys):
    input_dir, model_dir, output_dir, scored_dir = (
        tmp_path / name for name in ("in", "model", "out", "scored")
    )
    input_dir.mkdir()
    for name, lines in made_up.build_csv_files().items():
        (input_dir / name).write_text("\n".join(lines))
    Store(spark, output_dir / "graph").commit({"stale": Append(spark.range(1))})

    command = (
        f"train --input {input_dir} --model {model_dir} --output {output_dir} --steps 9"
    )
    assert (
        main([*command.split(), "--report-file", str(output_dir / "rings.json")]) == 0
    )
    report = read_table_text(Store(spark, output_dir / "reports"), "rings")
    assert (output_dir / "rings.json").read_text() == report.removesuffix("\n")
    graph = Store(spark, output_dir / "graph")
    rings = read_reported_rings(Store(spark, output_dir / "reports"))
    assert sorted(graph.tables) == ["accounts", "in_fraud_ring", "related", "rings"]
    assert rings and {ring for ring, _ in rings} <= set(
        load_model(spark, str(model_dir)).ring_ids
    )
    memberships = [(account, ring) for ring, accounts in rings for account in accounts]
    assert_same_rows(graph.read("in_fraud_ring").drop("type"), memberships)
    assert Store(spark, model_dir).read("holdout").count() > 0

    incoming_path = tables.path("txn_incoming")
    assert (
        main(
            f"score --input {incoming_path} --model {model_dir} --output {scored_dir} --frozen".split()
        )
        == 0
    )
    assert (
        Store(spark, scored_dir / "reports").paths("rings")[0]
        in capsys.readouterr().out
    )


def test_cli_scores_requests_and_reports_missing_model(spark, tables, tmp_path, capsys):
    requests_path = tables.path("score_requests")
    weights_path = tables.path("model_weights")
    command = f"answer --input {requests_path} --output {tmp_path} --model {weights_path}".split()
    assert main([*command, "--model-name", "absent"]) == 2
    assert "model 'absent' does not exist" in capsys.readouterr().err
    overrides_path = tables.path("ring_overrides")
    assert (
        main([*command, "--model-name", "current", "--overrides", overrides_path]) == 0
    )
    expected = sorted(rows(run_sql(tables.folder, SCORE_EACH_REQUEST_SQL)))
    assert read_reported_rings(Store(spark, tmp_path / "reports")) == expected


def test_rerun_replaces_only_that_days_report(spark, tables, tmp_path):
    store = Store(spark, tmp_path)
    incoming_df = tables.incoming()
    model = tables.model()
    score_days(store, incoming_df, model, None)
    reports_before = {day: read_reported_rings(store, day) for day in store.tables}
    no_ring_overrides_df = incoming_df.selectExpr(
        "row_seq AS override_seq", "acc_num", "0L AS fraud_ring_id"
    )
    score_days(
        store,
        incoming_df.where("batch_date = '2024-07-02'"),
        model,
        no_ring_overrides_df,
    )
    assert len(reports_before) == 9 and reports_before["2024-07-02"]
    assert {day: read_reported_rings(store, day) for day in store.tables} == {
        **reports_before,
        "2024-07-02": [],
    }


def test_daily_runs_are_appended_exactly_once(spark, tables, tmp_path):
    def submit(predicate: str) -> None:
        scoring_args = tables.model(), tables.overrides()
        daily.append_daily_runs(
            Store(spark, tmp_path), tables.incoming().where(predicate), *scoring_args
        )

    submit("batch_date < '2024-07-04'")
    with pytest.raises(SimulatedCrash), stop_at_commit(1):
        submit("true")
    submit("true")
    submit("batch_date = '2024-07-02'")
    expected = run_sql(tables.folder, stores_sql.GRAPH_APPEND_RUNS_SQL)
    assert_same_rows(
        count_nodes_and_edges_by_run(Store(spark, tmp_path), "batch_date"), expected
    )
    files = Store(spark, tmp_path).read("related").inputFiles()
    assert files and all("/batch_date=" in file for file in files)


def test_membership_upsert_resumes_after_crash(spark, tables, tmp_path):
    def submit(incoming_df) -> None:
        scoring_args = tables.model(), tables.overrides()
        daily.upsert_memberships(
            Store(spark, tmp_path), incoming_df, *scoring_args, days_per_commit=1
        )

    with pytest.raises(SimulatedCrash), stop_at_commit(4):
        submit(tables.incoming())
    assert len(Store(spark, tmp_path).applied) == 3
    submit(tables.incoming())
    submit(tables.incoming())
    expected = run_sql(tables.folder, stores_sql.RING_MEMBERSHIP_UPSERT_SQL)
    assert_same_rows(Store(spark, tmp_path).read("memberships"), expected)
    with pytest.raises(ValueError, match="in order"):
        submit(
            tables.incoming().selectExpr(
                "* EXCEPT (batch_date)", "DATE'2024-01-01' batch_date"
            )
        )


def test_account_node_upsert_is_idempotent_and_order_independent(
    spark, tables, tmp_path
):
    store = Store(spark, tmp_path)
    for predicate in ("batch_date > '2024-07-05'", "true", "batch_date = '2024-07-09'"):
        daily.init_account_nodes(store, tables.history())
        daily.upsert_account_nodes(
            store, tables.incoming().where(predicate), days_per_commit=2
        )
    expected = run_sql(tables.folder, stores_sql.ACCOUNT_NODE_UPSERT_SQL)
    assert_same_rows(store.read("accounts"), expected)


def test_replayed_batch_is_merged_once(spark, tables, tmp_path):
    merge = partial(incremental.apply_delivery, changes_for=incremental.profile_changes)
    merge(Store(spark, tmp_path), "history", tables.history())
    with pytest.raises(SimulatedCrash), stop_at_commit(1):
        merge(Store(spark, tmp_path), "july", tables.incoming(), source_no=1)
    for _ in range(2):
        merge(Store(spark, tmp_path), "july", tables.incoming(), source_no=1)
    expected = run_sql(tables.folder, stores_sql.PROFILE_INCREMENTAL_MERGE_SQL)
    assert_same_rows(incremental.read_stored_profiles(Store(spark, tmp_path)), expected)


def test_discovers_ring_with_held_out_labels(spark, sample_tables):
    tables = Tables(spark, sample_tables)
    labels = collect_by_account(label_accounts(tables.history()), "fraud_ring_id")
    active_accounts = {
        row.acc_num for row in tables.incoming().select("acc_num").distinct().collect()
    }
    members = {
        ring: {a for a in active_accounts if labels.get(a) == ring}
        for ring in set(labels.values())
    }
    held_out_ring = max(members.keys() - {0}, key=lambda ring: len(members[ring]))
    history_df = tables.history().selectExpr(
        "* EXCEPT (fraud_ring_id)",
        f"nullif(fraud_ring_id, {held_out_ring}) AS fraud_ring_id",
    )
    candidates = collect_by_account(
        discover_rings(history_df, tables.incoming()), "candidate"
    )
    groups = [
        {a for a in candidates if candidates[a] == candidate_id}
        for candidate_id in set(candidates.values())
    ]
    jaccard_scores = [
        len(group & members[held_out_ring]) / len(group | members[held_out_ring])
        for group in groups
    ]
    assert max(jaccard_scores) > 0.5
    assert {labels.get(account, 0) for account in candidates} <= {0, held_out_ring}
