"""Streaming job tests covering out-of-order micro-batches, crashes and restarts."""

from __future__ import annotations

import os
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ringtrace.plans.incremental import stored_edges, read_stored_profiles
from ringtrace.queries import streams_sql
from ringtrace.queries.tables import Tables
from ringtrace.sources.store import Store
from ringtrace.streaming import transactions
from ringtrace.streaming.feeds import Feed, await_all
from ringtrace.streaming.requests import serve_requests
from ringtrace.streaming.sessions import maintain_sessions, shared_sessions
from tests import made_up
from tests.support import assert_same_rows, rows, run_sql, stop_at_commit

SECONDS_PER_MONTH = 30 * 24 * 3600


class StreamHarness:
    """A job's file source and output directory. Each new file has an older mtime than the last."""

    def __init__(self, spark, folder):
        self.inbox = folder / "inbox"
        self.output = str(folder / "output")
        self.inbox.mkdir()
        self.feed = Feed(spark, str(self.inbox), files_per_batch=1)

    @property
    def store(self) -> Store:
        return Store(self.feed.spark, self.output)

    def run(self, job, records=None, table_name="txn_incoming") -> None:
        if records:
            file_index = len(list(self.inbox.iterdir()))
            path = self.inbox / f"{file_index}.parquet"
            mtime = time.time() - file_index * SECONDS_PER_MONTH
            made_up.write_table(path, table_name, records)
            os.utime(path, (mtime, mtime))
        queries = job(self.feed, folder=self.output)
        await_all(*(queries if isinstance(queries, list) else [queries]))

    def run_with_stops(
        self, job, records, table_name="txn_incoming", setup_commits=0
    ) -> None:
        """Run three micro-batches, crashing just before one commit and just after another."""
        self.run(job, records[::3], table_name)
        with pytest.raises(StreamingQueryException), stop_at_commit(setup_commits + 1):
            self.run(job, records[1::3], table_name)
        with pytest.raises(StreamingQueryException), stop_at_commit(
            setup_commits + 1, after=True
        ):
            self.run(job)
        self.run(job, records[2::3], table_name)


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def expected(odd_tables):
    return partial(run_sql, odd_tables)


def make_shared_ip_payments(**time_by_account: int) -> list[dict]:
    return [
        {
            "row_seq": unix_time,
            "acc_num": account,
            "ip_address": "ip",
            "unix_time": unix_time,
            "amt": 1.0,
        }
        for account, unix_time in time_by_account.items()
    ]


def test_ingest_deduplicates_rows_regardless_of_arrival_delay(spark, rig, expected):
    for batch_index in range(3):
        rig.run(transactions.land_transactions, made_up.incoming()[batch_index::3])
    landed_df = transactions.read_landed(spark, rig.output)
    assert_same_rows(landed_df, expected(streams_sql.STREAM_TRANSACTION_INGEST_SQL))
    assert_same_rows(
        transactions.read_landed(spark, rig.output, "quarantine").select("row_seq"),
        expected("SELECT DISTINCT row_seq FROM txn_incoming WHERE acc_num IS NULL"),
    )


def test_alerts(spark, rig, odd_tables, expected):
    job = partial(
        transactions.alert_on_ring_ips, history=Tables(spark, odd_tables).history()
    )
    rig.run_with_stops(job, made_up.incoming(), setup_commits=1)
    assert_same_rows(
        rig.store.read("alerts"), expected(streams_sql.STREAM_RING_IP_ALERTS_SQL)
    )


def test_profiles(rig, expected, as_if_large):
    rig.run_with_stops(transactions.maintain_profiles, made_up.incoming())
    assert_same_rows(
        read_stored_profiles(rig.store),
        expected(streams_sql.STREAM_ACCOUNT_PROFILE_SQL),
    )


@pytest.mark.parametrize(
    ("family", "sql"),
    [
        ("burst", streams_sql.STREAM_BURST_EDGES_SQL),
        ("ip", streams_sql.STREAM_SHARED_IP_EDGES_SQL),
    ],
    ids=["burst", "ip"],
)
def test_edges(rig, expected, as_if_large, family, sql):
    rig.run_with_stops(
        partial(transactions.maintain_edges, families=[family]), made_up.incoming()
    )
    assert_same_rows(stored_edges(rig.store).select("src", "dst"), expected(sql))


def test_sessions(rig, expected):
    rig.run_with_stops(maintain_sessions, made_up.incoming())
    assert_same_rows(
        shared_sessions(rig.store), expected(streams_sql.STREAM_BURST_SESSIONS_SQL)
    )


def test_requests_are_answered_exactly_once(spark, rig, odd_tables, expected):
    tables = Tables(spark, odd_tables)
    job = partial(serve_requests, model=tables.model(), overrides=tables.overrides())
    rig.run_with_stops(job, made_up.requests(), "score_requests")
    assert_same_rows(
        rig.store.read("answers"), expected(streams_sql.STREAM_SCORE_REQUESTS_SQL)
    )


def test_late_row_within_burst_retracts_existing_edge(rig):
    job = partial(transactions.maintain_edges, families=["burst"])
    rig.run(job, make_shared_ip_payments(a=-100, c=100))
    assert_same_rows(stored_edges(rig.store).select("src", "dst"), ["ac", "ca"])
    rig.run(job, make_shared_ip_payments(b=0))
    assert_same_rows(
        stored_edges(rig.store).select("src", "dst"), ["ab", "ba", "bc", "cb"]
    )


def test_second_shared_ip_does_not_write_duplicate_edge(spark, rig):
    job = partial(transactions.maintain_edges, families=["ip"])
    for ip in ("first", "second"):
        rig.run(
            job,
            [
                {"acc_num": account, "trans_num": "t", "ip_address": ip}
                for account in "abab"
            ],
        )
    pairs_df = spark.read.parquet(*rig.store.paths("pairs")).select("acc_a", "acc_b")
    assert_same_rows(pairs_df, ["aa", "ab", "bb"])


def test_late_row_merges_two_sessions(rig):
    rig.run(maintain_sessions, make_shared_ip_payments(a=0, b=299, c=599, d=600))
    assert shared_sessions(rig.store).count() == 2
    rig.run(maintain_sessions, make_shared_ip_payments(a=400))
    assert rows(shared_sessions(rig.store)) == [("ip", 0, 600, 5, 4, 5.0)]


@pytest.mark.parametrize(
    ("job", "read"),
    [(transactions.maintain_edges, stored_edges), (maintain_sessions, shared_sessions)],
)
def test_batch_without_valid_rows_leaves_output_unchanged(rig, job, read):
    rig.run(job, make_shared_ip_payments(a=0, b=1))
    rows_before = rows(read(rig.store))
    rig.run(job, [{"row_seq": 9}])
    assert rows_before and rig.store.version == 2
    assert_same_rows(read(rig.store), rows_before)


def test_running_stream_picks_up_new_files(rig):
    query = maintain_sessions(replace(rig.feed, interval="1 second"), rig.output)
    try:
        for file_index, records in enumerate(
            [make_shared_ip_payments(a=0), make_shared_ip_payments(a=0, b=5)]
        ):
            made_up.write_table(rig.inbox / ".arriving", "txn_incoming", records)
            (rig.inbox / ".arriving").rename(rig.inbox / f"{file_index}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(shared_sessions(rig.store)) == [("ip", 0, 5, 2, 2, 2.0)]


def test_restart_fails_when_store_checkpoint_is_missing(rig):
    rig.run(transactions.maintain_profiles, make_shared_ip_payments(a=0))
    Path(rig.output, "checkpoint").rename(Path(rig.output, "misplaced"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        rig.run(transactions.maintain_profiles, make_shared_ip_payments(b=1))


def test_single_account_batch_reads_only_its_summary_bucket(spark, rig):
    initial_records = [
        {"row_seq": i, "acc_num": str(i), "amt": 1.0} for i in range(100)
    ]
    rig.run(transactions.maintain_profiles, initial_records)
    (summaries_path,) = rig.store.paths("summaries")
    bucket = (
        spark.read.parquet(summaries_path).where("acc_num = '7'").first()["_bucket"]
    )
    other_bucket_files = [
        f
        for f in Path(summaries_path).glob("*/part-*")
        if f.parent.name != f"_bucket={bucket}"
    ]
    for file in other_bucket_files:
        # Corrupt the file on purpose so that the batch fails if it is read.
        file.write_bytes(b"not Parquet")
    rig.run(
        transactions.maintain_profiles, [{"row_seq": 100, "acc_num": "7", "amt": 3.0}]
    )
    summary_df = rig.store.read("summaries", spark.sql("SELECT '7' AS acc_num"))
    assert other_bucket_files and rows(summary_df.select("amt_n", "amt_mean")) == [
        (2, 2.0)
    ]


def test_deduplication_state_is_persisted_to_disk(rig):
    rig.run(transactions.land_transactions, made_up.incoming()[:10])
    assert list(Path(rig.output).glob("landed/checkpoint/state/**/*.changelog"))
