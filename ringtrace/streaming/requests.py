"""Streaming job that scores a feed of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringtrace.functions.columns import aliased_exprs
from ringtrace.operators.rings import collect_rings
from ringtrace.plans.incremental import Changes
from ringtrace.plans.ingest import records_to_transactions
from ringtrace.plans.scoring import score_batch
from ringtrace.runtime.scratch import materialize
from ringtrace.sources.models import Model
from ringtrace.sources.requests import (
    get_accepted_records,
    deduplicate_requests,
    parse_requests,
)
from ringtrace.sources.store import Append, Store
from ringtrace.streaming.feeds import Feed


def serve_requests(
    feed: Feed, model: Model, overrides: DataFrame | None, folder: str
) -> StreamingQuery:
    """Append one response per request to ``answers``, ignoring duplicate deliveries."""

    def build_changes(store: Store, batch_df: DataFrame) -> Changes:
        new_requests = deduplicate_requests(batch_df)
        if "answers" in store.tables:
            processed_ids = store.read(
                "answers", new_requests.select("request_id")
            ).select("request_id")
            new_requests = new_requests.join(processed_ids, "request_id", "left_anti")
        responses = build_responses(new_requests, model, overrides)
        return {"answers": Append(responses, lookup_by=["request_id"])}

    return feed.merge_into(feed.requests(), folder, build_changes)


def build_responses(
    requests: DataFrame, model: Model, overrides: DataFrame | None
) -> DataFrame:
    """Score each distinct request independently and return its status, account count and rings.

    A response fits in one row because it lists no more accounts than its single-row request.
    """
    by = ["request_id"]
    parsed_df = materialize(parse_requests(requests))
    scored = score_batch(
        records_to_transactions(get_accepted_records(parsed_df)), model, overrides, by
    )
    rings = (
        collect_rings(scored.members, by)
        .groupBy(*by)
        .agg(
            *aliased_exprs(
                rings="sort_array(collect_list(struct(fraud_ring_id, accounts)))"
            )
        )
    )
    status = """CASE WHEN bool_or(reason IS NULL) THEN 'scored'
                     WHEN bool_or(reason = 'invalid_payload') THEN 'invalid'
                     ELSE 'empty' END"""
    return (
        parsed_df.groupBy(*by)
        .agg(
            *aliased_exprs(
                status=status,
                n_accounts="count(DISTINCT IF(reason IS NULL, acc_num, NULL))",
            )
        )
        .join(rings, by, "left")
        .selectExpr(*by, "status", "n_accounts", "coalesce(rings, array()) AS rings")
    )
