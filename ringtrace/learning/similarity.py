"""Approximate nearest neighbor search over account embeddings.

Accounts are recursively partitioned around random pivots until every cell is small, and distances
are only computed within a cell. At the upper levels each account is replicated to several nearby
cells, so true neighbors are rarely separated permanently. Rows carry the 20 inputs, and embeddings
are computed inside tasks. Once a cell fits in one task, all remaining splits happen there, so
further replicas are never shuffled.

The recall of a single pass drops as the number of accounts grows, so the search is repeated with
new pivots. Recall is estimated as the fraction of a pass's matches that were already known, and is
used as the stopping criterion.
"""

from __future__ import annotations

import itertools
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.kernels.nearest import CellSplitConfig, assign_to_pivots, nearest_in_cell
from ringtrace.kernels.network import Network
from ringtrace.learning.neighborhoods import Neighborhoods
from ringtrace.operators.ordering import top_per_group
from ringtrace.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_scoped,
)
from ringtrace.settings import SEED

MAX_CELL_ACCOUNTS = 1024
MAX_PIVOTS = 1000
MEMBERS_PER_TASK = 10_000
COPIES_PER_LEVEL = (3, 2, 2)
LEVELS_IN_TASK = 6
TARGET_RECALL = 0.93

_MATCHES_SCHEMA = "acc_num string, others array<string>, distances array<double>"


def find_similar_accounts(
    neighborhoods: Neighborhoods, network: Network, k: int = 5
) -> DataFrame:
    """Return ``k`` approximate nearest neighbors per account, with exact distance and ``match_rank``."""
    points = neighborhoods.accounts.select("acc_num", "inputs")
    # Candidates for every cell, so that an account in a tiny cell still gets k matches.
    fallback_candidates = points.orderBy("acc_num").limit(k + 1).toArrow()

    def search_cells(members: DataFrame, seed: int, level: int) -> DataFrame:
        levels = range(level, level + LEVELS_IN_TASK)
        split_config = CellSplitConfig(
            MAX_CELL_ACCOUNTS, MAX_PIVOTS, list(map(_copies_at_level, levels))
        )
        hash_cols = aliased_exprs(
            lots=f"array({to_sql_list(_lot(seed, n) for n in levels)})",
            pivot_lots=f"array({to_sql_list(f'xxhash64({_lot(seed, n)})' for n in levels)})",
        )

        def search_cell(cell: pa.Table) -> pa.Table:
            return nearest_in_cell(cell, fallback_candidates, network, k, split_config)

        cells = members.repartition("cell").select("*", *hash_cols).groupBy("cell")
        return cells.applyInArrow(search_cell, _MATCHES_SCHEMA)

    def run_pass(seed: int) -> DataFrame:
        levels = enumerate(_build_task_cells(points, network, seed))
        return reduce(
            DataFrame.union,
            [search_cells(cells, seed, level) for level, cells in levels],
        )

    best_matches = None
    for seed in itertools.count(SEED):
        pass_matches = materialize_scoped(points.sparkSession, partial(run_pass, seed))
        best_matches, metrics = _merge_matches(best_matches, pass_matches, k)
        if metrics["known"] >= TARGET_RECALL * metrics["found"]:
            break
    ranked = top_per_group(
        best_matches, ["acc_num"], "distance, other_acc_num", k, "match_rank"
    )
    return ranked.select("acc_num", "match_rank", "other_acc_num", "distance")


def _merge_matches(
    best_matches: DataFrame | None, pass_matches: DataFrame, k: int
) -> tuple[DataFrame, dict]:
    """Merge a pass into the top ``k`` matches per account and return them with metrics.

    ``found`` counts the retained matches from this pass, and ``known`` how many were seen before.
    """
    matches = pass_matches.selectExpr("*", "true AS found", "false AS known")
    if best_matches is not None:
        list_aggs = aliased_exprs(
            others="collect_list(other_acc_num)", distances="collect_list(distance)"
        )
        known_matches = best_matches.groupBy("acc_num").agg(*list_aggs)
        matches = matches.union(known_matches.selectExpr("*", "false", "true"))
    # Each account is in few cells, so one shuffle by account serves both aggregation and ranking.
    explode_expr = "inline(arrays_zip(others, distances)) AS (other_acc_num, distance)"
    matches = matches.repartition("acc_num").selectExpr(
        "acc_num", "found", "known", explode_expr
    )
    merged = matches.groupBy("acc_num", "other_acc_num").agg(
        *aliased_exprs(distance="min(distance)", found="any(found)", known="any(known)")
    )
    # Break distance ties in favor of known matches, so an equidistant match doesn't count as new.
    order_by = "round(distance, 9), known DESC, other_acc_num"
    top_matches = top_per_group(merged, ["acc_num"], order_by, k)
    return materialize_with_metrics(
        top_matches, found="count_if(found)", known="count_if(found AND known)"
    )


def _build_task_cells(
    points: DataFrame, network: Network, seed: int
) -> list[DataFrame]:
    """Return, for each level, the members of the cells that first fit in one task at that level."""
    members = points.selectExpr("*", "'' AS cell")
    members_by_level = []
    max_cell_size = max(MEMBERS_PER_TASK, MAX_CELL_ACCOUNTS)
    for level in itertools.count():
        cell_sizes = members.groupBy("cell").agg(*aliased_exprs(size="count(*)"))
        oversized, num_oversized = materialize_with_count(
            cell_sizes.where(f"size > {max_cell_size}")
        )
        if not num_oversized:
            return [*members_by_level, members]
        members_by_level.append(members.join(oversized, "cell", "left_anti"))
        hashed_members = members.join(oversized, "cell").selectExpr(
            "*", f"{_lot(seed, level)} AS lot"
        )
        assignments = materialize(
            _split_cells(hashed_members, network, _copies_at_level(level))
        )
        members = assignments.selectExpr("acc_num", "inputs", "explode(cells) AS cell")


def _copies_at_level(level: int) -> int:
    return COPIES_PER_LEVEL[level] if level < len(COPIES_PER_LEVEL) else 1


def _lot(seed: int, level: int) -> str:
    return f"xxhash64({seed}, {level}, acc_num)"


def _split_cells(members: DataFrame, network: Network, num_copies: int) -> DataFrame:
    """Split cells around up to ``MAX_PIVOTS`` pivots, targeting a quarter of ``MAX_CELL_ACCOUNTS``."""
    last_chunk = f"size DIV {MEMBERS_PER_TASK}"
    num_pivots = f"least(size * {4 * num_copies} DIV {MAX_CELL_ACCOUNTS}, {MAX_PIVOTS})"
    # Hashes are uniform, so the probability that this prefilter drops a pivot is below 1e-20.
    pivot_candidates = members.where(
        f"lot / {2**64}D + 0.5D <= (2 * {num_pivots} + 100) / size"
    )
    pivots = (
        top_per_group(pivot_candidates, ["cell"], "lot, acc_num", MAX_PIVOTS)
        .where(f"place <= {num_pivots}")
        .selectExpr(
            "cell",
            "inputs",
            "xxhash64(lot) AS lot",
            "concat(cell, '/', place) AS child",
            f"explode(sequence(0L, {last_chunk})) AS chunk",
        )
    )

    def assign_chunk(chunk: pa.Table, cell_pivots: pa.Table) -> pa.Table:
        return assign_to_pivots(chunk, cell_pivots, network, num_copies)

    return (
        members.selectExpr("*", f"pmod(lot, {last_chunk} + 1) AS chunk")
        .groupBy("cell", "chunk")
        .cogroup(materialize(pivots).groupBy("cell", "chunk"))
        .applyInArrow(
            assign_chunk, "acc_num string, inputs array<double>, cells array<string>"
        )
    )
