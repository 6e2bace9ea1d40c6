"""The property graph as four tables that a graph database can bulk-load.

``accounts`` and ``rings`` hold the Account and FraudRing nodes; ``related`` and
``in_fraud_ring`` hold the edges. The ``by`` columns identify the run that a row belongs to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ringtrace.functions.columns import aliased_exprs
from ringtrace.operators.ordering import top_overall
from ringtrace.settings import FEATURES
from ringtrace.sources.store import Replace, Store

# Account node properties and their types, excluding acc_num.
ACCOUNT_PROPERTIES = {
    "amt_mean": "double",
    "amt_std": "double",
    "trans_count": "long",
    "state": "long",
    "zip": "long",
    "city_pop": "double",
    "unix_time_mean": "double",
    "time_span": "double",
    "ip_trans_freq": "double",
    "ip_address": "string",
}

# CSV options that preserve surrounding whitespace, commas, quotes, backslashes and line breaks.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# CSV header for each table, in the openCypher bulk load format.
BULK_HEADERS = {
    "accounts": ["acc_num:ID(Account)", *map(":".join, ACCOUNT_PROPERTIES.items())],
    "related": [":START_ID(Account)", ":END_ID(Account)", ":TYPE"],
    "rings": ["ring_id:ID(FraudRing)"],
    "in_fraud_ring": [":START_ID(Account)", ":END_ID(FraudRing)", ":TYPE"],
}


def build_account_tables(
    accounts: DataFrame,
    feature_exprs: Sequence[str],
    edges: DataFrame,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build the Account node and RELATED edge tables.

    ``feature_exprs`` holds one SQL expression per feature, scaled or unscaled. The IP address is
    stored as its original string.
    """
    exprs = {**dict(zip(FEATURES, feature_exprs)), "ip_address": "ip_address"}
    exprs["trans_count"] = f"greatest({exprs['trans_count']}, 0)"
    casts = {
        name: f"CAST({exprs[name]} AS {dtype})"
        for name, dtype in ACCOUNT_PROPERTIES.items()
    }
    return {
        "accounts": accounts.select(*by, "acc_num", *aliased_exprs(**casts)),
        "related": edges.selectExpr(*by, "src", "dst", "'RELATED' AS type"),
    }


def build_ring_tables(
    members: DataFrame, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the FraudRing node and IN_FRAUD_RING edge tables."""
    edges = members.selectExpr(
        *by, "acc_num", "fraud_ring_id AS ring_id", "'IN_FRAUD_RING' AS type"
    )
    return {"rings": edges.select(*by, "ring_id").distinct(), "in_fraud_ring": edges}


def drop_dangling_edges(
    tables: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Drop edges that reference a missing Account node, e.g. after filtering ``accounts``.

    A FraudRing node is retained even if all its members are removed.
    """
    filtered = dict(tables)
    for name, key in (
        ("related", "src"),
        ("related", "dst"),
        ("in_fraud_ring", "acc_num"),
    ):
        nodes = tables["accounts"].selectExpr(*by, f"acc_num AS {key}")
        filtered[name] = (
            filtered[name]
            .join(nodes, [*by, key], "left_semi")
            .select(*filtered[name].columns)
        )
    return filtered


def export_for_bulk_load(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the store with CSV tables and write each table's header to ``headers/``."""
    for name in tables:
        header_path = store.folder / "headers" / f"{name}.csv"
        if not header_path.exists():
            header_path.create(f"{','.join(BULK_HEADERS[name])}\n".encode())
    changes = {
        name: Replace(df, file_format="csv", options=CSV_OPTIONS)
        for name, df in tables.items()
    }
    store.commit(changes, start_over=True)


def read_graph_table(store: Store, name: str) -> DataFrame:
    """Read a graph table, treating empty CSV fields as "" since graph strings are never null."""
    return store.read(name).fillna("")


def read_account_nodes(store: Store) -> DataFrame:
    """Read the Account nodes with their out-degree over ``related`` edges."""
    edges_by_src = read_graph_table(store, "related").groupBy(
        *aliased_exprs(acc_num="src")
    )
    return (
        read_graph_table(store, "accounts")
        .join(edges_by_src.agg(*aliased_exprs(related="count(*)")), "acc_num", "left")
        .fillna({"related": 0})
    )


def read_relationships(store: Store) -> DataFrame:
    """Read all edges as (src, dst, type). For memberships, ``dst`` is the ring ID as a string."""
    memberships = read_graph_table(store, "in_fraud_ring")
    related = read_graph_table(store, "related").select("src", "dst", "type")
    return related.union(memberships.selectExpr("acc_num", "string(ring_id)", "type"))


def get_first_ring_matches(store: Store, limit: int = 50) -> DataFrame:
    """Return the first ``limit`` Account-to-FraudRing paths, ordered by ring and account."""
    matches = (
        read_graph_table(store, "in_fraud_ring")
        .join(read_graph_table(store, "accounts"), "acc_num")
        .join(read_graph_table(store, "rings"), "ring_id")
        .select("ring_id", "acc_num", "amt_mean", "trans_count", "ip_address")
    )
    return top_overall(matches, ["ring_id", "acc_num"], limit, "match_no")


def count_nodes_and_edges_by_run(store: Store, run_col: str) -> DataFrame:
    """Count the nodes and edges of each type, grouped by ``run_col``."""
    metrics = {
        "accounts": "account_nodes",
        "related": "related_edges",
        "rings": "ring_nodes",
        "in_fraud_ring": "ring_edges",
    }
    tagged_dfs = [
        store.read(name).selectExpr(run_col, f"'{name}' AS kind") for name in metrics
    ]
    counts = {metric: f"count_if(kind = '{name}')" for name, metric in metrics.items()}
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(run_col)
        .agg(*aliased_exprs(**counts))
    )
