"""Convert profiles to model features by dictionary-encoding strings, then standardizing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.operators.joins import with_totals
from ringtrace.operators.ordering import with_row_index
from ringtrace.runtime.scratch import materialize, materialize_with_metrics
from ringtrace.runtime.session import create_small_dataframe
from ringtrace.settings import FEATURES, FeatureConfig

UNKNOWN_CODE = -1
MIN_DEVIATION = 1e-9

_ZIP_NUMBER = r"IF(zip RLIKE r'^[0-9]{1,15}\z', try_cast(zip AS BIGINT), 0)"


@dataclass(frozen=True)
class Encoder:
    """The feature config, fitted codes and scaling statistics used to encode profiles."""

    recipe: FeatureConfig
    codes: DataFrame
    scales: DataFrame


def fit_codes(
    profiles: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build dictionaries as (feature, value, accounts, code) rows, with codes in value order."""
    stack_args = to_sql_list(f"'{column}', {column}" for column in columns)
    value_counts = (
        profiles.selectExpr(
            *by, f"stack({len(columns)}, {stack_args}) AS (feature, value)"
        )
        .where("value IS NOT NULL")
        .groupBy(*by, "feature", "value")
        .agg(*aliased_exprs(accounts="count(*)"))
    )
    return with_row_index(value_counts, ["value"], "code", within=[*by, "feature"])


def apply_codes(
    profiles: DataFrame,
    codes: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_code`` for each column; null and unknown values get ``UNKNOWN_CODE``."""
    # Every join uses the whole dictionary, so Spark indexes it once and reuses the exchange.
    entries = codes.selectExpr(*by, "concat(feature, ':', value) AS entry", "code")
    for column in columns:
        profiles = (
            profiles.selectExpr("*", f"concat('{column}:', {column}) AS entry")
            .join(entries, [*by, "entry"], "left")
            .selectExpr(*profiles.columns, f"code AS {column}_code")
        )
    return profiles.fillna({f"{column}_code": UNKNOWN_CODE for column in columns})


def raw_feature_expr(feature: str, config: FeatureConfig) -> str:
    """Return the SQL for a feature's unscaled value. An unencoded zip is parsed as an integer."""
    if feature in config.coded:
        return f"{feature}_code"
    return _ZIP_NUMBER if feature == "zip" else feature


def fit_scales(
    encoded: DataFrame, config: FeatureConfig, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized encoded profiles and their scaling statistics.

    The statistics have one row per batch, with the mean and population standard deviation of each
    scaled feature. For a single batch, they are collected while the profiles are written.
    """
    stat_exprs = {}
    for feature in config.scaled:
        stat_exprs[f"{feature}_center"] = f"avg({raw_feature_expr(feature, config)})"
        stat_exprs[f"{feature}_spread"] = (
            f"stddev_pop({raw_feature_expr(feature, config)})"
        )
    if by:
        encoded = materialize(encoded)
        return encoded, materialize(
            encoded.groupBy(*by).agg(*aliased_exprs(**stat_exprs))
        )
    encoded, stats = materialize_with_metrics(encoded, **stat_exprs)
    schema = to_sql_list(f"{name} double" for name in stats)
    return encoded, create_small_dataframe(
        encoded.sparkSession, [stats.values()], schema
    )


def assemble_features(
    encoded: DataFrame, scales: DataFrame, config: FeatureConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``features``, the ten model inputs. Missing values and constant features become 0."""

    def build_feature_expr(feature: str) -> str:
        value_expr = f"double({raw_feature_expr(feature, config)})"
        if feature in config.scaled:
            z_score = f"({value_expr} - {feature}_center) / {feature}_spread"
            value_expr = f"IF({feature}_spread > {MIN_DEVIATION}, {z_score}, NULL)"
        return f"coalesce({value_expr}, 0D)"

    features = f"array({to_sql_list(map(build_feature_expr, FEATURES))}) AS features"
    return with_totals(encoded, scales, by).selectExpr(*encoded.columns, features)


def index_by_first_appearance(
    transactions: DataFrame, output_col: str = "node_id"
) -> DataFrame:
    """Assign consecutive node ids to accounts in order of first appearance in the input."""
    first_rows = transactions.groupBy("acc_num").agg(
        *aliased_exprs(first_seq="min(row_seq)")
    )
    return with_row_index(first_rows, ["first_seq", "acc_num"], output_col).drop(
        "first_seq"
    )


def index_by_key(accounts: DataFrame, output_col: str = "node_id") -> DataFrame:
    """Add consecutive node ids, ordered by ``acc_num``, to a table of distinct accounts."""
    return with_row_index(accounts, ["acc_num"], output_col)


def join_endpoint_attributes(
    edges: DataFrame, nodes: DataFrame, key: str = "acc_num"
) -> DataFrame:
    """Add the node columns of both endpoints as ``src_*`` and ``dst_*``.

    Given a node index, this maps accounts to node ids, or the reverse if ``key`` is the id column.
    """
    for endpoint in ("src", "dst"):
        renames = {
            name: endpoint if name == key else f"{endpoint}_{name}"
            for name in nodes.columns
        }
        edges = edges.join(nodes.withColumnsRenamed(renames), endpoint)
    return edges
