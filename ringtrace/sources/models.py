"""Model persistence. Weights are stored with one record per matrix row and validated on load."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.functions.columns import finite_or_null, to_sql_list, aliased_exprs
from ringtrace.kernels.network import Network
from ringtrace.learning.training import get_model_shape, unflatten
from ringtrace.operators.encoding import Encoder
from ringtrace.runtime.files import SharedPath
from ringtrace.runtime.scratch import materialize
from ringtrace.runtime.session import create_small_dataframe
from ringtrace.settings import (
    MAX_PARAMETERS,
    SCORER_SHAPE,
    FeatureConfig,
    ModelShape,
    TrainingSettings,
)
from ringtrace.sources.store import Replace, Store

DEFECT_COLUMNS = ("missing_rows", "unexpected_rows", "wrong_width_rows", "bad_values")


class ModelError(ValueError):
    """Raised when a model is missing or invalid."""


@dataclass(frozen=True)
class Model:
    """A network with optional per-class ring IDs, training settings and fitted encoder."""

    network: Network
    ring_ids: tuple[int, ...] | None = None
    settings: TrainingSettings | None = None
    encoder: Encoder | None = None


def iter_tensors(network: Network) -> Iterator[tuple[str, np.ndarray]]:
    """Yield (name, view) pairs for the six stored tensors, each with one row per output unit."""
    for name, layer in zip(("layer1", "layer2"), network):
        input_dim = len(layer) // 2
        yield f"{name}_neighbor", layer[:input_dim].T
        yield f"{name}_self", layer[input_dim:-1].T
        yield f"{name}_bias", layer[-1:].T


def build_tensor_table(
    spark: SparkSession, network: Network, column: str = "weights"
) -> DataFrame:
    rows = [
        (name, row_no, row)
        for name, tensor in iter_tensors(network)
        for row_no, row in enumerate(tensor.tolist())
    ]
    schema = f"tensor string, row_no int, {column} array<double>"
    return create_small_dataframe(spark, rows, schema).coalesce(1)


def validate_models(weights: DataFrame, shape: ModelShape = SCORER_SHAPE) -> DataFrame:
    """Return ``parameters``, the ``DEFECT_COLUMNS`` counts and ``is_valid`` per ``model_name``."""
    expected = {
        name: tensor.shape for name, tensor in iter_tensors(_build_zero_network(shape))
    }
    when_clauses = " ".join(
        f"WHEN tensor = '{name}' AND row_no BETWEEN 0 AND {n_rows - 1} THEN {width}"
        for name, (n_rows, width) in expected.items()
    )
    present_count = "count(DISTINCT IF(width IS NULL, NULL, tensor), row_no)"
    agg_exprs = aliased_exprs(
        parameters="sum(length)",
        missing_rows=f"{sum(n_rows for n_rows, _ in expected.values())} - {present_count}",
        unexpected_rows="count_if(width IS NULL)",
        wrong_width_rows="count_if(length != width)",
        bad_values="sum(bad)",
    )
    return (
        weights.selectExpr(
            "model_name",
            "tensor",
            "row_no",
            f"CASE {when_clauses} END AS width",
            "coalesce(array_size(weights), 0) AS length",
            f"coalesce(array_size(filter(weights, w -> {finite_or_null('w')} IS NULL)), 0) AS bad",
        )
        .groupBy("model_name")
        .agg(*agg_exprs)
        .selectExpr("*", f"{' + '.join(DEFECT_COLUMNS)} = 0 AS is_valid")
    )


def model_from_table(
    weights: DataFrame, name: str, shape: ModelShape = SCORER_SHAPE
) -> Model:
    """Load the named model from a weights table, raising ``ModelError`` if validation fails.

    Collects at most one extra row, and one extra weight per row, beyond what a valid model needs.
    """
    model_df = weights.where(F.col("model_name") == name)
    network = _build_zero_network(shape)
    unfilled = {
        (n, i): row
        for n, tensor in iter_tensors(network)
        for i, row in enumerate(tensor)
    }
    max_width = max(shape.features, shape.hidden_units)
    truncated_df = model_df.selectExpr(
        "tensor", "row_no", f"slice(weights, 1, {max_width + 1})"
    )
    for tensor_name, row_no, values in truncated_df.take(len(unfilled) + 1):
        row = unfilled.pop((tensor_name, row_no), None)
        if row is None or len(values or ()) != len(row):
            raise _build_model_error(model_df, name, shape)
        row[:] = np.array(values, dtype=float)
    if unfilled or not all(np.isfinite(layer).all() for layer in network):
        raise _build_model_error(model_df, name, shape)
    return Model(network)


def publish_valid_models(weights: DataFrame, folder: str) -> DataFrame:
    """Save and verify each valid model at ``<folder>/model-<name>``; report on all models."""
    spark = weights.sparkSession
    report = materialize(validate_models(weights))
    for (name,) in report.where("is_valid").select("model_name").collect():
        model = model_from_table(weights, name)
        path = f"{folder}/model-{quote(name, safe='')}"
        save_model(spark, path, model)
        if not all(map(np.array_equal, model.network, load_model(spark, path).network)):
            raise ModelError(
                f"model '{name}' was not read back from {path} as it was written"
            )
    return report


def save_model(spark: SparkSession, path: str, model: Model) -> None:
    """Save ``model`` to ``path``, replacing any model already stored there."""
    tables = {"weights": build_tensor_table(spark, model.network)}
    metadata = {
        "shape": asdict(get_model_shape(model.network)),
        "ring_ids": model.ring_ids,
        "settings": model.settings and asdict(model.settings),
        "recipe": model.encoder and asdict(model.encoder.recipe),
    }
    if model.encoder:
        tables.update(codes=model.encoder.codes, scales=model.encoder.scales)
    changes = {name: Replace(df) for name, df in tables.items()}
    Store(spark, path).commit(changes, notes=metadata, start_over=True)


def load_model(spark: SparkSession, path: str, name: str | None = None) -> Model:
    """Load a model from its directory, or from a Parquet weights table if ``name`` is given."""
    if name is not None:
        if not SharedPath(spark, path).exists():
            raise ModelError(f"the model table {path} does not exist")
        return model_from_table(spark.read.parquet(path), name)
    store = Store(spark, path)
    if "weights" not in store.tables:
        raise ModelError(f"no model has been saved in {path}")
    shape = ModelShape(**store.notes["shape"])
    ring_ids = store.notes["ring_ids"]
    if ring_ids is not None and len(ring_ids) != shape.classes:
        raise ModelError(
            f"{path} has {len(ring_ids)} ring ids for {shape.classes} classes"
        )
    weights = store.read("weights").withColumn("model_name", F.lit(path))
    return Model(
        model_from_table(weights, path, shape).network,
        ring_ids and tuple(ring_ids),
        store.notes["settings"] and TrainingSettings(**store.notes["settings"]),
        store.notes["recipe"] and load_encoder(spark, path),
    )


def save_encoder(spark: SparkSession, path: str, encoder: Encoder) -> None:
    changes = {"codes": Replace(encoder.codes), "scales": Replace(encoder.scales)}
    Store(spark, path).commit(changes, notes={"recipe": asdict(encoder.recipe)})


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    store = Store(spark, path)
    codes = store.read("codes")
    scales = store.read("scales")
    config = FeatureConfig(
        **{key: tuple(names) for key, names in store.notes["recipe"].items()}
    )
    return Encoder(config, codes, scales)


def _build_model_error(model_df: DataFrame, name: str, shape: ModelShape) -> ModelError:
    report = validate_models(model_df, shape).first()
    if report is None:
        return ModelError(f"model '{name}' does not exist")
    defects = to_sql_list(
        f"{defect}={report[defect]}" for defect in DEFECT_COLUMNS if report[defect]
    )
    return ModelError(f"model '{name}' is invalid: {defects or 'repeated rows'}")


def _build_zero_network(shape: ModelShape) -> Network:
    if shape.parameters > MAX_PARAMETERS:
        raise ModelError(f"{shape} has more than {MAX_PARAMETERS} parameters")
    return unflatten(np.zeros(shape.parameters), shape)
