"""The pipeline from transactions to model inputs, shared by training and scoring."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame

from ringtrace.learning.neighborhoods import Neighborhoods, build_neighborhoods
from ringtrace.operators.bursts import find_burst_pairs
from ringtrace.operators.encoding import (
    Encoder,
    apply_codes,
    assemble_features,
    fit_codes,
    fit_scales,
)
from ringtrace.operators.graph import AccountGraph, build_graph
from ringtrace.operators.links import Links, active_members
from ringtrace.operators.profiles import (
    counts_and_totals,
    summaries_to_profiles,
    summarize_counts,
)
from ringtrace.runtime.scratch import materialize
from ringtrace.runtime.session import run_in_parallel
from ringtrace.settings import SCORING_FEATURES, FeatureConfig, LinkRules


def _locked_cached_property(compute: Callable[[Batch], Any]) -> property:
    """Create a thread-safe cached property that is computed once, on first access."""

    @wraps(compute)
    def get_or_compute(batch: Batch) -> Any:
        with batch._locks.setdefault(compute, threading.Lock()):
            if compute not in batch._results:
                batch._results[compute] = compute(batch)
            return batch._results[compute]

    return property(get_or_compute)


class Batch:
    """Cleaned transactions and their lazily computed derived tables.

    With ``by``, each group gets its own profiles, category codes, scaling and graph. With a saved
    ``encoder``, nothing is fitted on this batch.
    """

    def __init__(
        self,
        transactions: DataFrame,
        rules: LinkRules,
        recipe: FeatureConfig = SCORING_FEATURES,
        by: Sequence[str] = (),
        encoder: Encoder | None = None,
    ):
        self.spark = transactions.sparkSession
        self.transactions = transactions
        self.rules = rules
        self.recipe = encoder.recipe if encoder else recipe
        self.by = tuple(by)
        self._saved = encoder
        self._fitted_by = () if encoder else self.by
        self._results: dict[Callable, Any] = {}
        self._locks: dict[Callable, threading.Lock] = {}

    @_locked_cached_property
    def counts(self) -> DataFrame:
        return materialize(counts_and_totals(self.transactions, self.by))

    @_locked_cached_property
    def profiles(self) -> DataFrame:
        return materialize(
            summaries_to_profiles(summarize_counts(self.counts, self.by), self.by)
        )

    @_locked_cached_property
    def codes(self) -> DataFrame:
        if self._saved:
            return self._saved.codes
        return fit_codes(self.profiles, self.recipe.coded, self.by)

    @_locked_cached_property
    def _encoded(self) -> tuple[DataFrame, Encoder]:
        encoded = apply_codes(
            self.profiles, self.codes, self.recipe.coded, self._fitted_by
        )
        if self._saved:
            return materialize(encoded), self._saved
        encoded, scales = fit_scales(encoded, self.recipe, self.by)
        return encoded, Encoder(self.recipe, self.codes, scales)

    @property
    def coded_profiles(self) -> DataFrame:
        return self._encoded[0]

    @property
    def encoder(self) -> Encoder:
        return self._encoded[1]

    @_locked_cached_property
    def features(self) -> DataFrame:
        scales = self.encoder.scales
        return assemble_features(
            self.coded_profiles, scales, self.recipe, self._fitted_by
        )

    @_locked_cached_property
    def links(self) -> Links:
        members, bursts = run_in_parallel(
            self.spark,
            lambda: active_members(self.counts, self.rules.min_txns),
            lambda: materialize(
                find_burst_pairs(self.transactions, self.rules.max_gap_s, self.by)
            ),
        )
        return Links(members, bursts, self.by)

    @_locked_cached_property
    def graph(self) -> AccountGraph:
        return build_graph(self.links)

    @_locked_cached_property
    def neighborhoods(self) -> Neighborhoods:
        return build_neighborhoods(*self.features_and_graph())

    @_locked_cached_property
    def fingerprint(self) -> str:
        """Fingerprint of all transaction values and the settings, independent of storage layout."""
        checksum_expr = "sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(38, 0)))"
        return f"{self.transactions.selectExpr(checksum_expr).first()[0]}/{self.rules}/{self.recipe}"

    def features_and_graph(self) -> tuple[DataFrame, AccountGraph]:
        """Compute the features and the graph in parallel."""
        return tuple(
            run_in_parallel(self.spark, lambda: self.features, lambda: self.graph)
        )
