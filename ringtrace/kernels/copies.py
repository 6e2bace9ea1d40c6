"""Map-side deduplication, a step that Spark's streaming deduplication lacks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from ringtrace.kernels.arrays import to_vector


def first_of_each(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on ``keys``, keeping the first occurrence."""
    for batch in batches:
        indexed = pa.table(batch.select(keys)).append_column(
            "place", [np.arange(len(batch))]
        )
        first_indices = indexed.group_by(keys, use_threads=False).aggregate(
            [("place", "min")]
        )
        yield batch.take(to_vector(first_indices["place_min"]))
