"""Dictionary-encode text so that Python processes each distinct word only once per batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_starts = run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES)
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace; see ``dictionary_encode_lists`` for the return value."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts))


def dictionary_encode_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct non-empty strings, plus each occurrence's code and row index."""
    strings = pc.list_flatten(lists)
    is_non_empty = pc.greater(pc.binary_length(strings), 0)
    encoded = strings.filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(lists).filter(is_non_empty)
    return encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
