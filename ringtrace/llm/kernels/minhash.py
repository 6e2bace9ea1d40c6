"""Shingling, one-permutation MinHash signatures and exact Jaccard similarity checks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ringtrace.llm.kernels.words import (
    slice_batches,
    lengths_to_offsets,
    run_starts,
    spans,
    split_words,
)

EMPTY_BIN = np.iinfo(np.uint64).max
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB

Batches = Iterable[pa.RecordBatch]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudo-random permutation of the 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(MIX_2)
    return values ^ (values >> 31)


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    vocabulary, codes, rows = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    word_counts = np.bincount(rows, minlength=len(texts))

    # Zero-pad between texts, so a text with fewer than `width` words still yields one shingle.
    padded = np.zeros(len(codes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(codes)) + width * rows] = word_hashes[codes]
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling_hashes *= np.uint64(GOLDEN_GAMMA)
        rolling_hashes += padded[shift : shift - width]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = mix64(
        rolling_hashes[
            spans(lengths_to_offsets(word_counts + width)[:-1], shingle_counts)
        ]
    )
    sorted_hashes = (
        np.sort(hashes[start:end])
        for start, end in pairwise(lengths_to_offsets(shingle_counts))
    )
    return [values[run_starts(values)] for values in sorted_hashes]


def probe_ranks(num_bins: int) -> np.ndarray:
    """Return a matrix whose [source, bin] entry is the rank of ``source`` in that bin's probe order.

    Each bin probes itself first, then the other bins in its own pseudo-random order.
    """
    sort_keys = mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)).reshape(
        num_bins, num_bins
    )
    np.fill_diagonal(sort_keys, 0)
    return sort_keys.argsort(axis=0).argsort(axis=0).astype(np.int16)


def compute_signatures(shingle_sets: list[np.ndarray], ranks: np.ndarray) -> np.ndarray:
    """Compute each set's minimum hash per bin (Li, Owen and Zhang, 2012).

    Empty bins are filled by optimal densification (Shrivastava, 2017): each copies the first
    non-empty bin in its own probe sequence, which is the same for all sets.
    """
    num_bins = len(ranks)
    hashes = np.concatenate(shingle_sets)
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(values) for values in shingle_sets]
    )
    signatures = np.full(len(shingle_sets) * num_bins, EMPTY_BIN, np.uint64)
    np.minimum.at(
        signatures,
        rows * num_bins + (hashes % np.uint64(num_bins)).astype(np.int64),
        hashes,
    )
    signatures = signatures.reshape(-1, num_bins)
    for signature in signatures:
        filled_bins = np.flatnonzero(signature != EMPTY_BIN)
        if 0 < len(filled_bins) < num_bins:
            signature[:] = signature[filled_bins[ranks[filled_bins].argmin(axis=0)]]
    return signatures


def sketch(
    batches: Batches, width: int, bands: int, band_rows: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``n_shingles``, a shingle set hash ``set_key`` and an LSH bucket per band."""
    ranks = probe_ranks(bands * band_rows)
    for batch in slice_batches(batches):
        shingle_sets = hash_shingles(batch["text"], width)
        banded = compute_signatures(shingle_sets, ranks).reshape(
            len(shingle_sets), bands, band_rows
        )
        buckets = np.arange(bands, dtype=np.uint64)
        for row in range(band_rows):
            buckets = mix64(buckets + banded[:, :, row])
        yield (
            batch.drop_columns("text")
            .append_column("n_shingles", pa.array(map(len, shingle_sets), pa.int64()))
            .append_column(
                "set_key",
                pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            )
            .append_column("buckets", _to_int64_lists(buckets))
        )


def list_shingles(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with the hashes of its distinct ``shingles``."""
    for batch in slice_batches(batches):
        shingles = _to_int64_lists(hash_shingles(batch["text"], width))
        yield batch.drop_columns("text").append_column("shingles", shingles)


def confirm(batches: Batches, width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the (src, dst) pairs whose exact Jaccard similarity is at least ``percent`` percent.

    Similarity is computed on the word shingles of ``src_text`` and ``text``.
    """
    cached_src, src_shingles = None, set()
    for batch in slice_batches(batches):
        is_similar = []
        for src, src_text, text in zip(
            batch["src"].to_pylist(), batch["src_text"], batch["text"]
        ):
            if src != cached_src:
                cached_src = src
                src_shingles = _shingle_set(src_text, width)
            dst_shingles = _shingle_set(text, width)
            overlap = len(src_shingles & dst_shingles)
            is_similar.append(
                100 * overlap
                >= percent * (len(src_shingles) + len(dst_shingles) - overlap)
            )
        yield batch.select(["src", "dst"]).filter(pa.array(is_similar, pa.bool_()))


def _shingle_set(text: pa.StringScalar, width: int) -> set[tuple[bytes, ...]]:
    words = text.as_buffer().to_pybytes().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def _to_int64_lists(rows) -> pa.Array:
    return pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))
