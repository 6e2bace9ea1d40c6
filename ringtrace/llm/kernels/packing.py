"""Sum-of-squares online bin packing (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ringtrace.llm.kernels.tokens import ID_TYPE, Encoder
from ringtrace.llm.kernels.words import slice_batches

IDS_PER_BATCH = 1 << 19
LANE_BITS = 32


class DocumentChunk(NamedTuple):
    """A slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


class OpenWindows:
    """Partially filled context windows, indexed by fill level (number of tokens).

    ``counts`` holds the number of windows at each level.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.windows: list[list[list[DocumentChunk]]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the fill level where adding ``size`` tokens minimizes the sum of squared counts.

        Level 0 means a new window. Ties go to the highest level.
        """
        source_counts = self.counts[: self.capacity - size + 1]
        cost_delta = 2 * self.counts[size:] + 1
        cost_delta[-1] = 0
        cost_delta[1:] += 1 - 2 * source_counts[1:]
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, chunk: DocumentChunk) -> list[DocumentChunk] | None:
        """Add a chunk to a window, and return the window if it is now full."""
        level = self.best_level(len(chunk.ids))
        window = []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
        window.append(chunk._replace(ids=chunk.ids.copy()))
        level += len(chunk.ids)
        if level == self.capacity:
            return window
        self.windows[level].append(window)
        self.counts[level] += 1
        return None

    def close(self, allowed_padding: float) -> Iterator[list[DocumentChunk]]:
        """Flush all open windows.

        While padding is too high, redistribute the emptiest window over those with the most space.
        """
        pending = deque(window for level in self.windows for window in level)
        padding = sum(self._gap(window) for window in pending)
        while padding > allowed_padding and padding >= self.capacity:
            padding -= self.capacity
            for chunk in pending.popleft():
                while len(chunk.ids):
                    head, chunk = chunk.cut(self._gap(pending[0]))
                    pending[0].append(head)
                    if not self._gap(pending[0]):
                        yield pending.popleft()
        yield from pending

    def _gap(self, window: list[DocumentChunk]) -> int:
        return self.capacity - sum(len(chunk.ids) for chunk in window)


def pack(
    documents: Iterable[DocumentChunk], capacity: int, max_padding: float
) -> Iterator[list[DocumentChunk]]:
    """Pack a stream of documents into windows. Only partially filled windows are held in memory."""
    windows, total_tokens = OpenWindows(capacity), 0
    for chunk in documents:
        total_tokens += len(chunk.ids)
        while len(chunk.ids):
            head, chunk = chunk.cut(capacity)
            if full_window := windows.place(head):
                yield full_window
    yield from windows.close(max_padding * total_tokens)


def pack_lanes(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    schema: pa.Schema,
    capacity: int,
    end_id: int,
    pad_id: int,
    max_padding: float,
) -> Iterator[pa.RecordBatch]:
    """Tokenize (lane, doc_id, text) rows, sorted by lane, and pack them into sequences."""

    def encode_documents() -> Iterator[tuple[int, int | None, np.ndarray]]:
        end_token = np.array([end_id], ID_TYPE)
        for batch in slice_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            documents = (
                np.concatenate([ids[start:end], end_token])
                for start, end in pairwise(offsets)
            )
            yield from zip(
                batch["lane"].to_pylist(), batch["doc_id"].to_pylist(), documents
            )

    def generate_sequences() -> Iterator[dict]:
        for lane, rows in groupby(encode_documents(), itemgetter(0)):
            indexed_rows = enumerate(rows, lane << LANE_BITS)
            chunks = (
                DocumentChunk(doc_id, row_id, len(ids), 0, ids)
                for row_id, (_, doc_id, ids) in indexed_rows
            )
            for sequence_id, window in enumerate(
                pack(chunks, capacity, max_padding), lane << LANE_BITS
            ):
                yield _build_sequence(sequence_id, window, capacity, pad_id)

    sequences = generate_sequences()
    while batch_rows := list(islice(sequences, max(IDS_PER_BATCH // capacity, 1))):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _build_sequence(
    sequence_id: int, window: list[DocumentChunk], capacity: int, pad_id: int
) -> dict:
    ids = np.full(capacity, pad_id, ID_TYPE)
    chunk_metadata = []
    n_tokens = 0
    for chunk in window:
        length = len(chunk.ids)
        ids[n_tokens : n_tokens + length] = chunk.ids
        chunk_metadata.append(
            (
                chunk.doc_id,
                chunk.row_id,
                chunk.doc_tokens,
                chunk.start,
                length,
                n_tokens,
            )
        )
        n_tokens += length
    ids = ids[:n_tokens] if n_tokens.bit_count() == 1 else ids
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": ids.tobytes(),
        "pieces": chunk_metadata,
    }
