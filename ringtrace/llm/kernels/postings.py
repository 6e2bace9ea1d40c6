"""Extract search terms and build an inverted index for each shard of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringtrace.llm.kernels.words import (
    slice_batches,
    dictionary_encode_lists,
    lengths_to_offsets,
    spans,
    split_words,
)

SEPARATORS = r"[^\pL\pM\pN]+"
POSTING_TYPE = np.dtype("<u4")


class TermCounts(NamedTuple):
    """Term frequencies, sorted by row: ``terms[codes[i]]`` occurs ``counts[i]`` times in ``rows[i]``."""

    terms: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Count the terms (lowercased runs of letters and digits) in each text."""
    words, word_codes, rows = split_words(texts)
    terms, codes, word_indices = dictionary_encode_lists(
        pc.split_pattern_regex(pc.utf8_lower(words), SEPARATORS)
    )
    terms_per_word = np.bincount(word_indices, minlength=len(words))
    lengths = terms_per_word[word_codes]
    codes = codes[spans(lengths_to_offsets(terms_per_word)[word_codes], lengths)]
    keys, counts = np.unique(np.repeat(rows, lengths) << 32 | codes, return_counts=True)
    return TermCounts(
        terms, *(values.astype(POSTING_TYPE) for values in (keys, keys >> 32, counts))
    )


def list_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its distinct ``terms``."""
    for batch in slice_batches(batches):
        term_counts = count_terms(batch["text"])
        offsets = np.searchsorted(term_counts.rows, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        terms = pa.ListArray.from_arrays(
            offsets, term_counts.terms.take(term_counts.codes)
        )
        yield batch.drop_columns("text").append_column("terms", terms)


def build_shards(
    batches: Iterable[pa.RecordBatch], shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Index (doc_id, text) rows, flushing a shard once its postings plus rows reach ``shard_size``."""
    doc_ids, parts, size = [], [], 0
    for batch in slice_batches(batches):
        doc_ids.append(batch["doc_id"].to_pylist())
        parts.append(count_terms(batch["text"]))
        size += len(parts[-1].codes) + len(batch)
        if size >= shard_size:
            yield _build_inverted_index(doc_ids, parts)
            doc_ids, parts, size = [], [], 0
    if parts:
        yield _build_inverted_index(doc_ids, parts)


def _build_inverted_index(
    doc_ids: list[list], parts: list[TermCounts]
) -> pa.RecordBatch:
    """Build one shard's index. Documents are numbered by length to tighten the block-max bounds."""
    merged_terms = pa.concat_arrays([part.terms for part in parts]).dictionary_encode()
    code_maps = np.split(
        merged_terms.indices.to_numpy(), np.cumsum([len(part.terms) for part in parts])
    )
    codes = np.concatenate(
        [code_map[part.codes] for code_map, part in zip(code_maps, parts)]
    )
    row_offsets = lengths_to_offsets([len(batch_ids) for batch_ids in doc_ids]).tolist()
    rows = np.concatenate(
        [part.rows + offset for part, offset in zip(parts, row_offsets)]
    )
    counts = np.concatenate([part.counts for part in parts])

    doc_lengths = np.bincount(rows, counts, row_offsets[-1]).astype(np.int64)
    length_order = doc_lengths.argsort(kind="stable")
    local_doc_ids = length_order.argsort().astype(POSTING_TYPE)[rows]
    posting_order = (codes.astype(np.int64) << 32 | local_doc_ids).argsort()
    list_values = {
        "doc_ids": pa.array(
            [i for batch_ids in doc_ids for i in batch_ids], pa.int64()
        ).take(length_order),
        "doc_lengths": pa.array(doc_lengths[length_order]),
        "terms": merged_terms.dictionary,
        "list_lengths": pa.array(
            np.bincount(codes, minlength=len(merged_terms.dictionary))
        ),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(x)], x)
        for name, x in list_values.items()
    }
    for name, values in (("posting_docs", local_doc_ids), ("posting_counts", counts)):
        columns[name] = [values[posting_order].tobytes()]
    return pa.record_batch(columns)
