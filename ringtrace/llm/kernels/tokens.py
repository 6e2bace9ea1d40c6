"""Encode texts as token ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

from ringtrace.llm.kernels.words import slice_batches, lengths_to_offsets, split_words

ID_TYPE = np.dtype("<u4")
ID_LISTS = pa.large_list(pa.uint32())
WORD_CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 64
MARKER = "\x01"


class Encoder:
    """A tokenizer that each task loads from broadcast JSON. Caches the token ids of recent words."""

    def __init__(self, tokenizer_json: Broadcast[str], ignores_spacing: bool):
        self._definition = tokenizer_json
        self._ignores_spacing = ignores_spacing
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        if not self._ignores_spacing:
            return self._encode_each(_decode_texts(texts))
        vocabulary, codes, rows = split_words(texts)
        ids_per_word = self._recall(vocabulary.cast(pa.large_string())).take(codes)
        word_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[word_offsets],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition.value)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], ID_LISTS)

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > WORD_CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(_decode_texts(words.take(misses)))]
        )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Tokenize words in batches, with ``MARKER`` as a delimiter after each word.

        Falls back to one call per word if any word's tokens include the marker's last token id.
        """
        marker_ids, _ = self._encode_each([MARKER])
        groups = (
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        ids, _ = self._encode_each(f" {MARKER} ".join([*group, ""]) for group in groups)
        end_offsets = np.flatnonzero(np.isin(ids, marker_ids[-1:])) + 1
        if len(end_offsets) == len(words):
            ids = np.delete(
                ids, (end_offsets[:, None] - 1 - np.arange(len(marker_ids))).ravel()
            )
            offsets = lengths_to_offsets(
                np.diff(end_offsets, prepend=0) - len(marker_ids)
            )
        else:
            ids, offsets = self._encode_each(words)
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _encode_each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain(*ids), ID_TYPE), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


def count(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its token count, ``n_tokens``."""
    for batch in slice_batches(batches):
        _, offsets = encoder.encode(batch["text"])
        yield batch.append_column("n_tokens", pa.array(np.diff(offsets))).drop_columns(
            "text"
        )


def _decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty, and invalid UTF-8 becomes replacement characters."""
    raw = texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]
