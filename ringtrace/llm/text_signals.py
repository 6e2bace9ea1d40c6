"""Text quality signals, computed per row in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringtrace.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    index_range,
    let,
    extract_words,
)

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
INDEX_BITS = 31


def text_counts(text: Column) -> Column:
    """Return a struct of the following counts over the full text, all 0 if it is empty.

    ``n_words``          runs of characters other than ASCII whitespace
    ``word_chars``       code points in words
    ``n_symbols``        characters in ``SYMBOLS``
    ``n_dup_lines``      non-blank lines that duplicate an earlier line
    ``n_repeat_words``   words covered by 5-grams that occur more than once
    ``n_letters``        Unicode letters and combining marks, of which ``n_capitals`` are uppercase
    """

    def build_counts(words: Column, char_counts: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        fields = {
            "n_words": F.size(words),
            "word_chars": char_counts.all,
            "n_symbols": char_counts.symbols,
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
            "n_letters": char_counts.all - char_counts.non_letters,
            "n_capitals": char_counts.capitals,
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    def compute_counts(words: Column) -> Column:
        return let(
            let(F.concat_ws("", words), _count_character_classes),
            lambda counts: build_counts(words, counts),
        )

    return let(extract_words(text), compute_counts)


def _count_character_classes(text: Column) -> Column:
    """Count characters by class. Removing a-z first shrinks the input to the other patterns."""

    def count_classes(remaining: Column) -> Column:
        strip_patterns = {
            "symbols": f"[^{SYMBOLS}]",
            "non_letters": r"[\p{L}\p{M}]",
            "capitals": r"\P{Lu}",
        }
        by_class = {
            name: F.regexp_replace(remaining, f"{pattern}+", "")
            for name, pattern in strip_patterns.items()
        }
        return F.struct(
            *(F.length(x).alias(name) for name, x in {"all": text, **by_class}.items())
        )

    return let(F.regexp_replace(text, "[a-z]+", ""), count_classes)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Candidates are found by hash, then verified by text."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start], *(words[start + i] for i in range(1, WINDOW_WORDS))]

    def to_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("first")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS))

        return array_sum(F.transform(starts, count_newly_covered))

    def count_from_hashes(hashes: Column) -> Column:
        candidates = F.transform(_duplicate_hash_indices(hashes), to_ngram_struct)
        starts = F.sort_array(
            _keep_duplicates(candidates, lambda ngram: ngram.words)["first"]
        )
        return F.when(
            _count_duplicates(hashes) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    all_starts = index_range(F.size(words) - (WINDOW_WORDS - 1))
    return let(
        F.transform(all_starts, lambda start: F.xxhash64(*get_ngram(start))),
        count_from_hashes,
    )


def _duplicate_hash_indices(hashes: Column) -> Column:
    """Return the indices of all duplicate hashes, with rare false positives.

    Each hash's low bits are packed with its index into a long, which sorts much faster than a
    struct.
    """
    keys = F.transform(hashes, lambda value, i: F.shiftleft(value, INDEX_BITS) + i)
    duplicates = _keep_duplicates(keys, lambda key: F.shiftright(key, INDEX_BITS))
    return F.transform(
        duplicates, lambda key: key.bitwiseAND((1 << INDEX_BITS) - 1).cast("int")
    )


def _keep_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. ``key_fn`` must return a prefix of the sort key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key_fn(F.get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key_fn(item) == prev_key) | (key_fn(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_sorted)
