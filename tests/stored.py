"""Test helper for tracking the intermediate tables that a job materializes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ringtrace.runtime import scratch


@contextmanager
def stored_rows() -> Iterator[list[int]]:
    """Yield a list that collects the row count of each table materialized within the block."""
    original_write = scratch._write_and_read
    row_counts = []

    def write_and_count(*args):
        df = original_write(*args)
        row_counts.append(df.count())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "_write_and_read", write_and_count)
        yield row_counts
