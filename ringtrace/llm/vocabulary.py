"""Tokenizer configuration for operators."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from ringtrace.llm.kernels.tokens import Encoder


@dataclass(frozen=True)
class Vocabulary:
    """A reference to a ``tokenizers`` JSON file, which only needs to exist on the driver.

    Set ``ignores_spacing`` only if a text's token IDs are the concatenation of its words' IDs. Each
    distinct word is then encoded only once, which is much faster.
    """

    path: str
    ignores_spacing: bool = False

    def encoder(self, spark: SparkSession) -> Encoder:
        """Broadcast the tokenizer to the executors. Its size is independent of the corpus."""
        tokenizer_json = Path(self.path).read_text(encoding="utf-8")
        return Encoder(
            spark.sparkContext.broadcast(tokenizer_json), self.ignores_spacing
        )


def load_word_vocabulary(directory: str | None = None) -> Vocabulary:
    """Load the lowercase BPE vocabulary with end-of-word markers.

    ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    return Vocabulary(str(path), ignores_spacing=True)
