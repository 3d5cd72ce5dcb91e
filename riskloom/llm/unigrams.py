"""A unigram model with add-one smoothing, used as a baseline for stronger language models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.frames import assign, measure, project
from riskloom.functions.sql import literal
from riskloom.llm.arrays import KeyMap, lengths_to_offsets, distinct, group_sums
from riskloom.llm.corpus import Columns, count_keys
from riskloom.llm.token_join import join_tokens
from riskloom.llm.words import Words
from riskloom.storage import stage_parquet

_END_TOKEN = 0


@dataclass(frozen=True)
class UnigramModel:
    """Training token counts. Tokens are 64-bit hashes of ASCII-lowercased words, plus one end token per text."""

    counts: DataFrame
    tokens: int
    types: int

    @classmethod
    def fit(cls, documents: DataFrame) -> "UnigramModel":
        """Count tokens across all documents. The vocabulary stays in a DataFrame regardless of its size."""
        counts_df = stage_parquet(
            count_keys(documents, lambda texts: _UnigramScorer().tokenize(texts)[0]),
            "word-counts",
        )
        return cls(
            counts_df,
            **measure(
                counts_df, {"tokens": "coalesce(sum(n), 0)", "types": "count(*)"}
            ),
        )

    def score(
        self, documents: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns, ``n_tokens``, ``n_known`` and ``score`` for every row, including duplicates.

        The score sums ``log10((count + 1) / (tokens + types + 1))``. A null or empty text has only the end token.
        """
        lookup_df = assign(self.counts, {"uses": "n"})
        totals_df = join_tokens(
            documents,
            lookup_df,
            _UnigramScorer(),
            "n_tokens bigint, n_known bigint, logs double",
            keep,
        )
        score_expr = f"logs - n_tokens * log10({literal(self.tokens + self.types + 1)})"
        return project(totals_df, [*keep, "n_tokens", "n_known"], {"score": score_expr})


class _UnigramScorer:
    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        return np.insert(words.hashes(), words.bounds[1:], _END_TOKEN), words.counts + 1

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        return distinct(tokens)

    def measure(
        self, tokens: np.ndarray, lengths: np.ndarray, entries: pa.Table
    ) -> Columns:
        log_counts = KeyMap(
            entries["key"].to_numpy(), np.log10(entries["n"].to_numpy() + 1.0), 0
        )[tokens]
        offsets = lengths_to_offsets(lengths)
        known_counts = group_sums(log_counts > 0, offsets, np.int64)
        return {
            "n_tokens": lengths,
            "n_known": known_counts,
            "logs": group_sums(log_counts, offsets),
        }
