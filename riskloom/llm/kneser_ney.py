"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), stored as a table.

The vocabulary includes every training word; an out-of-vocabulary word gets only one word's share of
the backoff mass. The same table holds a second model over word shapes, such as "capitalized, ends in
a comma", which detects malformed sentences even when the words are rare. For a consecutively repeated
word or phrase, the running repeat count replaces the shape, so repetitive text does not score as
fluent. Words of hundreds of bytes span several tokens, so blobs are weighted by their size.
"""

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import aggregate, measure
from riskloom.llm.arrays import (
    KeyMap,
    lengths_to_offsets,
    factorize,
    group_sums,
    mix64,
    group_indices,
    run_starts,
    sort_hashes,
)
from riskloom.llm.corpus import Columns, map_batches
from riskloom.llm.saving import load_arrays, save_arrays
from riskloom.llm.sharded_counts import (
    BLOCK_TOKENS,
    PIECE_SCHEMA,
    SHARD_BITS,
    Counts,
    ShardedCounts,
    merge_counts,
    compress_columns,
    shard_ids,
    shard_ranges,
    encode_bounded_pieces,
    unpack,
)
from riskloom.llm.token_join import iter_single_row_batches, token_blocks, unpack_block
from riskloom.llm.words import Words
from riskloom.sources.sinks import read_table, write_table
from riskloom.storage import join, shuffle_cleanup, small_batches, staged_briefly

# A token packs the word hash into its high bits and the word shape into its low bits.
SHAPE_BITS = 13
BEGIN, END, GOES_ON = 1, 2, 3
# Empty-context keys. They also seed the n-gram hashes, which separates the keys of the two models.
WORDS, SHAPES = 0, 0x243F6A8885A308D3

_COUNTS_TABLE = "counts.parquet"
_MAX_ORDER = 4
_SHARD_TOKENS = 400_000
_COUNTING_PASSES, _PASS_SHARDS = 6, 8
# Columns: n-gram key, level, count, context total, and the number of successors with counts of 1, 2 and 3+.
_EMPTY_COUNTS = (np.zeros(0, np.int64),) * 7
_FIRST_REPEAT, _REPEATS = 4, 32
_FIRST_SHAPE = _FIRST_REPEAT + _REPEATS
_SHAPE_TYPES = _FIRST_SHAPE + (1 << 11) - END
_MASKS = {WORDS: -1, SHAPES: (1 << SHAPE_BITS) - 1}
_TOKEN_BATCH_SIZE = 1 << 15
_PHRASE_WORDS = 4
_LONG_WORD = 24
_BYTES_PER_TOKEN = 256
# Fallback discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Byte classes: lowercase or non-ASCII letter, uppercase letter, digit, control, and one per punctuation mark.
_BYTE_CLASSES = np.zeros(256, np.int64)
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = 1
_BYTE_CLASSES[list(string.digits.encode())] = 2
_BYTE_CLASSES[[*range(32), 127]] = 3
_BYTE_CLASSES[list(string.punctuation.encode())] = 4 + np.arange(
    len(string.punctuation)
)
_COARSE_BYTE_CLASSES = np.minimum(_BYTE_CLASSES, 3)


@dataclass(frozen=True)
class NgramScorer:
    """Converts texts to tokens and n-gram keys, and computes interpolated probabilities.

    ``discounts`` holds the discounts for counts of 1, 2 and 3+, indexed by :func:`_level_id`. ``roots``
    holds the empty-context counts, summed over all shards.
    """

    order: int
    word_types: int = 0
    discounts: Sequence[Sequence[float]] = ()
    roots: Sequence[Sequence[int]] = ()

    def token_types(self, root: int) -> int:
        """Return the vocabulary size. The word model includes one out-of-vocabulary token."""
        return self.word_types + 1 if root == WORDS else _SHAPE_TYPES

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text as ``order - 1`` BEGIN markers, its words and an END marker."""
        words = Words.of(texts, lower_case=False)
        hashes = words.hashes()
        repeats = np.maximum(
            _count_word_repeats(hashes, words.bounds),
            _count_phrase_repeats(hashes, words.bounds),
        )
        shapes = np.where(
            repeats > 0,
            _FIRST_REPEAT + np.minimum(repeats, _REPEATS) - 1,
            _FIRST_SHAPE + _word_shapes(words),
        )

        word_offsets = lengths_to_offsets(1 + words.lengths // _BYTES_PER_TOKEN)
        lengths = np.diff(word_offsets[words.bounds]) + self.order
        text_offsets = lengths_to_offsets(lengths)
        tokens = np.full(text_offsets[-1], GOES_ON, np.int64)
        (
            tokens[text_offsets[:-1, None] + np.arange(self.order - 1)],
            tokens[text_offsets[1:] - 1],
        ) = (BEGIN, END)
        tokens[
            word_offsets[:-1] + (group_indices(words.counts) + 1) * self.order - 1
        ] = (hashes << SHAPE_BITS | shapes)
        return tokens, lengths

    def windows(
        self, tokens: np.ndarray, num_shards: int, target_shards: range
    ) -> Columns:
        """Count the distinct windows (a highest-order n-gram plus the next token) in each target shard."""
        pieces = []
        is_target = np.isin(np.arange(num_shards), target_shards)
        for root, mask in _MASKS.items():
            padded = np.pad(tokens & mask, 1, constant_values=BEGIN)
            selected = []
            bigrams = np.lib.stride_tricks.sliding_window_view(
                padded, self.order + 1
            ).T[-3:-1]
            for start in range(0, bigrams.shape[1], _TOKEN_BATCH_SIZE):
                batch_shards = shard_ids(
                    _hash_ngrams(bigrams[:, start : start + _TOKEN_BATCH_SIZE], root),
                    num_shards,
                )
                selected.append(start + np.flatnonzero(is_target.take(batch_shards)))
            windows = padded.take(
                np.concatenate(selected) + np.arange(self.order + 1)[:, None]
            )
            keys, windows, counts = _aggregate_ngrams(
                _colocate_keys(
                    _hash_ngrams(windows, root), _hash_ngrams(windows[-3:-1], root)
                ),
                windows,
            )
            for shard, shard_range in shard_ranges(keys, num_shards):
                vocabulary, codes = factorize(windows[:, shard_range].ravel())
                columns = [
                    np.array([root]),
                    vocabulary,
                    counts[shard_range],
                    *codes.reshape(len(windows), -1),
                ]
                pieces.append((shard, compress_columns(columns)))
        return {
            "shard": [shard for shard, _ in pieces],
            "columns": [columns for _, columns in pieces],
        }

    def count(self, pieces: pa.Table) -> Counts:
        """Compute n-gram and context counts from all :meth:`windows` of a shard.

        Unigram counts are partial sums, so no task has to hold every successor of a frequent word.
        """
        windows_by_root, partials = {}, [_EMPTY_COUNTS]
        for (root,), vocabulary, counts, *codes in map(unpack, pieces["columns"]):
            windows_by_root.setdefault(int(root), []).append(
                (vocabulary.take(np.stack(codes)), counts)
            )
        for root in list(windows_by_root):
            windows, raw_counts = (
                np.concatenate(arrays, axis=-1)
                for arrays in zip(*windows_by_root.pop(root), strict=True)
            )
            for _, ngrams, counts in _adjusted_counts(
                windows[1:], raw_counts, root, shortest=3
            ):
                partials.append(_context_entries(ngrams[:-1], root, counts))
            for keys, ngrams, counts in _adjusted_counts(
                windows[:-1], raw_counts, root, shortest=2
            ):
                partials.append(
                    _ngram_entries(keys, _level_id(root, len(ngrams)), counts)
                )
            partials.append(_context_entries(ngrams[:1], root, counts))
            keys, continuation_counts = np.unique(
                _hash_ngrams(ngrams[1:], root), return_counts=True
            )
            partials.append(
                _ngram_entries(keys, _level_id(root, 1), continuation_counts)
            )
        return merge_counts(partials)

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return lookup keys: word n-grams by order and position, then distinct shape n-grams, then their contexts."""
        shapes, _ = self._shape_grams(tokens)
        shape_keys = [
            _hash_ngrams(shapes[-size:end], SHAPES)
            for end in (None, -1)
            for size in range(1, self.order + 1)
        ]
        word_keys = [hashes := mix64(tokens + WORDS)]
        # As in _hash_ngrams, each hash extends the hash of the n-gram without its first word.
        for size in range(2, self.order + 1):
            hashes = mix64(hashes[1:] + tokens[: 1 - size])
            word_keys.append(
                hashes
                if size == 2
                else _colocate_keys(hashes, word_keys[1][size - 2 :])
            )
        return np.concatenate(word_keys + shape_keys)

    def entries(self, counts: Counts) -> pa.Table:
        """Convert counts to rows of :attr:`KneserNeyModel.table`."""
        keys, levels, ngram_counts, totals, *successor_counts = counts
        discounts = np.pad(self.discounts, ((0, 0), (1, 0)))
        discount_mass = sum(
            discounts[:, count].take(levels + 1) * num_types
            for count, num_types in enumerate(successor_counts, 1)
        )
        backoffs = np.divide(
            discount_mass, totals, out=np.ones(len(keys)), where=totals > 0
        ).astype(np.float32)
        discounted = (
            ngram_counts - discounts[levels, np.minimum(ngram_counts, 3)]
        ).astype(np.float32)
        totals = np.maximum(totals, 1, dtype=np.int64)
        return pa.table(
            {
                "key": keys,
                "discounted": discounted,
                "total": totals,
                "backoff": backoffs,
            }
        )

    def index(self, counts: Counts) -> "Entries":
        """Build a lookup table from the counts, including the empty-context entries."""
        return Entries(
            pa.concat_tables(
                [self.entries(counts or _EMPTY_COUNTS), self.empty_contexts()]
            )
        )

    def empty_contexts(self) -> pa.Table:
        """Return the empty-context entries needed for word and shape unigram probabilities."""
        return self.entries(
            np.array(self.roots, np.int64).reshape(-1, len(_EMPTY_COUNTS)).T
        )

    def probabilities(
        self, ngrams: np.ndarray, root: int, entries: "Entries"
    ) -> np.ndarray:
        """Return the probability of the last token of each highest-order n-gram, given its context."""
        sizes = range(1, self.order + 1)
        ngram_rows, context_rows = (
            [entries.rows[_hash_ngrams(ngrams[-size:end], root)] for size in sizes]
            for end in (None, -1)
        )
        return entries.interpolate(
            root, ngram_rows, context_rows[1:], self.token_types(root)
        )

    def measure(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        entries: "Entries",
        rows: np.ndarray | None = None,
    ) -> Columns:
        """Return each text's word count and its word and shape perplexities, which include the END marker."""
        rows = entries.rows[self.keys(tokens)] if rows is None else rows
        *word_rows, shape_rows = np.split(
            rows, np.cumsum(len(tokens) - np.arange(self.order))
        )
        ngram_rows, context_rows = shape_rows.reshape(2, self.order, -1)
        shape_surprisals = -np.log(
            entries.interpolate(
                SHAPES, ngram_rows, context_rows[1:], self.token_types(SHAPES)
            )
        )
        surprisals = {
            "perplexity": self._word_surprises(word_rows, entries)[
                tokens[self.order - 1 :] != BEGIN
            ],
            "shape_perplexity": shape_surprisals[self._shape_grams(tokens)[1]],
        }
        num_predicted = lengths - self.order + 1
        columns = {
            "n_words": group_sums(
                tokens & _MASKS[SHAPES] > GOES_ON, lengths_to_offsets(lengths), np.int64
            )
        }
        for name, values in surprisals.items():
            columns[name] = np.exp(
                group_sums(values, lengths_to_offsets(num_predicted)) / num_predicted
            )
        return columns

    def _word_surprises(
        self, rows_by_order: Sequence[np.ndarray], entries: "Entries"
    ) -> np.ndarray:
        """Return the surprisal, in nats, of each token that ends a highest-order n-gram.

        The n-grams ending at one token are reused as the contexts of the next.
        """
        num_tokens = len(rows_by_order[-1])
        surprisals = np.empty(num_tokens)
        for start in range(0, num_tokens, _TOKEN_BATCH_SIZE):
            batch = slice(start, start + _TOKEN_BATCH_SIZE)
            ngram_rows = [rows[-num_tokens:][batch] for rows in rows_by_order]
            context_rows = [
                rows[-num_tokens - 1 : -1][batch] for rows in rows_by_order[:-1]
            ]
            surprisals[batch] = -np.log(
                entries.interpolate(
                    WORDS, ngram_rows, context_rows, self.token_types(WORDS)
                )
            )
        return surprisals

    def _shape_grams(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct highest-order shape n-grams, one per column, and each non-BEGIN token's column index."""
        shapes = tokens & _MASKS[SHAPES]
        shifts = SHAPE_BITS * np.arange(self.order)
        packed = np.zeros(len(tokens) - self.order + 1, np.int64)
        for start, shift in enumerate(shifts):
            packed |= shapes[start : start + len(packed)] << shift
        uniques, codes = factorize(packed[shapes[self.order - 1 :] != BEGIN])
        return uniques >> shifts[:, None] & _MASKS[SHAPES], codes


class Entries:
    """Model table rows indexed by key. A missing key has a count of 0 and a backoff weight of 1."""

    def __init__(self, table: pa.Table):
        self.keys = table["key"].to_numpy()
        self.roots = {
            root: np.flatnonzero(self.keys == root).max(initial=-1) for root in _MASKS
        }
        self.counts = np.append(table["discounted"].to_numpy(), 0)
        self.totals = np.append(table["total"].to_numpy(), 1)
        self.backoffs = np.append(table["backoff"].to_numpy(), 1)

    @cached_property
    def rows(self) -> KeyMap:
        """Mapping from key to row index, or -1 for a missing key."""
        return KeyMap(self.keys, np.arange(len(self.keys), dtype=np.int32), -1)

    def interpolate(
        self, root: int, ngram_rows: Sequence, context_rows: Sequence, vocab_size: int
    ) -> np.ndarray:
        """Compute token probabilities from the row indices of n-grams and non-empty contexts, lowest order first."""
        probs = 1 / vocab_size
        for ngram, context in zip(
            ngram_rows, [self.roots[root], *context_rows], strict=True
        ):
            probs = (
                self.counts.take(ngram) / self.totals.take(context)
                + self.backoffs.take(context) * probs
            )
        return probs


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model holding sharded ``counts`` for ``size`` distinct word and shape n-grams."""

    grams: NgramScorer
    counts: ShardedCounts
    size: int

    @classmethod
    def fit(cls, train_df: DataFrame, order: int = 3) -> "KneserNeyModel":
        """Fit the model on all n-grams of a trusted corpus. An empty corpus gives a uniform distribution."""
        if not 2 <= order <= _MAX_ORDER:
            raise ValueError(f"Orders go from 2 to {_MAX_ORDER}")
        spark = train_df.sparkSession
        scorer = NgramScorer(order)
        with shuffle_cleanup(spark), small_batches(spark):
            with staged_briefly(
                token_blocks(train_df, scorer.tokenize, (), BLOCK_TOKENS), "blocks"
            ) as blocks_df:
                counts = _count_blocks(blocks_df, scorer)
        stat_cols = ("entries", "types", "total", "n1", "n2", "n3", "n4")
        partial_df = counts.map_shards(
            _level_statistics,
            ", ".join(f"{name} bigint" for name in ("level", *stat_cols)),
        )
        level_stats = {
            row.level: row
            for row in aggregate(
                partial_df, ["level"], {n: f"sum({n})" for n in stat_cols}
            ).collect()
        }

        discounts = [_DEFAULT_DISCOUNTS] * (_level_id(SHAPES, _MAX_ORDER) + 2)
        for level, row in level_stats.items():
            discounts[level] = _estimate_discounts([row.n1, row.n2, row.n3, row.n4])
        unigram_stats = {
            root: level_stats[_level_id(root, 1)] for root in _MASKS if level_stats
        }
        roots = [
            (
                root,
                _level_id(root, 0),
                0,
                row.total,
                row.n1,
                row.n2,
                row.types - row.n1 - row.n2,
            )
            for root, row in unigram_stats.items()
        ]
        word_types = unigram_stats[WORDS].types if unigram_stats else 0
        return cls(
            NgramScorer(order, word_types, discounts, roots),
            counts,
            sum(row.entries for row in level_stats.values()),
        )

    @property
    def table(self) -> DataFrame:
        """One row per n-gram ``key``, with its ``discounted`` count, context ``total`` and ``backoff`` weight."""
        entries_df = self.counts.map_shards(
            self.grams.entries,
            "key bigint, discounted float, total bigint, backoff float",
        )
        return entries_df.union(
            entries_df.sparkSession.createDataFrame(self.grams.empty_contexts())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that :meth:`load` can read."""
        write_table(self.counts.pieces, join(path, _COUNTS_TABLE))
        params = vars(self.grams) | {"shards": self.counts.shards, "size": self.size}
        save_arrays(
            spark, path, **{name: np.array(value) for name, value in params.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KneserNeyModel":
        """Load a saved model. It produces the same results as the original."""
        pieces_df = read_table(spark, join(path, _COUNTS_TABLE))
        params = {
            name: array.tolist() for name, array in load_arrays(spark, path).items()
        }
        num_shards = params.pop("shards")
        size = params.pop("size")
        return cls(
            NgramScorer(**params), ShardedCounts.store([pieces_df], num_shards), size
        )

    def perplexity(
        self, documents: DataFrame | list[DataFrame], keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns, ``n_words``, ``perplexity`` and ``shape_perplexity`` for every input row.

        Duplicate rows are preserved. A null or empty text is scored on the END marker alone. A list of
        DataFrames with the same schema gives the same result as their union, in fewer scans.
        """
        added_schema = "n_words bigint, perplexity double, shape_perplexity double"
        dfs = documents if isinstance(documents, list) else [documents]
        return self.counts.score(dfs, self.grams, added_schema, keep, self.size)


def _level_id(root: int, size: int) -> int:
    """Encode a model and an n-gram order as one ID. The next higher order has the next ID."""
    return size + (root == SHAPES) * (_MAX_ORDER + 1)


def _hash_ngrams(ngrams: np.ndarray, root: int) -> np.ndarray:
    """Hash the n-gram in each column. N-grams that end in the same two tokens map to the same shard."""
    keys = suffix_keys = np.full(ngrams.shape[1], root, np.int64)
    for size, tokens in enumerate(ngrams[::-1], 1):
        keys = mix64(keys + tokens)
        suffix_keys = keys if size <= 2 else suffix_keys
    return keys if keys is suffix_keys else _colocate_keys(keys, suffix_keys)


def _colocate_keys(keys: np.ndarray, shard_keys: np.ndarray) -> np.ndarray:
    key_mask = (1 << 64 - SHARD_BITS) - 1
    return keys & key_mask | shard_keys & ~key_mask


def _word_shapes(words: Words) -> np.ndarray:
    last_idx = words.starts + words.lengths - 1
    first_class, penultimate_class = (
        _COARSE_BYTE_CLASSES[words.data[idx]]
        for idx in (words.starts, np.maximum(last_idx - 1, words.starts))
    )
    return (
        (words.lengths > _LONG_WORD) << 10
        | first_class << 8
        | penultimate_class << 6
        | _BYTE_CLASSES[words.data[last_idx]]
    )


def _count_word_repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the identical words immediately preceding each word within its text."""
    is_run_start = np.ones(len(hashes) + 1, bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_run_start[1:-1])
    is_run_start[offsets] = True
    positions = np.arange(len(hashes))
    return positions - np.maximum.accumulate(positions * is_run_start[:-1])


def _count_phrase_repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the consecutive repeats of a phrase of any length preceding each word within its text."""
    phrase_hashes = hashes.copy()
    text_indices = group_indices(np.diff(offsets))
    for _ in range(_PHRASE_WORDS - 1):
        phrase_hashes[1:] = mix64(phrase_hashes[:-1]) + hashes[1:]
    phrase_hashes, sort_idx = sort_hashes(phrase_hashes)
    is_repeat = (np.diff(phrase_hashes) == 0) & (np.diff(text_indices[sort_idx]) == 0)
    periods = np.zeros(len(hashes), np.int64)
    periods[sort_idx[1:][is_repeat]] = np.diff(sort_idx)[is_repeat]
    return np.where(
        periods > 0, _count_word_repeats(periods, offsets) // np.maximum(periods, 1), 0
    )


def _count_blocks(blocks_df: DataFrame, scorer: NgramScorer) -> ShardedCounts:
    """Count the n-grams in staged token blocks, processing a subset of the shards in each pass."""
    num_tokens = (
        measure(
            blocks_df,
            {"tokens": "sum(aggregate(lengths, 0L, (total, n) -> total + n))"},
        )["tokens"]
        or 1
    )
    min_shards = min(math.ceil(num_tokens / _SHARD_TOKENS), 1 << SHARD_BITS)
    num_shards = max(min_shards, blocks_df.sparkSession.sparkContext.defaultParallelism)
    num_passes = min(math.ceil(min_shards / _PASS_SHARDS), _COUNTING_PASSES)

    def count_shards(target_shards: range) -> DataFrame:
        def extract_windows(batches):
            return (
                scorer.windows(unpack_block(block)[0], num_shards, target_shards)
                for block in iter_single_row_batches(batches)
            )

        by_shard = map_batches(blocks_df, extract_windows, PIECE_SCHEMA).groupBy(
            "shard"
        )
        return by_shard.applyInArrow(
            lambda pieces: encode_bounded_pieces(scorer.count(pieces), num_shards),
            PIECE_SCHEMA,
        )

    return ShardedCounts.store(
        (
            count_shards(range(start, num_shards, num_passes))
            for start in range(num_passes)
        ),
        num_shards,
    )


def _aggregate_ngrams(
    keys: np.ndarray, ngrams: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, their n-grams, and their total weights (occurrence counts if unweighted)."""
    keys, sort_idx = sort_hashes(keys)
    starts = run_starts(keys)
    totals = (
        np.diff(starts, append=len(keys))
        if weights is None
        else np.add.reduceat(weights[sort_idx], starts)
    )
    return keys[starts], ngrams.take(sort_idx[starts], axis=1), totals


def _adjusted_counts(
    full_ngrams: np.ndarray, raw_counts: np.ndarray, root: int, shortest: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield keys, n-grams and adjusted counts for each order, from the highest down to ``shortest``.

    Lower orders use continuation counts (distinct predecessors), except for n-grams that start a text.
    """
    is_predicted = full_ngrams[-1] != BEGIN
    ngrams = full_ngrams.compress(is_predicted, axis=1)
    counts = raw_counts[is_predicted]
    while len(ngrams) >= shortest:
        keys, ngrams, counts = _aggregate_ngrams(
            _hash_ngrams(ngrams, root), ngrams, counts
        )
        yield keys, ngrams, counts
        ngrams, counts = ngrams[1:], np.where(ngrams[1] == BEGIN, counts, 1)


def _ngram_entries(keys: np.ndarray, level: int, counts: np.ndarray) -> Counts:
    return np.broadcast_arrays(keys, np.uint8(level), counts, 0, 0, 0, 0)


def _context_entries(contexts: np.ndarray, root: int, counts: np.ndarray) -> Counts:
    """Aggregate the counts of distinct n-grams into per-context totals and successor counts."""
    keys, sort_idx = sort_hashes(_hash_ngrams(contexts, root))
    starts, counts = run_starts(keys), counts.take(sort_idx)
    keys, offsets = keys.take(starts), np.append(starts, len(keys))
    sums = (
        np.diff(lengths_to_offsets(weights).take(offsets))
        for weights in (counts, counts == 1, counts == 2, counts > 2)
    )
    return np.broadcast_arrays(keys, np.uint8(_level_id(root, len(contexts))), 0, *sums)


def _level_statistics(counts: Counts) -> pa.Table:
    """Return each level's number of entries and distinct n-grams, total count, and counts of counts for 1 to 4."""
    _, levels, ngram_counts, *_ = counts
    level_ids = np.flatnonzero(np.bincount(levels))
    weights = {"entries": None, "types": ngram_counts > 0, "total": ngram_counts} | {
        f"n{n}": ngram_counts == n for n in range(1, 5)
    }
    sums = {
        name: np.bincount(levels, weight)[level_ids].astype(np.int64)
        for name, weight in weights.items()
    }
    return pa.table({"level": level_ids} | sums)


def _estimate_discounts(count_freqs: Sequence[int]) -> Sequence[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(count_freqs):
        return _DEFAULT_DISCOUNTS
    ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    estimates = [
        count - (count + 1) * ratio * count_freqs[count] / count_freqs[count - 1]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS
