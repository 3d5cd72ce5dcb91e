"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array for each. Every suffix
of every benchmark item is then looked up by binary search, extending the match one word at a time.
This finds all occurrences of its first ``window`` words and, finally, its longest exact match.
Words are compared by value, not by hash. Document text is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate, assign, measure
from riskloom.llm.arrays import lengths_to_offsets, distinct, concat_ranges, run_starts
from riskloom.llm.corpus import (
    IDENTITY_COLUMNS,
    Columns,
    map_texts,
    select_texts,
    anti_join_documents,
)
from riskloom.llm.words import ALPHANUMERIC, Words
from riskloom.shipping import ship_package
from riskloom.storage import small_batches, stage_parquet

BENCHMARK_BLOCK_BYTES = 8 << 20

_SHARD_BYTES = 4 << 20
_NO_WORD = 0
_BLOCK_SCHEMA = "ids array<string>, vocabulary array<binary>, words array<int>, bounds array<bigint>"
_FINDINGS_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_words bigint, hit_words array<int>, item_ids array<string>, "
    "longest_match struct<n_words: int, first_word: int, item_id: string, item_word: int>"
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Report each document's overlap with the benchmark's ``(item_id, text)`` rows.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is
    ``window`` consecutive words of an item, or the whole item if it is shorter. Output columns:

    - ``doc_id``, ``text_hash`` and ``n_words``;
    - ``hit_words``, the zero-based indices of words covered by a matching window, and their count ``n_hit``;
    - ``item_ids``, the items with a matching window, sorted as strings;
    - ``longest_match``, the length and position of the longest run of words shared with an item, or
      null; ties are broken by earliest document position, then by smallest item id and word index;
    - ``contaminated``, true if there are hits and they cover at least ``percent`` percent of the words.

    Results are deduplicated by id and text. Null and empty texts have no words and match nothing.
    An item with a null id still produces hits, but is not listed. The benchmark is staged in blocks
    of about :data:`BENCHMARK_BLOCK_BYTES`, which each document shard reads sequentially, so the
    documents are scanned and their suffix arrays built only once.
    """
    block_files = _stage_blocks(benchmark)

    def search_chunks(chunks):
        for chunk in chunks:
            vocabulary, shard = _Sequence.of(chunk["text"])
            sa = suffix_array(shard.words)
            for items in _read_blocks(block_files, vocabulary):
                yield {name: chunk[name] for name in IDENTITY_COLUMNS} | dict(
                    _search_shard(shard, sa, items, window)
                )

    findings = map_texts(
        documents, search_chunks, _FINDINGS_SCHEMA, IDENTITY_COLUMNS, _SHARD_BYTES
    )
    sort_key = "(-longest_match.n_words, longest_match.first_word, longest_match.item_id, longest_match.item_word)"
    merged = aggregate(
        findings,
        [*IDENTITY_COLUMNS, "n_words"],
        {
            "hit_words": "sort_array(array_distinct(flatten(collect_set(hit_words))))",
            "item_ids": "sort_array(array_distinct(flatten(collect_set(item_ids))))",
            "longest_match": f"min_by(longest_match, {sort_key}) FILTER (WHERE longest_match IS NOT NULL)",
        },
    )
    with_hit_counts = assign(merged, {"n_hit": "bigint(size(hit_words))"})
    return assign(
        with_hit_counts,
        {"contaminated": f"n_hit > 0 AND 100 * n_hit >= {int(percent)} * n_words"},
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    with small_batches(documents.sparkSession):
        return anti_join_documents(
            documents,
            find_contamination(documents, benchmark, window, percent).filter(
                "contaminated"
            ),
        )


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Build a suffix array over the positions of nonzero word ids, using prefix doubling.

    Each suffix ends at the next 0 sentinel, and ``words`` must end with one. Each round re-sorts only
    the groups of suffixes that are still tied and have not ended.
    """
    sa = np.flatnonzero(words != _NO_WORD)
    sa = np.sort(words[sa].astype(np.int64) << 32 | sa) & 0xFFFFFFFF
    ends = np.flatnonzero(words == _NO_WORD)
    lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(words))
    ranks = np.zeros(len(words), np.int64)
    unresolved = np.arange(len(sa))
    keys = words[sa]
    depth = 1
    while unresolved.size:
        starts = run_starts(keys)
        sizes = np.diff(starts, append=len(keys))
        ranks[sa[unresolved]] = np.repeat(unresolved[starts] + 1, sizes)
        unresolved = unresolved[
            np.repeat(sizes > 1, sizes) & (lengths[sa[unresolved]] >= depth)
        ]
        suffixes = sa[unresolved]
        keys = ranks[suffixes] << 32 | ranks[suffixes + depth]
        sort_indices = np.argsort(keys)
        sa[unresolved], keys = suffixes[sort_indices], keys[sort_indices]
        depth *= 2
    return sa


@dataclass(frozen=True)
class _Sequence:
    """Concatenated texts encoded as one-based word ids. A 0 terminates each text and marks unknown words."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> tuple[pa.Array, "_Sequence"]:
        """Tokenize and dictionary-encode the texts, returning the vocabulary and the encoded sequence."""
        words = Words.of(texts, ALPHANUMERIC)
        encoded = words.values().dictionary_encode()
        word_ids = np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], _NO_WORD)
        return encoded.dictionary, cls(word_ids, lengths_to_offsets(words.counts + 1))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word index within that text."""
        text_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        return text_indices, positions - self.bounds[text_indices]


@dataclass(frozen=True)
class _BenchmarkItems:
    ids: pa.Array
    sequence: _Sequence


def _stage_blocks(benchmark: DataFrame) -> list[str]:
    """Encode benchmark blocks in Spark tasks, distribute the files to every executor and return their names."""
    spark = benchmark.sparkSession
    ship_package(spark)
    items = assign(select_texts(benchmark, ["item_id"]), {"item_id": "string(item_id)"})
    # Add an empty placeholder item, which matches nothing, so even an empty benchmark produces a block.
    items = items.union(spark.sql("SELECT string(NULL), ''")).distinct()
    total_bytes = (
        measure(items, {"size": "sum(octet_length(concat_ws('', item_id, text)))"})[
            "size"
        ]
        or 1
    )
    num_blocks = math.ceil(total_bytes / BENCHMARK_BLOCK_BYTES)
    blocks = assign(
        items, {"block": f"pmod(xxhash64(item_id, text), {num_blocks})"}
    ).repartition(num_blocks, "block")
    paths = stage_parquet(
        blocks.groupBy("block").applyInArrow(_encode_block, _BLOCK_SCHEMA),
        "benchmark-blocks",
    ).inputFiles()
    for path in paths:
        spark.sparkContext.addFile(path)
    return [path.rpartition("/")[2] for path in paths]


def _encode_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("item_id", null_placement="at_start")
    vocabulary, sequence = _Sequence.of(block["text"].combine_chunks())
    columns = {
        "ids": block["item_id"].combine_chunks(),
        "vocabulary": vocabulary.cast(pa.binary()),
        "words": sequence.words,
        "bounds": sequence.bounds,
    }
    return pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )


def _read_blocks(
    block_files: list[str], vocabulary: pa.Array
) -> Iterator[_BenchmarkItems]:
    """Yield one benchmark block at a time, with its word ids remapped to a shard's vocabulary."""
    for name in block_files:
        with pq.ParquetFile(SparkFiles.get(name)) as file:
            for block in file.iter_batches(batch_size=1, use_threads=False):
                item_ids, block_vocabulary, words, offsets = (
                    column[0].values for column in block.columns
                )
                id_map = np.insert(
                    pc.index_in(block_vocabulary, vocabulary).fill_null(-1).to_numpy()
                    + 1,
                    0,
                    _NO_WORD,
                )
                yield _BenchmarkItems(
                    item_ids, _Sequence(id_map[words.to_numpy()], offsets.to_numpy())
                )


def _search_shard(
    shard: _Sequence, sa: np.ndarray, items: _BenchmarkItems, window: int
) -> Columns:
    queries = items.sequence
    window_lengths = np.full(len(queries.words), window)
    window_lengths[queries.bounds[:-1]] = np.minimum(queries.counts, window)

    # Per shard position: the longest match starting there, its benchmark position, and the longest matching window.
    match_lengths, match_sources, hit_lengths = np.zeros(
        (3, len(shard.words)), np.int32
    )
    item_ids_by_row = defaultdict(set)
    for depth, suffixes, lows, highs in _narrow_suffix_ranges(
        shard.words, sa, queries.words
    ):
        first_indices = np.unique(lows, return_index=True)[1]
        sizes = highs[first_indices] - lows[first_indices]
        positions = sa[concat_ranges(lows[first_indices], sizes)]
        match_lengths[positions], match_sources[positions] = depth, np.repeat(
            suffixes[first_indices], sizes
        )

        is_full_window = window_lengths[suffixes] == depth
        item_ids = items.ids.take(
            queries.locate(suffixes[is_full_window])[0]
        ).to_pylist()
        for low, high, item_id in set(
            zip(lows[is_full_window], highs[is_full_window], item_ids, strict=True)
        ):
            hit_lengths[sa[low:high]] = depth
            for row in set(shard.locate(sa[low:high])[0].tolist()):
                item_ids_by_row[row].add(item_id)

    return {
        "n_words": shard.counts,
        "hit_words": _hit_words(shard, hit_lengths),
        "item_ids": [
            sorted(item_ids_by_row[row] - {None}) for row in range(len(shard.counts))
        ],
        "longest_match": _longest_matches(shard, items, match_lengths, match_sources),
    }


def _narrow_suffix_ranges(
    words: np.ndarray, sa: np.ndarray, query_words: np.ndarray
) -> Iterator[tuple]:
    """Yield each prefix length, the query suffixes that still match, and their ranges in the suffix array ``sa``."""
    suffixes = np.flatnonzero(query_words)
    lows = np.zeros_like(suffixes)
    highs = np.full_like(suffixes, len(sa))
    depth = 0
    while suffixes.size:
        targets = query_words[suffixes + depth]
        lows = _batch_lower_bound(words[depth:], sa, lows, highs, targets)
        highs = _batch_lower_bound(words[depth:], sa, lows, highs, targets + 1)
        has_match = (lows < highs) & (targets != _NO_WORD)
        suffixes = suffixes[has_match]
        lows = lows[has_match]
        highs = highs[has_match]
        depth += 1
        yield depth, suffixes, lows, highs


def _batch_lower_bound(
    words: np.ndarray,
    sa: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Run vectorized lower-bound binary searches, each within its own range of the suffix array ``sa``."""
    lows, highs = lows.copy(), highs.copy()
    active = np.arange(len(lows))
    while (active := active[lows[active] < highs[active]]).size:
        mids = (lows[active] + highs[active]) >> 1
        below_target = words[sa[mids]] < targets[active]
        lows[active[below_target]] = mids[below_target] + 1
        highs[active[~below_target]] = mids[~below_target]
    return lows


def _hit_words(shard: _Sequence, hit_lengths: np.ndarray) -> pa.ListArray:
    starts = np.flatnonzero(hit_lengths)
    hits = distinct(concat_ranges(starts, hit_lengths[starts]))
    return pa.ListArray.from_arrays(
        np.searchsorted(hits, shard.bounds).astype(np.int32), shard.locate(hits)[1]
    )


def _longest_matches(
    shard: _Sequence, items: _BenchmarkItems, lengths: np.ndarray, sources: np.ndarray
) -> pa.StructArray:
    starts = shard.bounds[:-1]
    max_lengths = np.maximum.reduceat(lengths, starts)
    max_positions = np.flatnonzero(lengths == np.repeat(max_lengths, shard.counts + 1))
    match_starts = max_positions[np.searchsorted(max_positions, starts)]
    item_indices, item_words = items.sequence.locate(sources[match_starts])
    item_ids = items.ids.take(pa.array(item_indices, mask=max_lengths == 0))
    names = ["n_words", "first_word", "item_id", "item_word"]
    fields = [max_lengths, match_starts - starts, item_ids, item_words]
    return pa.StructArray.from_arrays(fields, names, mask=pa.array(max_lengths == 0))
