"""Sharded counts by 64-bit key, and their join with documents, for tables with more keys than corpus words.

One Spark row per key would use many times the disk space of the corpus. Instead, each row stores compressed
columns for many keys in one key range (a shard). The table is bucketed by shard, so joins do not shuffle
it. Large jobs run in multiple passes, each releasing its shuffle files before the next starts.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.frames import measure
from riskloom.llm.arrays import distinct, run_starts, sort_hashes
from riskloom.llm.corpus import Columns, annotate, map_batches, select_texts
from riskloom.llm.token_join import iter_single_row_batches, token_blocks, unpack_block
from riskloom.shipping import ship_package
from riskloom.storage import (
    shuffle_cleanup,
    small_batches,
    stage_parquet,
    stage_buckets,
    staged_briefly,
)

# Number of leading key bits that determine the shard.
SHARD_BITS = 16
BROADCAST_ENTRIES = 1_000_000
BLOCK_TOKENS = 600_000
PIECE_SCHEMA = "shard int, columns array<binary>"

# Number of join passes for a large corpus, and the target text size per pass for a smaller one.
_PASSES, _PASS_TEXT_BYTES = 9, 48 << 20
# A pass may exceed its share of the text by this factor if that avoids an extra pass.
_PASS_SLACK = 1.05
# Limits the lookup volume per shard in a single pass.
_TEXT_BYTES_PER_SHARD = 32 << 20
# Python task startup costs about as much as processing one shard or a few megabytes of text.
_SHARDS_PER_TASK, _TASK_TEXT_BYTES = 8, 32 << 20
# Keeps a row of counts under half a megabyte. Spark copies each row many times, so larger rows grow the heap.
_PIECE_KEYS = 1 << 16
_PREFILTER_MASK = (1 << 22) - 1
_PACKED_COLUMNS_TYPE = pa.list_(pa.binary())

# Parallel arrays: keys in ascending order, their labels, and any number of count columns.
type Counts = Sequence[np.ndarray]


class CountScorer(Protocol):
    """Interface for models that tokenize texts and score them from count lookups."""

    def tokenize(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated integer tokens of all texts and the token count of each text."""

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return the lookup keys for the tokens in a deterministic order. Duplicates are allowed."""

    def index(self, counts: Counts) -> object:
        """Convert the counts to the lookup structure that :meth:`measure` expects."""

    def measure(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        entries: object,
        row_indices: np.ndarray | None = None,
    ) -> Columns:
        """Return one value per text in each column. ``row_indices``, if given, maps keys to count rows (-1 if missing)."""


@dataclass(frozen=True)
class ShardedCounts:
    """A persisted count table with :data:`PIECE_SCHEMA`. Each row (piece) holds partial counts for one shard."""

    pieces: DataFrame
    shards: int
    buckets: int

    @classmethod
    def store(
        cls, partial_dfs: Iterable[DataFrame], num_shards: int
    ) -> "ShardedCounts":
        """Aggregate and persist DataFrames of :func:`encode_count_pieces` rows, computing them sequentially."""
        partial_dfs = list(partial_dfs)
        spark = partial_dfs[0].sparkSession
        num_buckets = min(num_shards, _num_tasks(spark, num_shards / _SHARDS_PER_TASK))

        def merge_shard(pieces):
            return encode_bounded_pieces(_merge_pieces(pieces), num_shards)

        ship_package(spark)
        merged_dfs = (
            df.repartition(num_buckets, "shard")
            .groupBy("shard")
            .applyInArrow(merge_shard, PIECE_SCHEMA)
            for df in partial_dfs
        )
        return cls(
            stage_buckets(merged_dfs, "counts", "shard", num_buckets),
            num_shards,
            num_buckets,
        )

    def map_shards(self, func: Callable[[Counts], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the merged counts of each shard."""
        return self.pieces.groupBy("shard").applyInArrow(
            lambda pieces: func(_merge_pieces(pieces)), schema
        )

    def score(
        self,
        dfs: Sequence[DataFrame],
        scorer: CountScorer,
        score_schema: str,
        keep: Sequence[str],
        num_keys: int,
    ) -> DataFrame:
        """Score each row of the union-compatible ``dfs``, returning the ``keep`` and ``score_schema`` columns.

        The counts are broadcast if ``num_keys`` is at most :data:`BROADCAST_ENTRIES`, and joined by shard otherwise.
        """
        documents = _union(dfs)
        spark = documents.sparkSession
        if num_keys <= BROADCAST_ENTRIES:
            pieces = self.pieces.toArrow()
            broadcast_index = spark.sparkContext.broadcast(
                scorer.index(_merge_pieces(pieces) if len(pieces) else ())
            )
            return annotate(
                documents,
                lambda text: scorer.measure(
                    *scorer.tokenize(text), broadcast_index.value
                ),
                score_schema,
                keep,
            )

        scored_dfs = []
        with shuffle_cleanup(spark), small_batches(spark):
            for pass_df in self._passes(dfs):
                with staged_briefly(
                    token_blocks(pass_df, scorer.tokenize, keep, BLOCK_TOKENS), "blocks"
                ) as blocks:
                    scored_dfs.append(
                        stage_parquet(
                            self._join(
                                blocks,
                                scorer,
                                _result_schema(documents, keep, score_schema),
                            ),
                            "scores",
                        )
                    )
        return _union(scored_dfs)

    def _passes(self, dfs: Sequence[DataFrame]) -> Iterator[DataFrame]:
        """Yield the documents for each pass. Each pass scans one DataFrame, unless all fit in a single pass."""
        sizes = [
            measure(df, {"bytes": "sum(octet_length(string(text)))"})["bytes"] or 1
            for df in dfs
        ]
        total_bytes = sum(sizes)
        target_passes = math.ceil(
            max(
                min(total_bytes / _PASS_TEXT_BYTES, _PASSES),
                total_bytes / self.shards / _TEXT_BYTES_PER_SHARD,
            )
        )
        if target_passes == 1:
            yield _union(dfs)
            return
        for df, size in zip(dfs, sizes, strict=True):
            hash_columns = (
                "string(text), doc_id" if "doc_id" in df.columns else "string(text)"
            )
            num_passes = math.ceil(target_passes * size / total_bytes / _PASS_SLACK)
            # Coalesce because a pass keeps few rows per input split, and even a small block queries every shard.
            num_tasks = _num_tasks(
                df.sparkSession, size / num_passes / _TASK_TEXT_BYTES
            )
            for pass_index in range(num_passes):
                yield df.where(
                    f"pmod(xxhash64('pass', {hash_columns}), {num_passes}) = {pass_index}"
                ).coalesce(num_tasks)

    def _join(
        self, blocks: DataFrame, scorer: CountScorer, schema: StructType
    ) -> DataFrame:
        """Look up each block's distinct keys and score it. Responses preserve request order, so they omit the keys."""
        num_shards = self.shards
        arrow_schema = to_arrow_schema(schema)

        def build_requests(batches):
            for block in iter_single_row_batches(batches):
                requests = encode_count_pieces(
                    [distinct(scorer.keys(unpack_block(block)[0]))], num_shards
                ).to_batches()[0]
                block_ids = np.full(len(requests), block["block"][0].as_py())
                yield {
                    "block": block_ids,
                    "shard": requests["shard"],
                    "columns": requests["columns"],
                }

        def lookup_in_shard(requests, pieces):
            if not len(requests) or not len(pieces):
                return requests.slice(0, 0)
            responses = _lookup_counts(
                [_decode_counts(request)[0] for request in requests["columns"]], pieces
            )
            return requests.set_column(
                2, "columns", pa.array(list(responses), _PACKED_COLUMNS_TYPE)
            )

        def score_block(block, responses):
            tokens, lengths = unpack_block(block)
            counts, row_indices = _merge_lookup_results(
                *sort_hashes(scorer.keys(tokens)), responses, num_shards
            )
            scores = scorer.measure(tokens, lengths, scorer.index(counts), row_indices)
            passthrough = (
                block["rows"][0].values if "rows" in block.column_names else None
            )
            columns = (
                {}
                if passthrough is None
                else {
                    field.name: passthrough.field(field.name)
                    for field in passthrough.type
                }
            )
            return pa.Table.from_pydict(columns | dict(scores), arrow_schema)

        requests = map_batches(
            blocks.drop("rows"), build_requests, f"block bigint, {PIECE_SCHEMA}"
        ).repartition(self.buckets, "shard")
        responses = (
            requests.groupBy("shard")
            .cogroup(self.pieces.groupBy("shard"))
            .applyInArrow(lookup_in_shard, requests.schema)
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(score_block, schema)
        )


def shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each key. Keys are range-partitioned in ascending order."""
    return (
        (keys >> 64 - SHARD_BITS) + (1 << SHARD_BITS - 1)
    ) * num_shards >> SHARD_BITS


def shard_ranges(keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    """Yield each non-empty shard with its slice of ``keys``, which must be in ascending order."""
    lower_bounds = (
        -((-np.arange(num_shards) << SHARD_BITS) // num_shards) - (1 << SHARD_BITS - 1)
        << 64 - SHARD_BITS
    )
    ranges = pairwise([*np.searchsorted(keys, lower_bounds).tolist(), len(keys)])
    return (
        (shard, slice(start, end))
        for shard, (start, end) in enumerate(ranges)
        if start < end
    )


def encode_count_pieces(counts: Counts, num_shards: int) -> pa.Table:
    """Encode counts as one :data:`PIECE_SCHEMA` row per shard. Keys are delta-encoded to save space."""
    keys, *values = counts
    pieces = {
        shard: compress_columns(
            [
                np.diff(keys[shard_slice], prepend=0),
                *(column[shard_slice] for column in values),
            ]
        )
        for shard, shard_slice in shard_ranges(keys, num_shards)
    }
    return pa.table(
        {
            "shard": pa.array(list(pieces), pa.int32()),
            "columns": pa.array(list(pieces.values()), _PACKED_COLUMNS_TYPE),
        }
    )


def encode_bounded_pieces(counts: Counts, num_shards: int) -> pa.Table:
    """Encode counts like :func:`encode_count_pieces`, but split large shards across multiple rows."""
    chunks = (
        slice(start, start + _PIECE_KEYS)
        for start in range(0, len(counts[0]) or 1, _PIECE_KEYS)
    )
    return pa.concat_tables(
        encode_count_pieces([column[chunk] for column in counts], num_shards)
        for chunk in chunks
    )


def merge_counts(partial_counts: Iterable[Sequence[np.ndarray]]) -> Counts:
    """Aggregate partial counts by key, taking the maximum label and summing each count column."""
    columns = map(np.concatenate, zip(*partial_counts, strict=True))
    keys = next(columns)
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    starts = run_starts(keys)
    duplicates = np.flatnonzero(keys[1:] == keys[:-1])
    first_rows = order.take(starts)
    duplicate_rows = order.take(duplicates + 1)
    group_ids = duplicates - np.arange(len(duplicates))
    merged_columns = [keys.take(starts)]
    for column_index, column in enumerate(columns):
        merged = column.take(first_rows)
        duplicate_values = column.take(duplicate_rows)
        if not column_index:
            np.maximum.at(merged, group_ids, duplicate_values)
        elif duplicate_values.any():
            # np.add.at is only fast when the dtypes match.
            np.add.at(
                merged := merged.astype(np.int64, copy=False),
                group_ids,
                duplicate_values.astype(np.int64, copy=False),
            )
        merged_columns.append(merged)
    return merged_columns


def compress_columns(columns: Iterable[np.ndarray]) -> list[bytes]:
    """Serialize each integer column as its length, its byte width, and its byte-shuffled, zstd-compressed values."""
    packed = []
    for column in columns:
        unsigned = column.astype(np.int64, copy=False).view(np.uint64)
        downcast = unsigned.astype(np.min_scalar_type(unsigned.max(initial=0)))
        byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.ravel()
        packed.append(
            len(column).to_bytes(4)
            + downcast.itemsize.to_bytes()
            + pa.compress(byte_planes, "zstd", asbytes=True)
        )
    return packed


def unpack(packed: pa.ListScalar) -> list[np.ndarray]:
    """Decode the output of :func:`compress_columns`, returning each column in the smallest dtype that fits."""
    columns = []
    for payload in packed.as_py():
        length = int.from_bytes(payload[:4])
        width = payload[4]
        byte_planes = np.frombuffer(
            pa.decompress(payload[5:], length * width, "zstd", asbytes=True), np.uint8
        )
        columns.append(
            np.stack(byte_planes.reshape(width, length), axis=1)
            .ravel()
            .view(f"u{width}" if width < 8 else "i8")
        )
    return columns


def _num_tasks(spark: SparkSession, min_tasks: float) -> int:
    """Round ``min_tasks`` up to a multiple of the default parallelism."""
    parallelism = spark.sparkContext.defaultParallelism
    return math.ceil(min_tasks / parallelism) * parallelism


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def _decode_counts(piece: pa.ListScalar) -> Counts:
    deltas, *values = unpack(piece)
    return [np.cumsum(deltas, dtype=np.int64), *values]


def _merge_pieces(pieces: pa.Table) -> Counts:
    return merge_counts(map(_decode_counts, pieces["columns"]))


def _build_key_prefilter(
    key_arrays: Iterable[np.ndarray],
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a filter that returns the indices of all keys present in ``key_arrays``, plus some false positives."""
    bitmap = np.zeros(_PREFILTER_MASK + 1, bool)
    for key_array in key_arrays:
        bitmap[key_array & _PREFILTER_MASK] = True
    return lambda keys: np.flatnonzero(bitmap.take(keys & _PREFILTER_MASK))


def _lookup_counts(
    requests: Sequence[np.ndarray], pieces: pa.Table
) -> Iterator[list[bytes]]:
    """Yield a compressed match mask and counts per request. Prefilter the shard, as most keys are never requested."""
    request_prefilter = _build_key_prefilter(requests)
    partial_counts = []
    for counts in map(_decode_counts, pieces["columns"]):
        indices = request_prefilter(counts[0])
        partial_counts.append([column.take(indices) for column in counts])
    keys, *values = merge_counts(partial_counts)
    shard_prefilter = _build_key_prefilter([keys])
    for requested_keys in requests:
        found = np.zeros(len(requested_keys), bool)
        candidates = shard_prefilter(requested_keys)
        indices = np.minimum(
            np.searchsorted(keys, requested_keys[candidates]), len(keys) - 1
        )
        found[candidates] = is_match = keys[indices] == requested_keys[candidates]
        indices = indices[is_match]
        yield compress_columns([found, *(column.take(indices) for column in values)])


def _merge_lookup_results(
    sorted_keys: np.ndarray, order: np.ndarray, responses: pa.Table, num_shards: int
) -> tuple[Counts, np.ndarray]:
    """Merge shard responses for keys from :func:`sort_hashes` into counts and each key's row index (-1 if missing)."""
    starts = run_starts(sorted_keys)
    keys = sorted_keys.take(starts)
    found = np.zeros(len(starts), bool)
    ranges = dict(shard_ranges(keys, num_shards))
    values_by_shard = {}
    for shard, response in zip(
        responses["shard"].to_pylist(), responses["columns"], strict=True
    ):
        found[ranges[shard]], *values_by_shard[shard] = unpack(response)
    values = [
        np.concatenate(column)
        for column in zip(
            *map(values_by_shard.get, sorted(values_by_shard)), strict=True
        )
    ]
    row_indices = np.empty(len(sorted_keys), np.int32)
    row_indices[order] = np.repeat(
        np.cumsum(found, dtype=np.int32) * found - 1,
        np.diff(starts, append=len(sorted_keys)),
    )
    return [keys.compress(found), *values] if values else (), row_indices


def _result_schema(
    documents: DataFrame, keep: Sequence[str], score_schema: str
) -> StructType:
    return StructType(
        [
            *select_texts(documents, keep).drop("text").schema.toNullable(),
            *StructType.fromDDL(score_schema),
        ]
    )
