"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Dimensions are assigned round-robin to ``m`` slices, each of which gives every vector a partial score.

1. Each slice returns its top entries. The k-th highest total among them is a safe cutoff.
2. The cutoff is sent to all slices. A total can only reach it if some partial score is at least
   ``cutoff / m``, so returning those entries guarantees that no top-k result is missed.
3. The slices look up the missing partial scores for these candidates, and the totals are ranked.

Vectors are split into shards and queries into blocks, so a task holds one block and one shard of one slice.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate, assign, project
from riskloom.llm.arrays import group_indices
from riskloom.shipping import ship_package
from riskloom.storage import materialize, stage_parquet

SHARD_VECTORS = 4096
BLOCK_QUERIES = 1200

_MIN_SCORE = -(2**62)
_ENTRIES_SCHEMA = "query_id bigint, slice int, vec_id bigint, score bigint"

# Maps a tile's queries, ascending vector ids and partial scores to a boolean mask of the entries to return.
type _Choice = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)`` with each component of ``embedding`` quantized to ``floor(scale * x)``.

    Embeddings that are null or contain a null or non-finite value are dropped.
    """
    finite_df = embeddings.filter(
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    vector_expr = f"transform(embedding, x -> floor({int(scale)} * double(x)))"
    return project(finite_df, [], {"vec_id": "bigint(vec_id)", "vector": vector_expr})


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    slices: int = 2,
    list_head: int = 32,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` highest inner products, or all if fewer.

    Both inputs have ``(vec_id, vector)`` with integer components. Ties are broken by the smaller id,
    and a query never matches its own id. Shorter vectors are zero-padded. Rows containing nulls are
    dropped, and rows are deduplicated by id, keeping the smallest vector. Scores that overflow 62
    bits raise an error. A larger ``list_head`` gives a tighter cutoff but does not change the
    results.
    """
    # Among identical vectors only the first k can rank. Keep one extra in case the query is one of them.
    candidates = _top_n_per_group(
        _deduplicate_vectors(vectors), "vector", "vec_id", k + 1
    )
    score_lists = _Lists.of(_deduplicate_vectors(queries), candidates, slices)
    head_size = max(list_head, k)

    top_entries = _top_n_per_group(
        score_lists.scan(_top_n_selector(head_size)),
        "query_id, slice",
        "score DESC, vec_id",
        head_size,
    )
    kth_best = _rank_top_k(score_lists.resolve(top_entries), k).filter(f"rank = {k}")
    cutoffs = materialize(
        project(kth_best, ["query_id"], {"cutoff": "score", "cutoff_id": "vec_id"})
    )

    qualifying_entries = score_lists.scan(_cutoff_selector(slices), cutoffs)
    return _rank_top_k(score_lists.resolve(qualifying_entries), k).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class _Lists:
    """Partial score lists for all slices, supporting scans and lookups by vector id."""

    queries: DataFrame
    vectors: DataFrame
    slices: int
    shards: int

    @classmethod
    def of(cls, queries: DataFrame, vectors: DataFrame, slices: int) -> "_Lists":
        ship_package(vectors.sparkSession)
        slices_expr = f"transform(sequence(0, {slices - 1}), s -> filter(vector, (x, i) -> i % {slices} = s))"
        queries, vectors = (
            stage_parquet(
                df.selectExpr("vec_id", f"posexplode({slices_expr}) AS (slice, part)"),
                "vector-slices",
            )
            for df in (queries, vectors)
        )
        num_blocks = math.ceil(queries.count() / slices / BLOCK_QUERIES) or 1
        num_shards = math.ceil(vectors.count() / slices / SHARD_VECTORS) or 1
        queries = project(
            queries,
            ["slice", "part"],
            {"query_id": "vec_id", "block": _hash_partition_id(num_blocks)},
        )
        vectors = assign(
            vectors,
            {
                "shard": _hash_partition_id(num_shards),
                "block": f"explode(sequence(0, {num_blocks - 1}))",
            },
        )
        return cls(queries, vectors, slices, num_shards)

    def scan(
        self, selector: _Choice, query_params: DataFrame | None = None
    ) -> DataFrame:
        """Return the selected entries of all lists. Each query is replicated to every shard with its ``query_params`` row."""
        queries = (
            self.queries
            if query_params is None
            else self.queries.join(query_params, "query_id", "left")
        )
        return self._ask(
            assign(queries, {"shard": f"explode(sequence(0, {self.shards - 1}))"}),
            selector,
        )

    def resolve(self, entries: DataFrame) -> DataFrame:
        """Compute the exact total for each query-vector pair in ``entries`` by looking up its missing partial scores."""
        aggregations = {"score": "sum(score)", "seen": "bit_or(shiftleft(1L, slice))"}
        known_scores = materialize(
            aggregate(entries, ["query_id", "vec_id"], aggregations)
        )
        missing = assign(
            known_scores,
            {
                "shard": _hash_partition_id(self.shards),
                "slice": f"explode(sequence(0, {self.slices - 1}))",
            },
        )
        missing = missing.filter("bit_get(seen, slice) = 0")
        requests = aggregate(
            missing, ["query_id", "slice", "shard"], {"wanted": "collect_list(vec_id)"}
        )
        fetched_scores = self._ask(
            self.queries.join(requests, ["query_id", "slice"]), _select_requested
        )
        partial_scores = known_scores.drop("seen").union(fetched_scores.drop("slice"))
        return aggregate(
            partial_scores, ["query_id", "vec_id"], {"score": "sum(score)"}
        )

    def _ask(self, queries: DataFrame, selector: _Choice) -> DataFrame:
        tile_keys = ["slice", "shard", "block"]
        tiles = queries.groupBy(*tile_keys).cogroup(self.vectors.groupBy(*tile_keys))
        return tiles.applyInArrow(
            lambda query_block, shard: _search_shard(query_block, shard, selector),
            _ENTRIES_SCHEMA,
        )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = project(
        vectors,
        [],
        {"vec_id": "bigint(vec_id)", "vector": "cast(vector AS array<bigint>)"},
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return aggregate(valid_df, ["vec_id"], {"vector": "min(vector)"})


def _hash_partition_id(num_partitions: int) -> str:
    return f"int(pmod(xxhash64(vec_id), {num_partitions}))"


def _top_n_per_group(
    df: DataFrame, partition_by: str, order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    ranked_df = assign(
        df,
        {
            "rank": f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
        },
    )
    return ranked_df.filter(f"rank <= {n}")


def _rank_top_k(totals: DataFrame, k: int) -> DataFrame:
    return _top_n_per_group(totals, "query_id", "score DESC, vec_id", k)


def _search_shard(queries: pa.Table, shard: pa.Table, selector: _Choice) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    scores = _inner_products(
        queries["part"].combine_chunks(), shard["part"].combine_chunks()
    )
    is_self_match = queries["query_id"].to_numpy()[:, None] == ids
    scores[is_self_match] = _MIN_SCORE
    rows, columns = np.nonzero(
        selector(queries, ids, scores) & ~is_self_match
        if scores.size
        else is_self_match
    )
    query_columns = {name: queries[name].take(rows) for name in ("query_id", "slice")}
    return pa.table(
        query_columns | {"vec_id": ids[columns], "score": scores[rows, columns]}
    )


def _top_n_selector(n: int) -> _Choice:
    def select_top_n(queries, ids, scores):
        mask = np.zeros(scores.shape, bool)
        num_excluded = max(len(ids) - n, 0)
        np.put_along_axis(
            mask,
            np.argpartition(scores, num_excluded, axis=1)[:, num_excluded:],
            True,
            axis=1,
        )
        return mask

    return select_top_n


def _cutoff_selector(slices: int) -> _Choice:
    def select_by_cutoff(queries, ids, scores):
        cutoffs = queries["cutoff"].fill_null(_MIN_SCORE).to_numpy()[:, None]
        # Larger ids lose ties, so they must strictly exceed the cutoff. This prunes large groups of tied scores.
        loses_ties = ids > queries["cutoff_id"].fill_null(0).to_numpy()[:, None]
        return np.where(
            loses_ties, scores > cutoffs // slices, scores > (cutoffs - 1) // slices
        )

    return select_by_cutoff


def _select_requested(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    requested_ids = queries["wanted"].combine_chunks()
    mask = np.zeros(scores.shape, bool)
    mask[
        group_indices(requested_ids.value_lengths().to_numpy()),
        np.searchsorted(ids, requested_ids.flatten().to_numpy()),
    ] = True
    return mask


def _inner_products(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute exact pairwise inner products, using much faster float64 arithmetic when it is lossless."""
    lengths = [vectors.value_lengths().to_numpy() for vectors in (left, right)]
    num_dims = max(row_lengths.max(initial=0) for row_lengths in lengths)
    left_matrix, right_matrix = (
        np.zeros((len(row_lengths), num_dims), np.int64) for row_lengths in lengths
    )
    left_matrix[np.arange(num_dims) < lengths[0][:, None]] = left.flatten().to_numpy()
    right_matrix[np.arange(num_dims) < lengths[1][:, None]] = right.flatten().to_numpy()
    float_products = left_matrix.astype(float) @ right_matrix.astype(float).T
    if (
        num_dims
        * np.abs(left_matrix, dtype=float).max(initial=0)
        * np.abs(right_matrix, dtype=float).max(initial=0)
        < 2**53
    ):
        return float_products.astype(np.int64)
    if np.abs(float_products).max() >= -_MIN_SCORE:
        raise OverflowError("An inner product does not fit 62 bits")
    return left_matrix @ right_matrix.T
