"""Tests that the three-phase top-k search exactly matches brute-force search."""

import math
import random

import pytest

from riskloom.functions.frames import create_local_dataframe
from riskloom.llm import queries
from riskloom.llm.tables import load_corpus_table
from riskloom.llm.top_k import quantize, top_k
from tests.support import assert_same_rows, collect_rows


def brute_force_top_k(vectors: dict, query_ids, k):
    neighbors = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(math.prod, zip(vectors[query_id], vector, strict=False)))
            for vec_id, vector in vectors.items()
        }
        ranked_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        neighbors += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return neighbors


def frame(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id bigint, vector array<bigint>"
    ).selectExpr("*", "1 AS score", "2 AS rank")


def test_nearest_vectors_match_brute_force(spark, tables):
    rows = collect_rows(
        load_corpus_table(spark, tables, "embeddings").select("vec_id", "embedding")
    )
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in rows
        if embedding and None not in embedding
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert_same_rows(queries.nearest_vectors(spark, tables), expected)


@pytest.mark.parametrize("slices", [2, 3])
def test_handles_ties_duplicates_and_negative_scores_across_shards(
    spark, monkeypatch, slices
):
    monkeypatch.setattr("riskloom.llm.top_k.SHARD_VECTORS", 40)
    monkeypatch.setattr("riskloom.llm.top_k.BLOCK_QUERIES", 15)
    rng = random.Random(slices)
    vectors = {
        vec_id: [2] * 5 if vec_id % 3 == 0 else rng.choices(range(1, 4), k=5)
        for vec_id in range(300)
    }
    vectors |= {
        7: [0] * 5,
        14: [-1] * 5,
        21: [],
        28: [5, -5],
        35: [2**30 + 1, 3, 0],
        36: [2**30 + 3, 0, 1, 1, 1, 1],
    }
    vectors_df = frame(spark, vectors.items())
    actual_df = top_k(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, k=4, slices=slices, list_head=1
    )
    assert_same_rows(actual_df, brute_force_top_k(vectors, range(0, 300, 7), 4))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows_with_nulls = [(None, [9, 9]), (3, None), (4, [1, None])]
    vectors_df = frame(
        spark, [(0, [1, 2]), (1, [3, 4]), (1, [3, 4]), (2, [-1, 0]), *rows_with_nulls]
    )
    assert_same_rows(
        top_k(vectors_df.filter("vec_id = 0"), vectors_df),
        [(0, 1, 1, 11), (0, 2, 2, -1)],
    )
    assert (
        top_k(vectors_df, vectors_df.limit(0)).count()
        == top_k(vectors_df.limit(0), vectors_df).count()
        == 0
    )


def test_only_finite_embeddings_are_quantized(spark):
    rows = enumerate([[0.5, -0.001], [], None, [None], [math.nan], [1.0, -math.inf]])
    embeddings_df = create_local_dataframe(
        spark, rows, "vec_id int, embedding array<float>"
    )
    assert_same_rows(quantize(embeddings_df), [(0, [128, -1]), (1, [])])
