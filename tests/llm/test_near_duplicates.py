"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.functions.frames import assign, create_local_dataframe
from riskloom.llm import queries
from riskloom.llm.components import connected_components
from riskloom.llm.linking import spanning_links
from riskloom.llm.near_duplicates import Similarity, find_near_duplicates
from tests.llm.support import documents, split_words
from tests.support import assert_same_rows


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_duplicate_groups(texts: dict, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        sizes = len(left), len(right)
        if (
            left
            and 5 * min(sizes) >= 4 * max(sizes)
            and 9 * len(left & right) >= 4 * sum(sizes)
        ):
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def test_report_matches_brute_force(spark, tables, corpus):
    assert_same_rows(
        queries.near_duplicate_groups(spark, tables),
        brute_force_duplicate_groups(corpus, 2),
    )


def test_groups_spanning_multiple_blocks_stay_connected(
    spark, as_if_large, configure, monkeypatch
):
    monkeypatch.setattr("riskloom.llm.near_duplicates.BLOCK_DOCUMENTS", 12)
    monkeypatch.setattr("riskloom.llm.near_duplicates.BLOCK_SHINGLES", 2400)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    configure("spark.sql.shuffle.partitions", "3")
    rng = random.Random(1)

    def mutate(text, n_edits):
        words = text.split()
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = f"x{rng.random()}"
        return " ".join(words)

    copies = [
        mutate(make_numbered_words(0, 100), rng.choice([0, 1, 1, 5, 6, 8]))
        for _ in range(90)
    ]
    # In the chain, only adjacent texts are similar. In the star, each text is similar only to the last one (the hub).
    chain = [
        make_numbered_words(1000 + 8 * step, 1100 + 8 * step) for step in range(30)
    ]
    star = [
        *(mutate(make_numbered_words(2000, 2100), 5) for _ in range(40)),
        make_numbered_words(2000, 2100),
    ]
    at_threshold = [
        make_numbered_words(3000, 3011),
        make_numbered_words(3000, 3009),
        make_numbered_words(4000, 4011),
        make_numbered_words(4000, 4008),
    ]
    texts = copies + chain + star + at_threshold + ["One", "oNE\n", "É", "é"]
    rng.shuffle(texts)
    result_df = find_near_duplicates(documents(spark, texts), Similarity(2, 0.8)).drop(
        "text_hash"
    )
    assert_same_rows(result_df, brute_force_duplicate_groups(dict(enumerate(texts)), 2))


@pytest.mark.parametrize(
    "place", ["if(id = 0, 10, 0)", "if(id = 777, 0, 1)"], ids=["outsider", "centre"]
)
def test_large_group_has_linear_edge_count_regardless_of_smallest_member(spark, place):
    def make_similarity_predicate(tile):
        positions = tile["place"].to_numpy()
        return lambda index, candidates: positions[index] + positions[candidates] < 2

    members_df = assign(
        spark.range(0, 2000, 1, 2),
        {"doc_id": "id", "grp": "id div 2000", "weight": "1L", "place": place},
    )
    edges_df = spanning_links(
        members_df.drop("place"),
        members_df.select("doc_id", "place"),
        make_similarity_predicate,
        block_weight=20,
    )
    assert edges_df.count() < 4 * 2000
    assert (
        connected_components(edges_df).count()
        == members_df.filter("place < 2").count() - 1
    )


def test_reports_all_edge_case_rows(odd, nothing):
    result_df = find_near_duplicates(odd).selectExpr(
        "doc_id", "n_shingles > 0", "component_id", "kept"
    )
    singletons = [
        (doc_id, doc_id > 5, doc_id, True) for doc_id in (3, 4, 5, 6, 7, 8, 8)
    ]
    null_id_rows = [(None, True, None, True), (None, False, None, True)]
    assert_same_rows(
        result_df,
        [
            (1, True, 1, True),
            (1, True, 1, True),
            (2, True, 1, False),
            *singletons,
            *null_id_rows,
        ],
    )
    assert find_near_duplicates(nothing).count() == 0


def test_lsh_bands_and_sketches_accept_pairs_at_threshold_with_few_false_positives():
    similarity = Similarity(1, 0.8)
    starts = range(0, 400_000, 1000)
    texts = [
        make_numbered_words(start + shift, start + shift + 90)
        for start in starts
        for shift in (0, 10, 40)
    ]
    signatures = pa.record_batch(dict(similarity.sign(pa.array(texts))))
    is_similar = similarity.by_sketch(signatures)
    bands = signatures["bands"].to_pylist()
    true_positives, false_positives = np.array(
        [is_similar(i, np.array([i + 1, i + 2])) for i in range(0, len(texts), 3)]
    ).T
    assert true_positives.all() and false_positives.mean() < 0.02
    assert all(set(bands[i]) & set(bands[i + 1]) for i in range(0, len(texts), 3))


def test_connected_components_of_chain_and_star_graphs(spark, configure):
    configure("spark.sql.shuffle.partitions", "2")
    chain = random.Random(2).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(999, leaf) for leaf in range(100, 400)]
    result_df = connected_components(
        create_local_dataframe(spark, edges, "doc_id bigint, root bigint")
    )
    assert_same_rows(
        result_df,
        [(node, 0) for node in range(1, 60)]
        + [(node, 100) for node in (*range(101, 400), 999)],
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=80)
