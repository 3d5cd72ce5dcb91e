"""Test suffix-array contamination search against a brute-force sliding-window reference."""

import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np

from riskloom.functions.frames import create_local_dataframe
from riskloom.llm import queries
from riskloom.llm.decontamination import find_contamination, suffix_array
from riskloom.llm.tables import load_corpus_table
from tests.llm.support import documents, make_edge_case_rows, generate_text, sha256
from tests.support import assert_same_rows, collect_rows

RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids", "contaminated")


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(documents, items, window=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(tokens := words(text)) - window, 0) + bool(tokens)):
            item_ids_by_ngram[tokens[start : start + window]].add(item_id)
    results = []
    for doc_id, text in documents:
        tokens = words(text)
        hits = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in item_ids_by_ngram:
                    hits.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[tokens[start : start + size]] - {
                        None
                    }
        results.append(
            (
                doc_id,
                len(tokens),
                sorted(hits),
                sorted(map(str, matched_ids)),
                0 < len(hits) >= len(tokens) / 20,
            )
        )
    return results


def make_benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def test_suffix_array_sorts_suffixes_up_to_terminator():
    sequence = np.append(
        np.random.default_rng(0).choice(3, 3000, p=[0.02, 0.9, 0.08]), 0
    )
    suffixes = [
        bytes(sequence[start:].tolist()).split(b"\0")[0]
        for start in suffix_array(sequence)
    ]
    assert suffixes == sorted(suffixes) and len(suffixes) == np.count_nonzero(sequence)


def test_report_matches_brute_force(spark, tables, corpus):
    items = collect_rows(load_corpus_table(spark, tables, "benchmark"))
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids)),
            contaminated,
        )
        for doc_id, n_words, hits, item_ids, contaminated in brute_force_contamination(
            corpus.items(), items
        )
    ]
    report = queries.benchmark_contamination(spark, tables)
    assert_same_rows(report.select(report.columns[:6]), expected)
    assert any(row[-1] for row in expected)


def test_finds_all_hits_and_longest_match_across_repetitive_benchmark_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr("riskloom.llm.decontamination.BENCHMARK_BLOCK_BYTES", 150)
    rng = random.Random(3)

    def make_random_text(n_words):
        return " ".join(rng.choices(["a", "A,", "b", "é", "c_d"], k=n_words))

    items = [
        (item_id, make_random_text(rng.randint(3, 14))) for item_id in range(5, 20)
    ]
    texts = [make_random_text(rng.randint(1, 60)) for _ in range(50)]
    result_df = find_contamination(
        documents(spark, texts).coalesce(2), make_benchmark(spark, items), window=6
    )
    longest_matches = [
        min(
            (
                -len(commonprefix([words(text)[doc_start:], words(item)[item_start:]])),
                doc_start,
                str(item_id),
                item_start,
            )
            for doc_start in range(len(words(text)))
            for item_id, item in items
            for item_start in range(len(words(item)))
        )
        for text in texts
    ]
    expected = zip(
        brute_force_contamination(enumerate(texts), items, 6),
        longest_matches,
        strict=True,
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS, "longest_match"),
        [(*row, (-n, *location)) for row, (n, *location) in expected],
    )


def test_multi_block_search_scans_corpus_once_without_collecting_benchmark(
    spark, monkeypatch
):
    monkeypatch.setattr("riskloom.llm.decontamination.BENCHMARK_BLOCK_BYTES", 150)
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(4)]
    docs_df = documents(spark, [text for _, text in items]).coalesce(1)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs_df),
            "toArrow",
            lambda _: pytest.fail("The benchmark was collected"),
        )
        result_df = find_contamination(
            docs_df.mapInArrow(count_rows, docs_df.schema), make_benchmark(spark, items)
        )
    assert_same_rows(
        collect_rows(result_df.select(*RESULT_COLUMNS)),
        brute_force_contamination(items, items),
    )
    assert rows_scanned.value == len(items)


def test_handles_edge_case_documents_and_benchmark_items(spark, odd, nothing):
    items = [
        (1, generate_text(1, 20)),
        (1, generate_text(1, 20)),
        (None, generate_text(2, 5)),
        (2, None),
        (3, "?!"),
        (10, generate_text(3, 13)),
    ]
    distinct_docs = {row[:2] for row in make_edge_case_rows()}
    for benchmark_items in (items, []):
        result_df = find_contamination(odd, make_benchmark(spark, benchmark_items))
        assert_same_rows(
            result_df.select(*RESULT_COLUMNS),
            brute_force_contamination(distinct_docs, benchmark_items),
        )
    assert find_contamination(nothing, make_benchmark(spark, items)).count() == 0
