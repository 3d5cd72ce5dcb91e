"""Test the context-mixing model and its unigram baseline."""

import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.context_mixing import CONTEXT_BYTES, ContextMixer
from riskloom.llm.unigrams import UnigramModel
from tests.llm.support import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows, column, collect_rows

SAMPLE_PHRASE = "one good turn deserves another and so on "


def laplace_smoothed_scores(train_texts, documents):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in documents:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), sum(math.log10((n + 1) / denominator) for n in token_counts)


@pytest.fixture(scope="module")
def mixer(spark):
    return ContextMixer.fit(
        documents(
            spark,
            [generate_text(seed, 300) + " " + SAMPLE_PHRASE * 3 for seed in range(100)],
        ).coalesce(2)
    )


@pytest.mark.parametrize("context", [b"ka ki", b"good ", b"\n" * 5, b"\xff$%&?"])
def test_next_byte_probabilities_sum_to_one(mixer, context):
    ngrams = np.arange(256) << 8 * CONTEXT_BYTES | int.from_bytes(context, "little")
    assert np.exp2(-mixer.bits(ngrams).astype(float)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_predictable_text_has_lowest_bits_per_byte(spark, mixer):
    shuffled = " ".join(random.Random(0).sample((SAMPLE_PHRASE * 10).split(), 80))
    texts = [
        SAMPLE_PHRASE * 10,
        (SAMPLE_PHRASE * 10).upper().replace(" ", "\n "),
        shuffled,
        generate_text(500, 200),
        generate_text(500, 200, "yy"),
    ]
    phrase_bpb, reformatted_bpb, shuffled_bpb, unseen_bpb, foreign_bpb = column(
        mixer.score(documents(spark, texts)), "bits_per_byte"
    )
    assert phrase_bpb == reformatted_bpb < shuffled_bpb / 2
    # Source entropy is log2(10) bits per two-letter syllable plus 2 bits per word (2.5 syllables on average): 1.7 bits per byte.
    assert 1.5 < unseen_bpb < 2 and foreign_bpb > 5


def test_unseen_contexts_do_not_collide_with_seen_contexts(spark):
    # Synthetic random letters produce about two million highest-order counters.
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=250_000))
    model = ContextMixer.fit(documents(spark, [letters]))
    ngrams = np.array([int.from_bytes(b"%03dabc" % i, "little") for i in range(1000)])
    assert np.ptp(model.bits(ngrams)) < 1e-5


def test_sharding_and_join_based_lookup_preserve_scores(
    spark, mixer, monkeypatch, as_if_large
):
    docs_df = documents(
        spark,
        [
            SAMPLE_PHRASE,
            "",
            generate_text(500, 200),
            generate_text(500, 200),
            generate_text(500, 200, "yy"),
        ],
    )
    expected = collect_rows(mixer.score(docs_df))
    monkeypatch.setattr("riskloom.llm.context_mixing.SHARD_GRAMS", 1000)
    monkeypatch.setattr("riskloom.llm.context_mixing.COMMON_GRAMS", 50)
    assert_same_rows(mixer.score(docs_df), expected, 1e-6)


def test_fit_and_score_handle_edge_case_rows(odd, nothing, as_if_large):
    rows = [row[:2] for row in make_edge_case_rows()]
    for train_df, train_texts in ((odd, [text for _, text in rows]), (nothing, [])):
        expected = [
            (*counts, score)
            for *counts, _, score in laplace_smoothed_scores(train_texts, rows)
        ]
        assert_same_rows(UnigramModel.fit(train_df).score(odd), expected)
    assert all(
        -math.inf < score < 0
        for score in column(ContextMixer.fit(odd).score(odd), "score")
    )
    untrained = ContextMixer.fit(nothing)
    assert column(untrained.score(odd), "bits_per_byte") == pytest.approx(
        [8] * len(rows)
    )
    assert (
        untrained.score(nothing).count()
        == UnigramModel.fit(nothing).score(nothing).count()
        == 0
    )


def test_report_has_exact_baseline_scores_and_generalizes_to_held_out_text(
    spark, tables, corpus
):
    held_out_ids = {
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [
        text for doc_id, text in corpus.items() if doc_id not in held_out_ids
    ]
    report = queries.language_model_scores(spark, tables).toPandas()
    baseline_rows = report[
        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    ].itertuples(index=False, name=None)
    assert_same_rows(
        list(baseline_rows), list(laplace_smoothed_scores(train_texts, corpus.items()))
    )
    assert set(report.doc_id[report.held_out]) == held_out_ids
    median_bpb = report.groupby("held_out").bits_per_byte.median()
    assert median_bpb[True] < min(2.5, 1.1 * median_bpb[False])
