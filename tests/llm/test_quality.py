"""Test Kneser-Ney perplexity against a recursive reference, and the quality classifier built on it."""

import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from riskloom import storage
from riskloom.functions.frames import create_local_dataframe
from riskloom.llm import queries
from riskloom.llm.arrays import KeyMap, sort_hashes
from riskloom.llm.kneser_ney import (
    BEGIN,
    END,
    SHAPE_BITS,
    SHAPES,
    WORDS,
    Entries,
    KneserNeyModel,
)
from riskloom.llm.quality import classify_quality
from riskloom.llm.tables import load_corpus_table, load_trusted_documents
from riskloom.shipping import ship_package
from tests.llm.support import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows, column

TRUSTED_TEXTS = [generate_text(seed, 5 + 3 * seed) for seed in range(80)]


@pytest.fixture(scope="module")
def model(spark):
    return KneserNeyModel.fit(documents(spark, TRUSTED_TEXTS).coalesce(2), order=3)


def trigrams(model, text, root):
    tokens = model.grams.tokenize(pa.array([text]))[0]
    tokens = (tokens if root == WORDS else tokens % 2**SHAPE_BITS).tolist()
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


def reference_probability(model, root):
    trigram_counts = Counter(
        ngram for text in TRUSTED_TEXTS for ngram in trigrams(model, text, root)
    )
    counts_by_order = {3: trigram_counts, 2: Counter(), 1: Counter()}
    counts_by_context = defaultdict(list)
    discounts = {}
    for order, counts in counts_by_order.items():
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]].append(count)
            if order > 1:
                counts_by_order[order - 1][ngram[1:]] += (
                    count if ngram[1] == BEGIN else 1
                )
        n = Counter(counts.values())
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] if n[k] else 0
            for k in (1, 2, 3)
        ]
        discounts[order] = [
            0,
            *(estimates if min(estimates) > 0 and n[4] else (0.5, 1, 1.5)),
        ]

    def probability(ngram):
        if not ngram:
            return 1 / model.grams.token_types(root)
        context_counts = counts_by_context[ngram[:-1]]
        order_discounts = discounts[len(ngram)]
        count = counts_by_order[len(ngram)][ngram]
        lower_order_prob = probability(ngram[1:])
        backoff_mass = sum(order_discounts[min(c, 3)] for c in context_counts)
        return (
            (count - order_discounts[min(count, 3)] + backoff_mass * lower_order_prob)
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return probability


def test_join_based_perplexity_matches_reference(spark, model, as_if_large):
    texts = [
        *(generate_text(seed, 30) for seed in range(100, 120)),
        TRUSTED_TEXTS[3],
        "",
        "$$$ ka ka ka ka",
        generate_text(1, 20, "yy"),
    ]
    expected = [range(len(texts))]
    for root in (WORDS, SHAPES):
        probability = reference_probability(model, root)
        log_probs = [
            [math.log(probability(ngram)) for ngram in trigrams(model, text, root)]
            for text in texts
        ]
        expected.append(
            [math.exp(-np.mean(doc_log_probs)) for doc_log_probs in log_probs]
        )
    assert_same_rows(
        model.perplexity(documents(spark, texts)).drop("n_words"),
        list(zip(*expected, strict=True)),
        1e-6,
    )


def test_next_token_probabilities_sum_to_one(model):
    entries = Entries(model.table.toArrow())
    vocabulary = {
        ngram[-1]
        for text in [*TRUSTED_TEXTS, "unseen"]
        for ngram in trigrams(model, text, WORDS)
    }
    for root, tokens in (
        (WORDS, vocabulary),
        (SHAPES, range(END, END + model.grams.token_types(SHAPES))),
    ):
        for first, second, _ in trigrams(model, "Ka ki $$$ kika, tu", root):
            ngrams = np.array([(first, second, token) for token in tokens]).T
            assert model.grams.probabilities(
                ngrams, root, entries
            ).sum() == pytest.approx(1, abs=1e-6)


def test_scoring_looks_up_each_word_ngram_once(model, monkeypatch):
    entries = Entries(model.table.toArrow())
    original_getitem = KeyMap.__getitem__
    lookup_sizes = []
    # Synthetic text generated from random numbers.
    text = (
        " ".join(map(str, random.Random(0).choices(range(1000, 5000), k=100_000)))
        + " "
        + TRUSTED_TEXTS[-1]
    )
    tokens, lengths = model.grams.tokenize(pa.array([text]))
    probabilities = model.grams.probabilities(
        np.array(trigrams(model, text, WORDS)).T, WORDS, entries
    )
    monkeypatch.setattr(
        KeyMap,
        "__getitem__",
        lambda key_map, keys: lookup_sizes.append(len(keys))
        or original_getitem(key_map, keys),
    )

    (perplexity,) = model.grams.measure(tokens, lengths, entries)["perplexity"]
    assert perplexity == pytest.approx(
        math.exp(-np.log(probabilities).mean()), rel=1e-12
    )
    assert sum(lookup_sizes) < 3.1 * len(tokens)


@pytest.mark.parametrize(
    ("size", "bits"), [(0, 63), (1, 63), (5000, 63), (5000, 16), (5000, 3)]
)
def test_sort_hashes_is_stable_even_when_only_low_bits_differ(size, bits):
    hashes = np.tile(np.random.default_rng(0).integers(-(2**bits), 2**bits, size), 2)
    sorted_hashes, sort_indices = sort_hashes(hashes)
    assert list(sort_indices) == list(np.argsort(hashes, kind="stable")) and list(
        sorted_hashes
    ) == sorted(hashes)


def test_large_vocabulary_words_have_lower_perplexity_than_oov_word(spark):
    words = [f"a{number}zz" for number in range(40_000)]
    fitted_model = KneserNeyModel.fit(documents(spark, [" ".join(words)]))
    oov_perplexity, *known_perplexities = column(
        fitted_model.perplexity(documents(spark, ["abczz", *words])).orderBy("doc_id"),
        "perplexity",
    )
    assert max(known_perplexities) < oov_perplexity


def test_multi_pass_fit_produces_same_model(spark, model, monkeypatch):
    monkeypatch.setattr("riskloom.llm.kneser_ney._SHARD_TOKENS", 500)
    assert_same_rows(
        KneserNeyModel.fit(documents(spark, TRUSTED_TEXTS)).table,
        model.table,
        tolerance=0,
    )


def test_fit_disk_usage_is_under_eight_bytes_per_ngram(spark, tmp_path, monkeypatch):
    # Synthetic text generated from random numbers.
    text = " ".join(map(str, random.Random(0).choices(range(5000), k=100_000)))
    scratch_dirs = (str(tmp_path / str(i)) for i in range(1000))
    ship_package(spark)
    monkeypatch.setattr(storage, "new_folder", lambda *_: next(scratch_dirs))
    fitted_model = KneserNeyModel.fit(documents(spark, [text]))
    assert (
        0
        < sum(size for *_, size in storage.walk_files(spark, str(tmp_path)))
        < 8 * fitted_model.table.count()
    )


def test_rejects_lowercase_gibberish_and_repeated_phrases(spark, tables):
    # Synthetic low-quality documents.
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(300)
    )
    low_quality_df = documents(
        spark, [gibberish, "buy cheap pills now " * 100, "of the and to " * 100]
    )
    result_df = classify_quality(
        low_quality_df.selectExpr("*", "'en' AS lang"),
        load_trusted_documents(spark, tables),
    )
    assert column(result_df, "kept") == [False] * 3


def test_rejects_shuffled_text_and_retains_held_out_clean_text(spark, tables):
    trusted_df = load_trusted_documents(spark, tables).select("doc_id", "text", "lang")
    clean_rows = [
        (0, row.text, row.lang)
        for row in trusted_df.where("doc_id % 4 = 0 AND trim(text) != ''").collect()
    ]
    # Generate synthetic negatives by shuffling the words of the clean texts.
    rng = random.Random(0)
    long_docs = [
        (text.split(), lang) for _, text, lang in clean_rows if len(text.split()) >= 50
    ]
    shuffled_rows = [
        (1, " ".join(rng.sample(words, len(words))), lang) for words, lang in long_docs
    ]
    eval_df = create_local_dataframe(
        spark, clean_rows + shuffled_rows, trusted_df.schema.toDDL()
    )
    retention_rates = (
        classify_quality(eval_df, trusted_df.where("doc_id % 4 > 0"))
        .toPandas()
        .groupby("doc_id")
        .kept.mean()
    )
    assert retention_rates[0] > 0.97 and retention_rates[1] < 0.05


def test_applies_quantile_thresholds_per_language(spark):
    rows = [(seed, generate_text(seed, 60), "xx") for seed in range(200)]
    rows += [
        (seed, "Plain text as ever. " * (seed - 190), "yy") for seed in range(200, 400)
    ]
    trusted_df = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    ).coalesce(2)
    text = generate_text(999, 60)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        "ka " * 30 + "tuna " * 30,
    ]
    eval_rows = [
        (0, text, "xx"),
        (1, text, "yy"),
        (2, text, None),
        (3, text, "new"),
        *((4, bad_text, "xx") for bad_text in low_quality_texts),
    ]
    result_df = classify_quality(
        create_local_dataframe(spark, eval_rows, trusted_df.schema.toDDL()),
        trusted_df,
        min_examples=20,
    )
    assert column(result_df.orderBy("doc_id"), "kept") == [
        True,
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_classify_quality_handles_edge_case_and_empty_inputs(odd, nothing):
    expected = [
        (doc_id, len(split_words(text)), bool(split_words(text)))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(
        classify_quality(odd, nothing).select("doc_id", "n_words", "kept"), expected
    )
    assert classify_quality(nothing, odd).count() == 0


def test_report_agrees_with_labels(spark, tables, corpus):
    report = queries.quality_verdicts(spark, tables).toPandas()
    assert sorted(report.doc_id) == sorted(corpus)
    labelled = report[report.n_words > 0].merge(
        load_corpus_table(spark, tables, "labels").toPandas()
    )
    retention_rates = labelled.groupby("quality").kept.mean()
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.05
    assert labelled[(labelled.quality == 1) & (labelled.n_words < 10)].kept.all()
