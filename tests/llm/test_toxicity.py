"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults are invented words."""

import zlib

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.tables import load_corpus_table
from riskloom.llm.toxicity import ToxicityModel
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, brute_force_auc, column

SUFFIXES = ["a", "en", "ish", "os", "ung"]


def generate_texts_with_insults(seeds):
    """Generate one text per seed, appending two insults when the seed is a multiple of five."""
    return [
        generate_text(seed, 60)
        + f" Grobnar{SUFFIXES[seed // 5 % 5]}, vrex{seed % 4}!" * (seed % 5 == 0)
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def unlabelled(spark):
    return documents(spark, generate_texts_with_insults(range(1500))).coalesce(2)


@pytest.fixture(scope="module")
def model(unlabelled):
    return ToxicityModel.fit(
        unlabelled.where("doc_id % 5 = 0 AND doc_id < 400"),
        unlabelled,
        0.2,
        max_examples=1000,
    )


def test_generalizes_to_unseen_texts_and_insult_variants(spark, model):
    texts = [
        *generate_texts_with_insults(range(2000, 2100)),
        generate_text(1, 5000) + " GROBNARIZE",
        generate_text(1, 5000),
    ]
    scores = np.array(
        column(model.score(documents(spark, texts)).orderBy("doc_id"), "score")
    )
    assert list(np.flatnonzero(scores >= 0.7)) == [*range(0, 101, 5)]


def test_word_seen_in_non_toxic_texts_is_flagged_only_at_high_frequency(spark):
    term_counts = [3, 1, 1, 1, 1]
    train_df = documents(
        spark,
        [
            generate_text(seed, 60) + " zorb" * term_counts[seed % 5]
            for seed in range(1000)
        ],
    ).coalesce(2)
    fitted_model = ToxicityModel.fit(
        train_df.where("doc_id % 5 = 0 AND doc_id < 400"), train_df, 0.2
    )
    texts = [
        generate_text(2000, 60) + " zorb zorb",
        generate_text(2000, 60) + " zorb",
        generate_text(2000, 5000) + " zorb zorb",
    ]
    scores = column(
        fitted_model.score(documents(spark, texts)).orderBy("doc_id"), "score"
    )
    assert [score >= 0.7 for score in scores] == [True, False, False]


def test_fit_is_independent_of_partitioning(model, unlabelled):
    repartitioned_df = unlabelled.repartition(3)
    refitted_model = ToxicityModel.fit(
        repartitioned_df.where("doc_id % 5 = 0 AND doc_id < 400"),
        repartitioned_df,
        0.2,
        max_examples=1000,
    )
    assert list(refitted_model.features) == list(model.features) and list(
        refitted_model.weights
    ) == list(model.weights)


def test_edge_case_rows_and_empty_training_examples_yield_low_scores(
    model, odd, nothing
):
    for fitted_model in (
        model,
        ToxicityModel.fit(nothing, odd, 0.1),
        ToxicityModel.fit(odd, odd, 0.5),
    ):
        assert_same_rows(
            fitted_model.score(odd).selectExpr("doc_id", "score < 0.1"),
            [(row[0], True) for row in make_edge_case_rows()],
        )
    assert model.score(nothing).count() == 0


def test_toxicity_report_classifies_held_out_documents(spark, tables, corpus):
    report = queries.toxicity_scores(spark, tables).toPandas()
    assert sorted(report.doc_id) == sorted(corpus) and report.score.between(0, 1).all()
    assert list(report.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in report.doc_id
    ]
    assert (report.predicted == (report.score >= 0.7)).all()
    held_out = (
        report[report.held_out]
        .merge(load_corpus_table(spark, tables, "labels").toPandas())
        .dropna()
    )
    assert brute_force_auc(held_out.score, held_out.toxic) > 0.8
    assert (held_out.predicted == held_out.toxic).mean() > 0.92
