"""Test language identification and span detection on synthetic languages and the corpus tables."""

from itertools import product

import numpy as np
import pytest

from riskloom.functions.frames import create_local_dataframe
from riskloom.llm import queries
from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.language import LanguageIdentifier, viterbi
from riskloom.llm.tables import load_corpus_table
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, column

TO_CYRILLIC = str.maketrans("KTNMktnmaiu", "КТНМктнмаиу")


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(seed, 80, lang), lang)
        for seed in range(20)
        for lang in ("xx", "yy")
    ]
    rows += [
        (generate_text(seed, 80).translate(TO_CYRILLIC), "zz") for seed in range(3)
    ] + [(generate_text(0, 80), None), (None, "xx")]
    return LanguageIdentifier.fit(
        create_local_dataframe(spark, rows, "text string, lang string").coalesce(2)
    )


def test_viterbi_matches_brute_force():
    offsets = lengths_to_offsets([5, 0, 1, 7, 3, 7, 0])
    scores = np.random.default_rng(1).normal(size=(offsets[-1], 3))

    def find_best_path(doc_scores):
        paths = product(range(3), repeat=len(doc_scores))
        return max(
            paths,
            key=lambda path: doc_scores[range(len(doc_scores)), path].sum()
            - 0.8 * np.count_nonzero(np.diff(path)),
        )

    expected = [
        state
        for doc_scores in np.split(scores, offsets[1:-1])
        if len(doc_scores)
        for state in find_best_path(doc_scores)
    ]
    assert list(viterbi(scores, offsets, 0.8)) == expected


def test_spans_split_on_language_and_script_but_not_isolated_foreign_words(
    spark, identifier
):
    first = "😀 " + generate_text(50, 30)
    second = generate_text(51, 12, "yy")
    third = generate_text(52, 30) + " brostre " + generate_text(53, 9)
    (row,) = identifier.identify(
        documents(spark, [f"{first} {second} кита {third}"])
    ).collect()
    starts = np.cumsum([0, len(first) + 1, len(second) + 1, len("кита ")]).tolist()
    ends = [starts[1] - 2, starts[2] - 2, starts[3] - 1, starts[3] + len(third) - 1]
    assert row.spans == list(
        zip([2, *starts[1:]], ends, ["xx", "yy", "zz", "xx"], strict=True)
    )
    assert row.lang_pred == "xx" and 0.6 < row.score < 0.9


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    result_df = identifier.identify(
        documents(spark, [None, "", "12 + 3 😀", "́", "字", "káki"]).coalesce(1)
    )
    assert [lang == "und" for lang in column(result_df, "lang_pred")] == [True] * 4 + [
        False
    ] * 2
    assert all(0 <= score <= 1 for score in column(result_df, "score"))


def test_fit_and_identify_handle_edge_case_rows(odd, nothing):
    result_df = LanguageIdentifier.fit(odd).identify(odd).select("doc_id", "lang_pred")
    ids_by_lang = {"xx": [1, 1, 2, None, 6], "yy": [7, 8, 8], "und": [3, 4, 5, None]}
    assert_same_rows(
        result_df,
        [(doc_id, lang) for lang, ids in ids_by_lang.items() for doc_id in ids],
    )
    untrained = LanguageIdentifier.fit(nothing)
    assert set(column(untrained.identify(odd), "lang_pred")) == {"und"}
    assert untrained.identify(nothing).count() == 0


def test_report_is_accurate_on_held_out_documents(spark, tables, corpus):
    report = queries.document_languages(spark, tables).toPandas()
    assert sorted(report.doc_id) == sorted(corpus)
    held_out = (
        report[report.held_out]
        .merge(load_corpus_table(spark, tables, "documents").toPandas())
        .dropna()
    )
    assert (
        len(held_out) > len(corpus) / 6
        and (held_out.lang_pred == held_out.lang).mean() > 0.98
    )
