"""Tests for secret detection and redaction. All keys and passwords here are fake."""

import random
import re
import string

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.secrets import find_secrets, randomness_tests, redact_secrets
from tests.llm.support import documents, make_edge_case_rows, sha256
from tests.support import assert_same_rows, column, physical_plan, collect_rows

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
NON_SECRET_TEXTS = [
    "internationalization",
    "Donaudampfschifffahrtsgesellschaft",
    "getElementsByTagNameAndNamespace",
    "the_quick_brown_fox_jumps_over",
    "usr/local/share/applications",
    "ThisIsAnIdentifierOfSomeLength2",
    string.ascii_letters,
    "0123456789" * 3,
    "Ab1" * 12,
    "4111111111111111",
]


def pattern_spans(text):
    spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans)


def test_secret_findings_match_reference_regex_spans(spark, tables, corpus):
    report_df = queries.secret_findings(spark, tables)
    expected = []
    spans_by_doc_id = dict(collect_rows(report_df.select("doc_id", "spans")))
    for doc_id, text in corpus.items():
        spans = [f"{kind}:{start}:{end}" for start, _, end, kind in pattern_spans(text)]
        counts = [sum(span.startswith(kind) for span in spans) for kind in PATTERNS]
        expected.append((doc_id, *counts, sha256(",".join(spans))))
        assert [
            span
            for span in spans_by_doc_id[doc_id].split(",")
            if span and not span.startswith("random")
        ] == spans
    assert_same_rows(report_df.drop("spans"), expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(report_df))


def test_offsets_are_in_code_points_regardless_of_match_count(spark):
    texts = [
        "😀é PassWord' : \"abcdefgh token=short secret=token: abcdefghi",
        "api_key="
        + "a" * 32
        + " "
        + "b" * 31
        + " AKIA"
        + "X" * 11
        + " AKIAAKIA"
        + "X" * 8,
        "toKen=abcdefghi apikey\t=abcdefghi",
        "".join(f"😀 passwd={number:08d} token=1 " for number in range(1500)),
    ]
    actual_df = find_secrets(documents(spark, texts)).selectExpr(
        "doc_id", "filter(spans, s -> s.kind != 'random')"
    )
    assert_same_rows(actual_df, list(enumerate(map(pattern_spans, texts))))


def test_randomness_statistics_match_reference_formulas(spark):
    token = "9f86d081884c7d659a2feaa0c55ad015"
    values = np.array([int(digit, 16) for digit in token])
    chi_squared = ((np.bincount(values, minlength=16) - 2) ** 2 / 2).sum()
    num_transitions = np.count_nonzero(np.diff(values >= 8))
    serial = ((values[1:] - 7.5) * (values[:-1] - 7.5)).sum() / np.arange(16).var()
    (stats,) = documents(spark, [token]).selectExpr(randomness_tests("text")).first()
    assert stats.encoding == "hex"
    assert stats.uniformity == pytest.approx(
        ((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135) / (2 / 135) ** 0.5
    )
    assert (stats.runs, stats.serial) == pytest.approx(
        ((31 - 2 * num_transitions) / 31**0.5, serial / 31**0.5)
    )


def test_detects_random_keys_and_ignores_ordinary_tokens(spark):
    rng = random.Random(4)
    base62 = string.ascii_letters + string.digits
    alphabets = [
        base62,
        base62 + "+/",
        base62 + "_-",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (40, 64)
        for _ in range(20)
    ]
    findings_df = find_secrets(
        documents(spark, [f"é {token}." for token in keys + 20 * NON_SECRET_TEXTS])
    ).orderBy("doc_id")
    spans = column(findings_df, "spans")
    assert (
        np.mean(
            [
                doc_spans == ((2, 3, 2 + len(key), "random"),)
                for key, doc_spans in zip(keys, spans, strict=False)
            ]
        )
        > 0.9
    )
    assert not any(spans[len(keys) :])


def test_redaction_replaces_overlapping_spans_once(spark):
    padding = "é" * 5000
    texts = [
        f"token={'0' * 32}xy{padding}{'f' * 32}AKIA{'Z' * 12} end",
        "é" * 4096 + "secret:abcdefgh",
        "clean",
        None,
    ]
    expected = [
        f"[SECRET]{padding}[SECRET] end",
        "é" * 4096 + "[SECRET]",
        "clean",
        None,
    ]
    assert_same_rows(redact_secrets(documents(spark, texts)), list(enumerate(expected)))


def test_edge_case_rows_and_empty_input_produce_no_spans(odd, nothing):
    assert_same_rows(find_secrets(odd), [(row[0], []) for row in make_edge_case_rows()])
    assert find_secrets(nothing).count() == 0
