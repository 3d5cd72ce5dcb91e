"""Tests that BPE token IDs and counts match the tiktoken and tokenizers libraries."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.functions.frames import create_local_dataframe
from riskloom.llm import bpe, queries
from riskloom.llm.pieces import SPLIT_PATTERN, pretokenize
from riskloom.llm.tables import default_counter, default_encoding
from riskloom.llm.token_counts import TokenCounter, count_tokens
from riskloom.llm.transducers import transduce
from tests.llm.support import make_edge_case_rows, sha256
from tests.support import assert_same_rows

FRAGMENTS = [
    *"'' \n\t\x1c\xa0　stremvldaA1²!é字😀\x00",
    "'re",
    "'ll",
    " the",
    "ing",
    "--------",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=70).map("".join)
TEXTS_STRATEGY = st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=5)
LONG_PIECES = [
    "x" + "a" * 2001,
    "-" * 1500,
    " " * 700 + "a",
    "ab" * 900,
    "0" * 999,
    "字" * 400,
]
hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def tiktoken_encoding(name="byte_bpe_50k.tiktoken"):
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding():
    return default_encoding()


@pytest.fixture(scope="module")
def true_ids():
    return tiktoken_encoding().encode_ordinary


@pytest.fixture(scope="module")
def counter():
    return default_counter()


@pytest.fixture(scope="module")
def true_count():
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_chunk_state_maps_compose_for_non_synchronizing_transducer():
    class RunningSum:
        def step(self, states, symbols):
            return (states + symbols) % 7, states

    symbols = np.random.default_rng(0).integers(0, 7, 5000)
    assert list(transduce(RunningSum(), symbols)) == list(
        (np.cumsum(symbols) - symbols) % 7
    )


@hypothesis_settings
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_pretokenize_matches_split_regex(texts):
    pieces, offsets = pretokenize(pa.array(texts))
    actual = pa.LargeListArray.from_arrays(
        offsets, pieces.cast(pa.large_string())
    ).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@hypothesis_settings
@given(texts=TEXTS_STRATEGY)
def test_encoding_matches_tiktoken_and_round_trips(encoding, true_ids, texts):
    ids = encoding.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(true_ids, texts))
    assert encoding.decode(ids).to_pylist() == [text.encode() for text in texts]


@hypothesis_settings
@given(texts=TEXTS_STRATEGY)
def test_token_counts_match_tokenizers_library(counter, true_count, texts):
    assert list(counter.count(pa.array(texts))) == list(map(true_count, texts))


def test_long_pieces_merge_leftmost_first(encoding, true_ids, counter, true_count):
    assert encoding.encode(pa.array(LONG_PIECES)).to_pylist() == list(
        map(true_ids, LONG_PIECES)
    )
    assert list(counter.count(pa.array(LONG_PIECES))) == list(
        map(true_count, LONG_PIECES)
    )


def test_100kb_pieces_tokenize_in_subquadratic_time(encoding, counter, true_count):
    texts = ["x" + "a" * 100_001, "abcde" * 20_000, "+" + "-" * 100_000]
    ids = encoding.encode(pa.array(texts))
    assert (
        ids.value_lengths().to_pylist()
        == list(counter.count(pa.array(texts)))
        == list(map(true_count, texts))
    )
    assert encoding.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_batched_merges_match_tiktoken_with_alternate_vocabulary():
    rng = np.random.default_rng(1)
    vocab_file = "byte_bpe_multi_50k.tiktoken"
    text = " ".join(
        "".join(rng.choice([*"aaabeinstéя字"], size))
        for size in rng.integers(1, 40, 3000)
    )
    (ids,) = (
        bpe.BytePairEncoding.load(tokenizer_file(vocab_file))
        .encode(pa.array([text]))
        .to_pylist()
    )
    assert ids == tiktoken_encoding(vocab_file).encode_ordinary(text)


def test_counts_are_correct_after_transition_cache_eviction(true_count, monkeypatch):
    monkeypatch.setattr("riskloom.llm.token_counts._KEPT_TRANSITIONS", 0)
    counter = default_counter()
    for text in ("unbelievably", "believable things"):
        assert list(counter.count(pa.array([text]))) == [true_count(text)]


def test_unsupported_tokenizer_type_raises():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        TokenCounter.load(tokenizer_file("word_bpe_49k.json"))


def test_encode_decode_and_count_handle_edge_case_rows(
    odd, nothing, encoding, true_ids, counter, true_count
):
    rows = [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()]
    encoded_df = bpe.encode(odd, encoding)
    assert encoded_df.toArrow().to_pylist() == [
        {"doc_id": doc_id, "token_ids": true_ids(text)} for doc_id, text in rows
    ]
    assert_same_rows(
        bpe.decode(encoded_df, encoding),
        [(doc_id, text.encode()) for doc_id, text in rows],
    )
    expected_counts = [
        (doc_id, len(text.encode()), count := true_count(text), count > 512)
        for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(odd, counter), expected_counts)
    assert (
        bpe.round_trip(nothing, encoding).count()
        == count_tokens(nothing, counter).count()
        == 0
    )


def test_invalid_token_ids_decode_to_null(spark, encoding):
    rows = enumerate([[64, 65], None, [64, None], [-1], [10**6], []])
    decoded_df = bpe.decode(
        create_local_dataframe(
            spark, rows, "doc_id bigint, token_ids array<int>"
        ).coalesce(1),
        encoding,
    )
    assert_same_rows(decoded_df, list(enumerate([b"ab", None, None, None, None, b""])))


def test_reports_cover_every_document(spark, tables, corpus, true_ids, true_count):
    expected_digests, expected_counts = [], []
    for doc_id, text in corpus.items():
        ids = true_ids(text or "")
        count = true_count(text)
        expected_digests.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text or ""))
        )
        expected_counts.append((doc_id, len((text or "").encode()), count, count > 512))
    assert_same_rows(queries.bpe_round_trip(spark, tables), expected_digests)
    assert_same_rows(queries.token_counts(spark, tables), expected_counts)
