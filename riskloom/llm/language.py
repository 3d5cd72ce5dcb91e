"""Span-level language identification for mixed-language text.

A word is a run of letters in one script, and only languages written in that script are candidates
for it. Each candidate is scored using character n-grams, and the Viterbi algorithm finds the best
sequence of languages, applying a penalty for every language switch.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import aggregate, assign, collect_bounded
from riskloom.llm.arrays import (
    lengths_to_offsets,
    group_sums,
    mix64,
    group_indices,
    concat_ranges,
    run_starts,
)
from riskloom.llm.corpus import Columns, annotate, map_texts
from riskloom.llm.saving import load_arrays, save_arrays
from riskloom.llm.words import (
    CODE_POINTS,
    all_characters,
    binary_array,
    code_points,
    find_runs,
    text_bytes,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Recognized Unicode scripts. Letters from all other scripts share one fallback script ID.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu Kannada "
    "Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Hiragana Katakana Han"
).split()

_OTHER_SCRIPT = len(SCRIPTS) + 1
_COMBINING_MARK = 255
_BUCKETS = 1 << 16
_NUM_FEATURES = _BUCKETS + _OTHER_SCRIPT + 1
_GRAM_ORDERS = 3
_SMOOTHING = 0.1
# A language is a candidate for a script if more than this fraction of its words use that script.
_SCRIPT_SHARE = 0.01
_EXCLUDED_SCORE = -1e4
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with per-language log probabilities of hashed character n-grams, script scores and priors."""

    languages: list[str]
    gram_scores: np.ndarray
    script_scores: np.ndarray
    priors: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "LanguageIdentifier":
        """Fit the model on all documents with a non-null ``lang``, scanning their texts once.

        Each language has a fixed-size count vector. More than :data:`MAX_LANGUAGES` languages is an error.
        """
        labelled_df = assign(documents, {"lang": "string(lang)"}).filter(
            "lang IS NOT NULL"
        )
        language_rows = collect_bounded(
            labelled_df.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
        languages = sorted(row.lang for row in language_rows)

        def count_partition_features(batches):
            counts = np.zeros((len(languages), _NUM_FEATURES), np.int64)
            for batch in batches:
                for lang in batch["lang"].unique():
                    counts[languages.index(lang.as_py())] += _count_features(
                        batch["text"].filter(pc.equal(batch["lang"], lang))
                    )
            yield {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}

        partial_df = map_texts(
            labelled_df,
            count_partition_features,
            "cell int, n bigint",
            ["lang"],
            _CHUNK_BYTES,
        )
        cells, totals = (
            column.to_numpy()
            for column in aggregate(partial_df, ["cell"], {"n": "sum(n)"}).toArrow()
        )
        counts = (
            np.bincount(cells, totals, len(languages) * _NUM_FEATURES)
            .reshape(len(languages), _NUM_FEATURES)
            .T
        )
        ngram_counts = counts[:_BUCKETS] + _SMOOTHING
        script_counts = counts[_BUCKETS:]
        word_counts = script_counts.sum(axis=0)
        uses_script = script_counts > _SCRIPT_SHARE * word_counts
        uses_script[~uses_script.any(axis=1)] = True
        return cls(
            languages,
            np.ascontiguousarray(
                np.log(ngram_counts / ngram_counts.sum(axis=0)) / _GRAM_ORDERS,
                np.float32,
            ),
            np.where(uses_script, 0, _EXCLUDED_SCORE).astype(np.float32),
            np.log((word_counts + 1) / (word_counts + 1).sum()).astype(np.float32),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that :meth:`load` can read."""
        save_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load a saved model. It produces the same results as the original."""
        arrays = load_arrays(spark, path)
        return cls(**arrays | {"languages": arrays["languages"].tolist()})

    def identify(self, documents: DataFrame, switch_penalty: float = 10.0) -> DataFrame:
        """Return ``(doc_id, lang_pred, score, spans)`` for every input row, including duplicates.

        Spans are ``(start, end, lang)`` with zero-based, end-exclusive code point offsets. ``lang_pred``
        is the language covering the most letters, with ties broken by name. ``score`` is its fraction of
        the letters times its probability given the words assigned to it. Null texts and texts without
        letters get ``und`` with score 0, as do all texts if the model is empty. The penalty is in nats.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        added_schema = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
        chunk_bytes = 4 * _CHUNK_BYTES // max(len(self.languages), 4)
        return annotate(
            documents,
            lambda texts: broadcast_model.value._describe(texts, switch_penalty),
            added_schema,
            chunk_bytes=chunk_bytes,
        )

    def _describe(self, texts: pa.Array, penalty: float) -> Columns:
        num_texts = len(texts)
        num_languages = len(self.languages)
        words = _Words.of(texts)
        if not num_languages or not words.starts.size:
            return {
                "lang_pred": [UNDETERMINED] * num_texts,
                "score": np.zeros(num_texts),
                "spans": [[]] * num_texts,
            }
        scores = self._word_scores(words, penalty)
        scores[words.bounds[:-1][np.diff(words.bounds) > 0]] += self.priors
        path = viterbi(scores, words.bounds, penalty)

        word_rows = group_indices(np.diff(words.bounds))
        first_words = run_starts(word_rows * num_languages + path)
        span_rows = word_rows[first_words]
        span_languages = path[first_words]
        span_offsets = np.append(first_words, len(path))
        letter_counts = np.zeros((num_texts, num_languages))
        np.add.at(
            letter_counts,
            (span_rows, span_languages),
            group_sums(words.lengths, span_offsets),
        )
        predictions = letter_counts.argmax(axis=1)
        total_letters = letter_counts.sum(axis=1)

        row_offsets = np.searchsorted(span_rows, np.arange(num_texts + 1))
        matches_prediction = (span_languages == predictions[span_rows])[:, None]
        logits = group_sums(
            group_sums(scores, span_offsets) * matches_prediction, row_offsets
        )
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        confidence = (
            (letter_counts * odds)[np.arange(num_texts), predictions]
            / odds.sum(axis=1)
            / np.maximum(total_letters, 1)
        )

        labels = pa.array([*self.languages, UNDETERMINED])
        text_starts = words.text_starts[span_rows]
        last_words = span_offsets[1:] - 1
        endpoints = [
            words.starts[first_words] - text_starts,
            words.starts[last_words] + words.lengths[last_words] - text_starts,
        ]
        spans = pa.StructArray.from_arrays(
            [*endpoints, labels.take(span_languages)], ["start", "end", "lang"]
        )
        return {
            "lang_pred": labels.take(
                np.where(total_letters > 0, predictions, num_languages)
            ),
            "score": confidence,
            "spans": pa.ListArray.from_arrays(row_offsets.astype(np.int32), spans),
        }

    def _word_scores(self, words: "_Words", penalty: float) -> np.ndarray:
        """Score each word under each language, relative to its best candidate.

        Candidate scores are clipped at ``-penalty`` so that a single outlier word cannot start a new span.
        """
        letter_scores = sum(
            self.gram_scores.take(buckets, axis=0) for buckets in words.grams()
        )
        script_scores = self.script_scores.take(words.scripts, axis=0)
        scores = group_sums(letter_scores, words.letter_bounds, np.float32)
        best_scores = np.where(script_scores < 0, -np.inf, scores).max(
            axis=1, keepdims=True
        )
        return (np.clip(scores - best_scores, -penalty, 0) + script_scores).take(
            words.types, axis=0
        )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best-path state for each row of ``scores``, decoding all sequences delimited by ``offsets`` at once."""
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = concat_ranges(0, lengths)
    # Pack in time-major order, longest sequence first, so the active sequences are contiguous at each step.
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_idx = step_offsets[steps] + np.repeat(ranks, lengths)
    source_idx = np.empty_like(packed_idx)
    source_idx[packed_idx] = np.arange(len(packed_idx))
    path_scores = np.ascontiguousarray(scores.take(source_idx, axis=0).T)
    for prev_start, start, end in zip(
        step_offsets.tolist(),
        step_offsets[1:].tolist(),
        step_offsets[2:].tolist(),
        strict=False,
    ):
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )

    path_scores = path_scores.take(packed_idx, axis=1)
    is_span_start = np.ones(path_scores.shape, bool)
    is_span_start[:, 1:] = (path_scores - path_scores.max(axis=0) < -penalty)[:, :-1]
    starts = offsets[:-1][lengths > 0]
    ends = offsets[1:][lengths > 0]
    is_span_start[:, starts] = True
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(scores), dtype=np.int32), axis=1
    )

    path = np.empty(len(scores), np.int64)
    while ends.size:
        states = path_scores[:, ends - 1].argmax(axis=0)
        span_starts = backpointers[states, ends - 1]
        path[concat_ranges(span_starts, ends - span_starts)] = np.repeat(
            states, ends - span_starts
        )
        starts, ends = starts[span_starts > starts], span_starts[span_starts > starts]
    return path


@dataclass(frozen=True)
class _Words:
    """Dictionary-encoded words of a batch of texts, in code points. ``types`` indexes the distinct spellings."""

    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    types: np.ndarray
    letters: np.ndarray
    letter_bounds: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        char_codes = code_points(texts)
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        scripts = _detect_scripts(char_codes, text_starts)
        starts, lengths = find_runs(scripts, text_starts)
        encoded = binary_array(
            char_codes[scripts > 0], lengths_to_offsets(lengths)
        ).dictionary_encode()
        vocab_bytes, byte_offsets = text_bytes(encoded.dictionary)
        letters = vocab_bytes.view(np.uint32)
        letter_bounds = byte_offsets // char_codes.itemsize
        return cls(
            text_starts,
            starts,
            lengths,
            np.searchsorted(starts, text_starts),
            encoded.indices.to_numpy(),
            _lowercase_table().take(letters),
            letter_bounds,
            _script_table().take(letters[letter_bounds[:-1]]),
        )

    def grams(self) -> list[np.ndarray]:
        """Return unigram, bigram and trigram hash buckets for each letter of the distinct words.

        The bigram includes the previous letter, and the trigram includes both neighbours.
        """
        padding = ord(" ")
        prev_letters = np.roll(self.letters, 1)
        next_letters = np.roll(self.letters, -1)
        (
            prev_letters[self.letter_bounds[:-1]],
            next_letters[self.letter_bounds[1:] - 1],
        ) = (padding, padding)
        bigrams = prev_letters << 21 | self.letters
        return [
            mix64(ngrams) & (_BUCKETS - 1)
            for ngrams in (self.letters, bigrams, bigrams << 21 | next_letters)
        ]


def _count_features(texts: pa.Array) -> np.ndarray:
    """Return the n-gram count for each hash bucket, followed by the word count for each script."""
    words = _Words.of(texts)
    word_counts = np.bincount(words.types, minlength=len(words.scripts))
    weights = np.repeat(word_counts, np.diff(words.letter_bounds))
    counts = sum(
        np.bincount(buckets, weights, _NUM_FEATURES) for buckets in words.grams()
    )
    return (
        counts
        + np.bincount(
            words.scripts.astype(np.int64) + _BUCKETS, word_counts, _NUM_FEATURES
        )
    ).astype(np.int64)


def _detect_scripts(char_codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return each character's script ID, or 0 outside words. Combining marks inherit the preceding letter's script."""
    scripts = _script_table()[char_codes]
    if (is_mark := scripts == _COMBINING_MARK).any():
        starts, lengths = find_runs(is_mark, text_starts)
        base_scripts = np.where(np.isin(starts, text_starts), 0, scripts[starts - 1])
        scripts[is_mark] = np.repeat(base_scripts, lengths)
    return scripts


@cache
def _script_table() -> np.ndarray:
    characters = all_characters()
    table = np.full(CODE_POINTS, _OTHER_SCRIPT, np.uint8)
    patterns = {
        rf"\p{{{name}}}+": script_id for script_id, name in enumerate(SCRIPTS, 1)
    } | {r"\P{L}+": 0, r"\p{M}+": _COMBINING_MARK}
    for pattern, script_id in patterns.items():
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = script_id
    return table


@cache
def _lowercase_table() -> np.ndarray:
    table = np.arange(CODE_POINTS)
    for char in regex.findall(r"[\p{Lu}\p{Lt}]", all_characters()):
        table[ord(char)] = ord(char.lower()[0])
    return table
