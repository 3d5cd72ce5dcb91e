"""Toxicity scoring with positive-unlabelled (PU) learning.

The unlabelled data contains toxic documents at a known rate, the class prior. The negative
(non-toxic) risk is therefore estimated as the risk on the unlabelled set minus the prior times the
risk on the toxic set. A flexible model can overfit and drive this estimate below zero, in which
case training takes a gradient ascent step instead (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import aggregate, assign
from riskloom.functions.sql import literal
from riskloom.llm.arrays import KeyMap, distinct, mix64, group_indices
from riskloom.llm.corpus import annotate, count_keys, select_texts
from riskloom.llm.saving import load_arrays, save_arrays
from riskloom.llm.words import ALPHANUMERIC, LOW_BYTE_MASKS, Words, windows
from riskloom.operators.sampling import sample_by_hash
from riskloom.schema import SEED
from riskloom.storage import materialize

_STEM_BYTES = range(5, 9)
_FEATURE_BITS = 44
_FEATURE = (1 << _FEATURE_BITS) - 1
# A feature key is the hash of a term (word or stem) with a recurrence flag in the lowest bit. A long text can contain
# almost any term by chance, but one used at least twice and at least once per window on average indicates its topic.
_RECURRING, _TERM = 1, _FEATURE - 1
_RECURRENCE_WINDOW = 300
# G-test critical values for p = 1/3000 and p = 1/200. The lower threshold is a fallback for when no
# feature reaches the higher one, so that very small training sets still yield features.
_SIGNIFICANT, _SUGGESTIVE = 12.9, 7.9

_BIAS = -3.0
_MAX_WEIGHT = 8.0
_STEPS = 400
_LEARNING_RATE, _MAX_STEP = 0.3, 0.5
# A single insult makes a text toxic, so a high dropout rate forces each feature to be predictive on its own.
_DROPOUT = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over binary presence and recurrence features of words and word stems."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        toxic_df: DataFrame,
        unlabelled_df: DataFrame,
        prior: float,
        max_examples: int = 10_000,
        max_features: int = 1024,
    ) -> "ToxicityModel":
        """Fit on toxic and unlabelled documents; ``prior`` is the toxic fraction of the unlabelled set.

        Each set is sampled to at most ``max_examples`` documents by a hash of ``doc_id``, then
        deduplicated by text. Spark selects the ``max_features`` features most overrepresented in the
        toxic set, which bounds the size of the training matrix. If either set is empty or the prior
        is 0, the model has no features.
        """
        samples = [_sample(df, max_examples) for df in (toxic_df, unlabelled_df)]
        sizes = [sample_df.count() for sample_df in samples]
        features = np.array(
            (
                _select_features(samples, sizes, prior, max_features)
                if prior and all(sizes)
                else []
            ),
            int,
        )
        if not features.size:
            return cls(features, np.zeros(0))
        return cls(
            features,
            _minimize_risk(
                *(_Examples.of(sample_df, features) for sample_df in samples), prior
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a folder that :meth:`load` can read."""
        save_arrays(spark, folder, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a saved model, which produces the same scores as the original."""
        return cls(**load_arrays(spark, folder))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for every input row, including duplicates. Scores range from 0 to 1.

        A text with no matching features, such as a null or empty one, scores about 0.05.
        """
        vocabulary = _Vocabulary(self.features)
        weights = self.weights

        def score_batch(texts):
            row_indices, feature_indices = vocabulary.present(texts)
            return {
                "score": _predict_probabilities(
                    row_indices, weights[feature_indices], len(texts)
                )
            }

        return annotate(documents, score_batch, "score double")


def _sample(documents: DataFrame, max_rows: int) -> DataFrame:
    """Return the distinct texts of a bounded sample, deduplicating before the shuffle."""
    sample_df = (
        sample_by_hash(select_texts(documents), "doc_id", max_rows)
        .select("text")
        .distinct()
    )
    return materialize(
        sample_df.repartition(
            sample_df.sparkSession.sparkContext.defaultParallelism, "text"
        )
    )


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and key of each occurrence of a word or stem (a prefix of a longer word)."""
    row_indices = [group_indices(words.counts)]
    keys = [words.hashes()]
    prefixes = windows(words.data)[words.starts]
    for stem_length in _STEM_BYTES:
        longer_words = np.flatnonzero(words.lengths > stem_length)
        row_indices.append(row_indices[0][longer_words])
        keys.append(mix64(prefixes[longer_words] & LOW_BYTE_MASKS[stem_length]))
    return np.concatenate(row_indices), np.concatenate(keys) & _TERM


def _extract_features(
    texts: pa.Array, allowed_terms: KeyMap | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, feature key) pairs: one per term, plus another if the term recurs."""
    words = Words.of(texts, ALPHANUMERIC)
    row_indices, keys = _terms(words)
    if allowed_terms is not None:
        matches = np.flatnonzero(allowed_terms[keys] >= 0)
        row_indices = row_indices[matches]
        keys = keys[matches]
    pairs, term_counts = np.unique(
        row_indices << _FEATURE_BITS | keys, return_counts=True
    )
    is_recurring = (term_counts > 1) & (
        term_counts * _RECURRENCE_WINDOW >= words.counts[pairs >> _FEATURE_BITS]
    )
    pairs = np.insert(
        pairs, np.flatnonzero(is_recurring) + 1, pairs[is_recurring] | _RECURRING
    )
    return pairs >> _FEATURE_BITS, pairs & _FEATURE


class _Vocabulary:
    """A lookup from selected feature keys to their indices, in input order."""

    def __init__(self, features: np.ndarray) -> None:
        terms = distinct(features & _TERM)
        self._terms = KeyMap(terms, np.arange(len(terms)), -1)
        self._numbers = KeyMap(features, np.arange(len(features)), -1)

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, feature index) pairs found in the texts, sorted by row."""
        row_indices, keys = _extract_features(texts, self._terms)
        feature_indices = self._numbers[keys]
        return row_indices[feature_indices >= 0], feature_indices[feature_indices >= 0]


def _predict_probabilities(
    row_indices: np.ndarray, weights: np.ndarray, row_count: int
) -> np.ndarray:
    return 1 / (1 + np.exp(-_BIAS - np.bincount(row_indices, weights, row_count)))


def _select_features(
    samples: list[DataFrame], sizes: list[int], prior: float, max_features: int
) -> list[int]:
    """Select the top features by G-test among those with P(toxic | feature) > 0.5 under Bayes' rule."""
    toxic_df, unlabelled_df = (
        count_keys(df, lambda texts: _extract_features(texts)[1]) for df in samples
    )
    combined_df = toxic_df.selectExpr("key", "n AS a", "0L AS b").union(
        unlabelled_df.selectExpr("key", "0L", "n")
    )
    counts_df = aggregate(combined_df, ["key"], {"a": "sum(a)", "b": "sum(b)"})
    candidates_df = counts_df.filter(
        f"a / {sizes[0]} * {literal(min(2.0 * prior, 1.0))} > b / {sizes[1]}"
    )
    toxic_ratio = literal(sizes[0] / sum(sizes))
    g_statistic = f"2 * (a * ln(a / (a + b) / {toxic_ratio}) + if(b > 0, b * ln(b / (a + b) / (1 - {toxic_ratio})), 0))"
    ranked = (
        assign(candidates_df, {"g": g_statistic})
        .orderBy("g", "key", ascending=False)
        .take(max_features)
    )
    return [row.key for row in ranked if row.g >= _SIGNIFICANT] or [
        row.key for row in ranked if row.g >= _SUGGESTIVE
    ]


@dataclass(frozen=True)
class _Examples:
    """A sparse binary document-feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    count: int
    width: int

    @classmethod
    def of(cls, sample_df: DataFrame, features: np.ndarray) -> "_Examples":
        vocabulary = _Vocabulary(features)

        def encode_batch(texts):
            row_indices, feature_indices = vocabulary.present(texts)
            offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(
                np.int32
            )
            return {"found": pa.ListArray.from_arrays(offsets, feature_indices)}

        table = (
            annotate(sample_df, encode_batch, "found array<int>", keep=["text_hash"])
            .toArrow()
            .sort_by("text_hash")
        )
        row_features = table["found"].combine_chunks()
        return cls(
            group_indices(row_features.value_lengths().to_numpy()),
            row_features.flatten().to_numpy(),
            len(row_features),
            len(features),
        )

    def mean_score(
        self, weights: np.ndarray, rng: np.random.Generator
    ) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss against the non-toxic label and its gradient, with dropout applied."""
        keep_mask = rng.random(len(self.rows)) >= _DROPOUT
        rows = self.rows[keep_mask]
        columns = self.columns[keep_mask]
        scores = _predict_probabilities(rows, weights[columns], self.count)
        return (
            scores.mean(),
            np.bincount(columns, (scores * (1 - scores))[rows], self.width)
            / self.count,
        )


def _minimize_risk(toxic: _Examples, unlabelled: _Examples, prior: float) -> np.ndarray:
    rng = np.random.default_rng(SEED)
    weights = np.zeros(toxic.width)
    # Allow for sampling error: the estimate can be negative if the sample has fewer toxic texts than the prior implies.
    tolerance = 3 * math.sqrt(prior * (1 - prior) / unlabelled.count)
    for _ in range(_STEPS):
        toxic_loss, toxic_grad = toxic.mean_score(weights, rng)
        unlabelled_loss, unlabelled_grad = unlabelled.mean_score(weights, rng)
        non_toxic_risk = unlabelled_loss - prior * toxic_loss
        non_toxic_grad = unlabelled_grad - prior * toxic_grad
        gradient = (
            non_toxic_grad - prior * toxic_grad
            if non_toxic_risk >= -tolerance
            else -non_toxic_grad
        )
        step = np.clip(
            _LEARNING_RATE * gradient * toxic.count / prior, -_MAX_STEP, _MAX_STEP
        )
        weights = np.clip(weights - step, 0, _MAX_WEIGHT)
    return weights
