"""Score texts with logistic context mixing, as used by state-of-the-art compressors (Mahoney, 2005).

Each bit is predicted from hashed contexts of 0 to 5 bytes. The predictions are summed as logits,
with weights gated by the position in the word and the frequency of each context, and an adaptive
probability map (APM) refines the sum. The weights and the APM are trained online in mini-batches.

A prediction depends only on a byte and the five before it: a byte n-gram. Training therefore needs
only the corpus count of each distinct n-gram, and scoring evaluates each distinct n-gram once.

N-grams are sharded by the last three bytes of their context, and the shard count scales with the
number of n-grams. Each shard thus has all observations of its high-order contexts, and counts them in
hash tables that compare full keys. No two contexts share a counter, regardless of corpus size.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import aggregate, assign, project
from riskloom.functions.sql import literal
from riskloom.llm.arrays import KeyMap, lengths_to_offsets, factorize, group_sums, mix64
from riskloom.llm.corpus import annotate, count_keys
from riskloom.llm.saving import load_arrays, save_arrays
from riskloom.llm.token_join import most_frequent_filter
from riskloom.llm.words import LOW_BYTE_MASKS, Words, text_bytes, windows
from riskloom.shipping import ship_package
from riskloom.sources.sinks import read_table, write_table
from riskloom.storage import join, stage_parquet

CONTEXT_BYTES = 5
SHARD_GRAMS = 200_000
# Maximum number of n-gram costs to broadcast. The rest are looked up with a join.
COMMON_GRAMS = 2_000_000

_ORDERS = CONTEXT_BYTES + 1
# Every shard needs the contexts of up to two bytes, whose cardinality is bounded by the alphabet size.
_SHORT_ORDERS = 3
_GRAMS_TABLE = "grams.parquet"
# Costs are fixed-point integers, so their sum does not depend on summation order.
_UNITS_PER_BIT = 1 << 22
_MAX_BIT_COUNT = 2**16 - 1
_CONFIDENCE_LEVELS = 18
_PRIOR_COUNT = 0.2
_MAP_CELLS, _MAP_REACH = 25, 12
_BATCH_GRAMS = 512
_LEARNING_RATE = 0.04
_MIX_BATCH_SIZE = 1024
_BITS = np.arange(8)[:, None]


@dataclass(frozen=True)
class ContextMixer:
    """A context mixing model: n-gram counts, bit counters for low-order contexts, and mixer parameters.

    Each text is normalized to its words, with A to Z lowercased, joined by single spaces and
    terminated by a newline.
    """

    grams: DataFrame
    short_counters: Broadcast
    parameters: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "ContextMixer":
        """Fit the model on every byte of the documents. With an empty corpus, each byte costs 8 bits.

        Each n-gram shard trains a mixer online, and the parameters are averaged, weighted by each shard's
        accumulated gradient magnitude. An n-gram's own occurrence is excluded from the counts that
        predict it (leave-one-out), so the weights generalize to unseen text.
        """
        ngrams = _count_ngrams(documents)
        low_order_bc = _broadcast_low_order_counters(ngrams)
        sharded = _assign_shards(ngrams, ngrams.count())
        trained = sharded.groupBy("shard").applyInArrow(
            lambda shard: _train_online(
                shard, _build_counters(shard, low_order_bc.value)
            ),
            "parameter bigint, value double, evidence double",
        )
        averaged = aggregate(
            trained, ["parameter"], {"value": "sum(value * evidence) / sum(evidence)"}
        ).toArrow()
        parameters = _Mixture.initial_parameters()
        parameters[averaged["parameter"].to_numpy()] = averaged["value"].to_numpy()
        return cls(ngrams, low_order_bc, parameters)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the model to a directory that :meth:`load` can read."""
        write_table(self.grams, join(directory, _GRAMS_TABLE))
        save_arrays(spark, directory, parameters=self.parameters)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "ContextMixer":
        """Load a saved model, which gives the same results as the fitted one."""
        ngrams = read_table(spark, join(directory, _GRAMS_TABLE))
        return cls(
            ngrams,
            _broadcast_low_order_counters(ngrams),
            load_arrays(spark, directory)["parameters"],
        )

    def score(
        self, documents: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns, ``score`` (a log10 probability) and ``bits_per_byte`` for every input row.

        Scoring does not update the model, so duplicates and row order do not affect the results. A null
        or empty text is scored as a single newline.
        """
        costs = stage_parquet(self._costs(_count_ngrams(documents)), "gram-costs")
        is_common = most_frequent_filter(costs, COMMON_GRAMS)
        common_costs_bc = documents.sparkSession.sparkContext.broadcast(
            _build_cost_map(costs.filter(is_common))
        )

        def sum_common_costs(texts):
            ngrams, lengths = _extract_ngrams(texts)
            ngram_costs = common_costs_bc.value[ngrams]
            offsets = lengths_to_offsets(lengths)
            missing = np.flatnonzero(ngram_costs < 0)
            ngram_costs[missing] = 0
            rare_ngrams = pa.ListArray.from_arrays(
                np.searchsorted(missing, offsets).astype(np.int32), ngrams[missing]
            )
            return {
                "_bytes": lengths,
                "_cost": group_sums(ngram_costs, offsets, np.int64),
                "_rare": rare_ngrams,
            }

        annotated = annotate(
            documents,
            sum_common_costs,
            "_bytes bigint, _cost bigint, _rare array<bigint>",
            keep,
        )
        # Stage the rows before using their generated ids, so the ids are stable across task retries.
        staged = stage_parquet(
            assign(annotated, {"_row": "monotonically_increasing_id()"}), "common-costs"
        )
        rare = project(staged, ["_row"], {"key": "explode(_rare)"})
        rare_costs = aggregate(
            rare.join(costs.filter(f"NOT ({is_common})"), "key"),
            ["_row"],
            {"_rest": "sum(cost)"},
        )
        bits = f"(_cost + coalesce(_rest, 0)) / {_UNITS_PER_BIT}"
        scores = {
            "score": f"-{bits} * {literal(math.log10(2))}",
            "bits_per_byte": f"{bits} / _bytes",
        }
        return project(
            staged.join(rare_costs, "_row", "left").orderBy("_row"), keep, scores
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each n-gram's last byte, given its context."""
        queries = self.grams.sparkSession.createDataFrame(
            pa.table({"key": ngrams, "n": np.ones_like(ngrams)})
        )
        return _build_cost_map(self._costs(queries))[ngrams] / _UNITS_PER_BIT

    def _costs(self, queries: DataFrame) -> DataFrame:
        """Return ``(key, uses, cost)`` for a table of n-gram counts, scoring each in the shard with its contexts."""
        ship_package(queries.sparkSession)
        low_order_bc = self.short_counters
        parameters = self.parameters

        def compute_shard_costs(query_shard, model_shard):
            query_shard = query_shard.sort_by("key")
            counters = _build_counters(model_shard, low_order_bc.value)
            ngrams = query_shard["key"].to_numpy()
            costs = np.empty(len(query_shard), np.int32)
            for start in range(0, len(ngrams), _MIX_BATCH_SIZE):
                batch = slice(start, start + _MIX_BATCH_SIZE)
                mixture = _Mixture(ngrams[batch], counters, parameters, leave_out=False)
                nats = np.log1p(np.exp(mixture.logits * (1 - 2 * mixture.bits))).sum(
                    axis=0
                )
                costs[batch] = np.rint(nats / math.log(2) * _UNITS_PER_BIT)
            return pa.table({"key": ngrams, "uses": query_shard["n"], "cost": costs})

        num_ngrams = max(queries.count(), self.grams.count())
        left, right = (
            _assign_shards(df, num_ngrams).groupBy("shard")
            for df in (queries, self.grams)
        )
        return left.cogroup(right).applyInArrow(
            compute_shard_costs, "key bigint, uses bigint, cost int"
        )


class _Mixture:
    """Predictions for the eight target bits of each n-gram in a batch. Arrays are indexed by order, bit and n-gram."""

    _WEIGHTS = _ORDERS * _ORDERS * _CONFIDENCE_LEVELS

    @classmethod
    def initial_parameters(cls) -> np.ndarray:
        """Return uniform mixer weights followed by an identity APM."""
        return np.concatenate(
            [np.full(cls._WEIGHTS, 1.2 / _ORDERS), np.zeros(256 * _MAP_CELLS)],
            dtype=np.float32,
        )

    def __init__(
        self,
        ngrams: np.ndarray,
        counters: Sequence[KeyMap],
        parameters: np.ndarray,
        leave_out: bool,
    ):
        nodes, bits = _bit_paths(ngrams)
        self.bits = bits.astype(np.float32)
        orders = np.arange(_ORDERS)[:, None]
        keys = _counter_keys(_contexts(ngrams, orders)[:, None], nodes)
        counts = np.reshape(
            [table[query.ravel()] for table, query in zip(counters, keys, strict=True)],
            keys.shape,
        )
        zeros = (counts & _MAX_BIT_COUNT).astype(np.float32)
        ones = (counts >> 16).astype(np.float32)
        if leave_out:
            zeros = np.maximum(zeros - (1 - self.bits), 0)
            ones = np.maximum(ones - self.bits, 0)

        self._inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        weight_offsets = (
            _position_in_word(ngrams) * _ORDERS + orders
        ) * _CONFIDENCE_LEVELS
        self._weights = weight_offsets[:, None] + np.frexp(zeros + ones)[1]
        mixed = np.clip(
            (parameters.take(self._weights) * self._inputs).sum(axis=0),
            -_MAP_REACH,
            _MAP_REACH - 1e-3,
        )

        # The APM stores logit corrections per bit prefix, linearly interpolated between integer logits.
        self._beyond, cell = np.modf(mixed + _MAP_REACH)
        self._cells = self._WEIGHTS + nodes * _MAP_CELLS + cell.astype(np.int64)
        lower = parameters.take(self._cells)
        upper = parameters.take(self._cells + 1)
        self.logits = mixed + lower + self._beyond * (upper - lower)

    def gradient(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Return the gradient of the coding cost with respect to the parameters, weighted by n-gram counts."""
        errors = (1 / (1 + np.exp(-self.logits)) - self.bits) * counts
        partials = [
            (self._weights, self._inputs),
            (self._cells, 1 - self._beyond),
            (self._cells + 1, self._beyond),
        ]
        return sum(
            np.bincount(indices.ravel(), (partial * errors).ravel(), size)
            for indices, partial in partials
        )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams, packed as integers with the target byte highest, and the n-gram count per text."""
    words = Words.of(texts)
    prefix, space, suffix, empty = (
        pa.scalar(x, pa.large_binary())
        for x in (b"\n" * CONTEXT_BYTES, b" ", b"\n", b"")
    )
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays(words.bounds, words.values()), space
    )
    data, offsets = text_bytes(
        pc.binary_join_element_wise(prefix, joined, suffix, empty)
    )
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - 1 - np.arange(CONTEXT_BYTES)] = False
    return (windows(data) & LOW_BYTE_MASKS[_ORDERS])[within_text], np.diff(
        offsets
    ) - CONTEXT_BYTES


def _contexts(ngrams: np.ndarray, orders: np.ndarray | int) -> np.ndarray:
    return (ngrams & LOW_BYTE_MASKS[CONTEXT_BYTES]) >> 8 * (CONTEXT_BYTES - orders)


def _bit_paths(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix (with a leading sentinel 1) and the value of each bit in the target byte."""
    with_sentinel = ngrams >> 8 * CONTEXT_BYTES | 256
    return with_sentinel >> (8 - _BITS), (with_sentinel >> (7 - _BITS)) & 1


def _counter_keys(contexts: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return contexts << 8 | nodes


def _position_in_word(ngrams: np.ndarray) -> np.ndarray:
    """Return the number of context bytes that belong to the current word."""
    positions = np.full(len(ngrams), CONTEXT_BYTES)
    for distance in range(CONTEXT_BYTES, 0, -1):
        positions[(ngrams >> 8 * (CONTEXT_BYTES - distance) & 255) <= ord(" ")] = (
            distance - 1
        )
    return positions


def _count_ngrams(documents: DataFrame) -> DataFrame:
    return stage_parquet(
        count_keys(documents, lambda texts: _extract_ngrams(texts)[0]), "byte-grams"
    )


def _assign_shards(ngrams: DataFrame, num_ngrams: int) -> DataFrame:
    """Add a ``shard`` column by hashing the context suffix, with enough shards for ``num_ngrams`` n-grams."""
    shard_key = f"shiftright(key & {LOW_BYTE_MASKS[CONTEXT_BYTES]}, {8 * (CONTEXT_BYTES - _SHORT_ORDERS)})"
    return assign(
        ngrams,
        {
            "shard": f"pmod(xxhash64({shard_key}), {math.ceil(num_ngrams / SHARD_GRAMS) or 1})"
        },
    )


def _count_bits(ngrams: pa.Table, orders: Iterable[int]) -> list[KeyMap]:
    """For each order, count the zeros (low 16 bits) and ones (high 16 bits) per context and bit prefix."""
    keys = ngrams["key"].to_numpy()
    weights = np.tile(ngrams["n"].to_numpy().astype(float), 8)
    nodes, bits = _bit_paths(keys)
    counters = []
    for order in orders:
        unique_keys, codes = factorize(
            _counter_keys(_contexts(keys, order), nodes).ravel()
        )
        counts = np.bincount(
            2 * codes + bits.ravel(), weights, 2 * len(unique_keys)
        ).reshape(-1, 2)
        # Scale large zero and one counts by the same factor to preserve their ratio.
        scaled = np.ceil(
            counts
            / np.maximum(np.maximum(*counts.T) / (_MAX_BIT_COUNT - 1), 1)[:, None]
        )
        counters.append(
            KeyMap(unique_keys, scaled.astype("<u2").ravel().view("<u4"), 0)
        )
    return counters


def _broadcast_low_order_counters(ngrams: DataFrame) -> Broadcast:
    truncated = assign(
        ngrams, {"key": f"key & ~{LOW_BYTE_MASKS[_ORDERS - _SHORT_ORDERS]}L"}
    )
    counts = aggregate(truncated, ["key"], {"n": "sum(n)"}).toArrow()
    return ngrams.sparkSession.sparkContext.broadcast(
        _count_bits(counts, range(_SHORT_ORDERS))
    )


def _build_counters(
    shard: pa.Table, low_order_counters: Sequence[KeyMap]
) -> list[KeyMap]:
    return [*low_order_counters, *_count_bits(shard, range(_SHORT_ORDERS, _ORDERS))]


def _build_cost_map(costs: DataFrame) -> KeyMap:
    """Collect a bounded number of n-gram costs into a map that returns -1 for missing keys."""
    collected = costs.select("key", "cost").toArrow()
    return KeyMap(collected["key"].to_numpy(), collected["cost"].to_numpy(), -1)


def _train_online(shard: pa.Table, counters: Sequence[KeyMap]) -> pa.Table:
    """Train a mixer with mini-batch AdaGrad, visiting the n-grams in a deterministic pseudorandom order."""
    permutation = np.argsort(mix64(shard["key"].to_numpy()))
    ngrams = shard["key"].to_numpy()[permutation]
    counts = shard["n"].to_numpy()[permutation]
    parameters = _Mixture.initial_parameters()
    grad_sq_sum = np.zeros(len(parameters))
    for start in range(0, len(ngrams), _BATCH_GRAMS):
        batch = slice(start, start + _BATCH_GRAMS)
        grad = _Mixture(ngrams[batch], counters, parameters, leave_out=True).gradient(
            counts[batch], len(parameters)
        )
        grad_sq_sum += grad**2
        parameters -= _LEARNING_RATE * grad / np.sqrt(grad_sq_sum + 1)
    updated = np.flatnonzero(grad_sq_sum)
    values = parameters[updated].astype(float)
    return pa.table(
        {
            "parameter": updated,
            "value": values,
            "evidence": np.sqrt(grad_sq_sum[updated]),
        }
    )
