"""Exact quantiles for columns of any size, without sorting or shuffling their values.

Spark's ``percentile`` gathers every distinct value in one task. This module instead builds a
log-scale histogram of each column in the first scan. Each subsequent scan filters to the buckets
that contain a target rank and splits them into 4096 sub-buckets. Monetary amounts take two or three
scans, and only histograms are collected to the driver.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate, assign
from riskloom.functions.sql import any_of, ident, literal

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 10_000

_BUCKETS_PER_OCTAVE = 16
_SUB_BUCKETS = 4096
# The smallest positive double is 2^-1074, so the shifted logarithm is positive and preserves the value's sign.
_LOG_BUCKET_EXPR = (
    f"signum(value) * floor({_BUCKETS_PER_OCTAVE} * (log2(abs(value)) + 1100))"
)


class Quantile(NamedTuple):
    """A quantile represented by its two neighbouring values and an interpolation fraction."""

    below: float
    above: float
    fraction: float

    @property
    def value(self) -> float:
        if self.below == self.above:
            return self.below
        return self.below + (self.above - self.below) * self.fraction


class _Bucket(NamedTuple):
    """A histogram bucket covering a column's values ``low`` to ``high`` and ranks ``first`` to ``last``."""

    column: str
    first: int
    last: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def locate_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[str, list[Quantile]]:
    """Find each column's quantiles at position ``q * (n - 1)``, omitting columns with no values.

    Nulls and NaN are ignored. ``weight`` names an optional column of integer frequency weights.
    """
    if not columns:
        return {}
    value_exprs = [f"double({ident(name)})" for name in columns]
    histograms = _compute_histograms(
        frame, [(name, 0) for name in columns], value_exprs, _LOG_BUCKET_EXPR, weight
    )

    positions, rank_buckets = {}, {}
    for name, buckets in zip(columns, histograms, strict=True):
        if buckets:
            positions[name] = [q * buckets[-1].last for q in probabilities]
            for rank in {
                round_fn(pos)
                for pos in positions[name]
                for round_fn in (math.floor, math.ceil)
            }:
                rank_buckets[name, rank] = _find_bucket(buckets, rank)

    while unresolved := {
        key: bucket
        for key, bucket in rank_buckets.items()
        if bucket.value_at(key[1]) is None
    }:
        sub_buckets = _split_buckets(frame, sorted(set(unresolved.values())), weight)
        rank_buckets |= {
            key: _find_bucket(sub_buckets[bucket], key[1])
            for key, bucket in unresolved.items()
        }

    values = {key: bucket.value_at(key[1]) for key, bucket in rank_buckets.items()}
    return {
        name: [
            Quantile(
                values[name, math.floor(pos)], values[name, math.ceil(pos)], pos % 1
            )
            for pos in col_positions
        ]
        for name, col_positions in positions.items()
    }


def exact_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[str, list[float]]:
    """Compute each column's exact quantiles with linear interpolation, omitting columns with no values."""
    quantiles_by_column = locate_quantiles(frame, columns, probabilities, weight)
    return {
        name: [quantile.value for quantile in quantiles]
        for name, quantiles in quantiles_by_column.items()
    }


def approx_quantiles_expr(value_expr: str, probabilities: Sequence[float]) -> str:
    """Build an aggregate expression for quantiles with a rank error of at most n / ``SKETCH_ACCURACY``."""
    return f"approx_percentile(double({value_expr}), {literal(probabilities)}, {SKETCH_ACCURACY})"


def approximate_quantiles(
    frame: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute each column's approximate quantiles in a single scan, omitting columns with no values."""
    quantiles = frame.approxQuantile(
        list(map(ident, columns)), list(probabilities), 1 / SKETCH_ACCURACY
    )
    return {
        name: values for name, values in zip(columns, quantiles, strict=True) if values
    }


def _find_bucket(buckets: list[_Bucket], rank: int) -> _Bucket:
    return buckets[bisect_right(buckets, rank, key=lambda bucket: bucket.first) - 1]


def _split_buckets(
    frame: DataFrame, buckets: list[_Bucket], weight: str | None
) -> dict[_Bucket, list[_Bucket]]:
    conditions = [
        f"{ident(bucket.column)} BETWEEN {literal(bucket.low)} AND {literal(bucket.high)}"
        for bucket in buckets
    ]
    value_exprs = [
        f"if({condition}, double({ident(bucket.column)}), NULL)"
        for bucket, condition in zip(buckets, conditions, strict=True)
    ]
    lower_bounds = literal([bucket.low for bucket in buckets])
    widths = literal([bucket.high - bucket.low for bucket in buckets])
    sub_bucket_expr = (
        f"floor((value - {lower_bounds}[source]) / {widths}[source] * {_SUB_BUCKETS})"
    )
    start_ranks = [(bucket.column, bucket.first) for bucket in buckets]
    sub_buckets = _compute_histograms(
        frame.filter(any_of(conditions)),
        start_ranks,
        value_exprs,
        sub_bucket_expr,
        weight,
    )
    return dict(zip(buckets, sub_buckets, strict=True))


def _compute_histograms(
    frame: DataFrame,
    start_ranks: list[tuple[str, int]],
    value_exprs: list[str],
    bucket_expr: str,
    weight: str | None,
) -> list[list[_Bucket]]:
    """Compute one sorted histogram per value expression; ``start_ranks`` gives its column and first rank."""
    unpivoted = frame.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (source, value)",
        f"{ident(weight) if weight else 1} AS weight",
    ).filter("value IS NOT NULL AND NOT isnan(value) AND weight > 0")
    bucket_stats = aggregate(
        assign(unpivoted, {"cell": bucket_expr}),
        ["source", "cell"],
        {"low": "min(value)", "high": "max(value)", "size": "sum(weight)"},
    )
    histograms = [[] for _ in start_ranks]
    for source_index, low, high, size in sorted(bucket_stats.drop("cell").collect()):
        column, start_rank = start_ranks[source_index]
        buckets = histograms[source_index]
        first_rank = buckets[-1].last + 1 if buckets else start_rank
        buckets.append(_Bucket(column, first_rank, first_rank + size - 1, low, high))
    return histograms
