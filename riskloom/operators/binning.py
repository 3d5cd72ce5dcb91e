"""Supervised binning: split numeric features into the intervals that best separate fraud from non-fraud.

Fits a single-feature decision tree, grown best-first by Gini impurity up to a maximum number of
leaves. MLlib's trees limit depth instead of leaves and only evaluate sampled splits. Here, cumulative
class counts are computed once per distinct value, so the gain of any split can be calculated from
one row and each iteration is a single aggregation across all features.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from riskloom.functions.frames import (
    aggregate,
    assign,
    unpivot_columns,
    measure,
    create_local_dataframe,
)
from riskloom.functions.sql import case, ident, literal
from riskloom.operators.ordering import add_running_totals
from riskloom.operators.quantiles import approximate_quantiles
from riskloom.storage import materialize

MAX_BINS = 5
BINS_SCHEMA = "feature string, bin_no int, lower_bound double, upper_bound double, good bigint, bad bigint"

_PREBINS_PER_OCTAVE = 2048


class _Split(NamedTuple):
    """A split between the values ``below`` and ``above``, with the cumulative class counts up to it."""

    below: float
    above: float | None
    good: int
    bad: int


def add_class_indicators(df: DataFrame, target: str) -> DataFrame:
    """Drop unlabelled rows and add ``good`` (target 0) and ``bad`` (target 1) indicator columns."""
    label = ident(target)
    return assign(
        df.filter(f"{label} IS NOT NULL"),
        {"good": f"bigint({label} = 0)", "bad": f"bigint({label} = 1)"},
    )


def count_classes(
    dfs: Sequence[DataFrame], features: Sequence[str], dtype: str
) -> DataFrame:
    """Sum ``good`` and ``bad`` per ``feature`` and non-null ``value`` in one shuffle.

    Every DataFrame must have ``good`` and ``bad`` columns. Each feature is read from the first one that
    contains it, so a customer table with class counts can be used without joining it to the payments.
    """
    values = [
        _values(df, columns, dtype) for df, columns in _assign_features(dfs, features)
    ]
    return aggregate(
        reduce(DataFrame.union, values),
        ["feature", "value"],
        {"good": "sum(good)", "bad": "sum(bad)"},
    )


def fit_supervised_bins(
    dfs: Sequence[DataFrame], features: Sequence[str], max_bins: int = MAX_BINS
) -> DataFrame:
    """Fit ``(lower_bound, upper_bound]`` bins per feature, considering splits between all distinct values."""
    counts = count_classes(dfs, features, "double")
    return _fit_greedy_bins(
        counts.selectExpr("feature", "value AS low", "value AS high", "good", "bad"),
        max_bins,
    )


def fit_approximate_bins(
    dfs: Sequence[DataFrame], features: Sequence[str], max_bins: int = MAX_BINS
) -> DataFrame:
    """Like :func:`fit_supervised_bins`, but only consider splits between narrow pre-bins.

    A pre-bin's width is 0.03% of its distance from the feature's median, so the number of pre-bins is
    bounded regardless of cardinality. The class counts of the resulting bins are still exact.
    """
    prebinned_dfs = []
    for df, columns in _assign_features(dfs, features):
        medians = approximate_quantiles(df, columns, [0.5])
        median = case(
            (
                (f"feature = {literal(name)}", literal(values[0]))
                for name, values in medians.items()
            ),
            "0D",
        )
        offsets = assign(
            _values(df, columns, "double"), {"offset": f"value - {median}"}
        )
        prebin_exprs = {
            "side": "signum(offset)",
            "run": f"floor({_PREBINS_PER_OCTAVE} * log2(abs(offset)))",
        }
        prebinned_dfs.append(assign(offsets, prebin_exprs))
    prebins = aggregate(
        reduce(DataFrame.union, prebinned_dfs),
        ["feature", "side", "run"],
        {
            "low": "min(value)",
            "high": "max(value)",
            "good": "sum(good)",
            "bad": "sum(bad)",
        },
    )
    return _fit_greedy_bins(prebins.drop("side", "run"), max_bins)


def _assign_features(
    dfs: Sequence[DataFrame], features: Sequence[str]
) -> list[tuple[DataFrame, list[str]]]:
    assignments, remaining = [], list(features)
    for df in dfs:
        if columns := [name for name in remaining if name in df.columns]:
            assignments.append((df, columns))
            remaining = [name for name in remaining if name not in columns]
    if remaining:
        raise ValueError(f"The input lacks required columns: {', '.join(remaining)}")
    return assignments


def _values(df: DataFrame, features: Sequence[str], dtype: str) -> DataFrame:
    values = unpivot_columns(
        df.filter("good + bad > 0"),
        features,
        dtype,
        ["good", "bad"],
        ("feature", "value"),
    )
    return values.dropna(subset=["value"])


def _fit_greedy_bins(prebins: DataFrame, max_bins: int) -> DataFrame:
    """Greedily select splits between pre-bins, given as ``feature, low, high, good, bad`` rows."""
    if max_bins < 2:
        raise ValueError("max_bins must be at least 2")
    totals = add_running_totals(
        prebins, ["feature"], ["high"], ["good", "bad"], peek=["low", "good", "bad"]
    )
    # The optimal split never separates two pure pre-bins of the same class (Fayyad and Irani, 1992).
    candidates = materialize(
        totals.filter(
            "next_low IS NULL OR (good + next_good > 0 AND bad + next_bad > 0)"
        )
    )

    splits: dict[str, list[_Split]] = {}
    for _ in range(max_bins - 1):
        feature_stats = _find_best_splits(candidates, splits)
        new_splits = {row.feature: _Split(*row.cut) for row in feature_stats if row.cut}
        if not new_splits:
            break
        splits |= {
            feature: sorted([*splits.get(feature, []), split])
            for feature, split in new_splits.items()
        }

    bin_rows = []
    for feature, _, total_good, total_bad in feature_stats:
        inner_edges = [
            (_compute_split_midpoint(totals, feature, s), s.good, s.bad)
            for s in splits.get(feature, [])
        ]
        edges = pairwise([(None, 0, 0), *inner_edges, (None, total_good, total_bad)])
        for bin_no, ((lower, good_before, bad_before), (upper, good, bad)) in enumerate(
            edges, 1
        ):
            bin_rows.append(
                (feature, bin_no, lower, upper, good - good_before, bad - bad_before)
            )
    return create_local_dataframe(prebins.sparkSession, bin_rows, BINS_SCHEMA)


def _find_best_splits(
    candidates: DataFrame, splits: dict[str, list[_Split]]
) -> list[Row]:
    """Return each feature's class totals and highest-gain next split (``cut``). Ties go to the lowest value."""
    existing = [
        (f"feature = {literal(name)}", s)
        for name, feature_splits in splits.items()
        for s in feature_splits
    ]
    bin_start = case(
        (
            (f"{cond} AND high > {literal(s.below)}", literal([s.good, s.bad]))
            for cond, s in reversed(existing)
        ),
        "array(0L, 0L)",
    )
    bin_end = case(
        (
            (f"{cond} AND high <= {literal(s.below)}", literal([s.good, s.bad]))
            for cond, s in existing
        ),
        "array(total_good, total_bad)",
    )
    split_counts = assign(
        assign(candidates, {"bin_start": bin_start, "bin_end": bin_end}),
        {
            "left_good": "double(running_good - bin_start[0])",
            "left_bad": "double(running_bad - bin_start[1])",
            "right_good": "double(bin_end[0] - running_good)",
            "right_bad": "double(bin_end[1] - running_bad)",
        },
    )
    # Write the decrease in impurity, 2 * good * bad / (good + bad), as one fraction so equal gains tie exactly.
    left = "(left_good + left_bad)"
    right = "(right_good + right_bad)"
    gain = f"2 * pow(left_good * right_bad - left_bad * right_good, 2) / ({left} * {right} * ({left} + {right}))"
    is_valid = (
        f"{right} > 0 AND left_good + right_good > 0 AND left_bad + right_bad > 0"
    )
    candidate = (
        f"struct(-{gain}, struct(high, next_low, running_good, running_bad) AS cut)"
    )
    aggs = {
        "cut": f"min(if({is_valid}, {candidate}, NULL)).cut",
        "good": "max(total_good)",
        "bad": "max(total_bad)",
    }
    return aggregate(split_counts, ["feature"], aggs).collect()


def _compute_split_midpoint(prebins: DataFrame, feature: str, split: _Split) -> float:
    above = split.above
    if above is None:
        # The split is at the end of a running-totals partition, so the next value has to be looked up.
        higher = prebins.filter(
            f"feature = {literal(feature)} AND low > {literal(split.below)}"
        )
        above = measure(higher, {"above": "min(low)"})["above"]
    midpoint = split.below / 2 + above / 2
    return midpoint if split.below <= midpoint < above else split.below
