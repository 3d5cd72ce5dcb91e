"""Tests for supervised binning (checked against an exhaustive search) and the weight-of-evidence encoder."""

import random
from dataclasses import replace
from fractions import Fraction
from itertools import pairwise

import pytest

from riskloom.functions.frames import create_local_dataframe
from riskloom.operators.binning import fit_supervised_bins
from riskloom.operators.woe import WoeEncoder, compute_woe_iv
from riskloom.queries.woe import approx_supervised_bins
from riskloom.queries.woe_sql import SUPERVISED_BINS

SCHEMA = "kind string, size double, y int"
HISTORY = [
    ("AIR", 1.0, 0),
    ("AIR", 2.0, 0),
    ("TV", 3.0, 0),
    ("TV", 9.0, 1),
    ("AIR", 4.0, 0),
    ("DATA", 8.0, 1),
]


def exhaustive_cuts(samples, max_bins):
    """Build reference bins greedily, computing the exact Gini impurity of every candidate cut at each step."""

    def group_labels_by_bin(cuts):
        edges = [-float("inf"), *sorted(cuts), float("inf")]
        return {
            (low, high): [y for x, y in samples if low < x <= high]
            for low, high in pairwise(edges)
        }

    def compute_gini_impurity(cuts):
        return sum(
            Fraction(2 * labels.count(0) * labels.count(1), len(labels))
            for labels in group_labels_by_bin(cuts).values()
        )

    midpoints = [(a + b) / 2 for a, b in pairwise(sorted({x for x, _ in samples}))]
    cuts = []
    while len(cuts) < max_bins - 1:
        impure_bins = [
            edges
            for edges, labels in group_labels_by_bin(cuts).items()
            if len(set(labels)) == 2
        ]
        candidates = [
            cut
            for cut in midpoints
            if any(low < cut < high for low, high in impure_bins)
        ]
        if not candidates:
            break
        cuts.append(
            min(candidates, key=lambda cut: (compute_gini_impurity([*cuts, cut]), cut))
        )
    return [
        (low, high, labels.count(0), labels.count(1))
        for (low, high), labels in group_labels_by_bin(cuts).items()
    ]


@pytest.fixture(scope="module")
def encoder(spark):
    train_df = create_local_dataframe(
        spark, [*HISTORY, ("ONLY_UNLABELLED", 5.0, None)], SCHEMA
    )
    return WoeEncoder.for_columns(train_df, ["kind", "size"]).fit(train_df, "y")


def test_unknown_on_unseen_mode_raises():
    with pytest.raises(ValueError, match="Unknown mode"):
        WoeEncoder(["kind"], on_unseen="ignore")
