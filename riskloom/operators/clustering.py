"""Weighted k-means with MLlib, selection of k, and Lloyd's algorithm from given centres, which MLlib lacks."""

import logging
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, expr

from riskloom.concurrency import run_concurrently
from riskloom.functions.frames import aggregate, assign
from riskloom.functions.sql import ident, idents
from riskloom.operators.points import Points, nearest_centre_expr
from riskloom.operators.silhouettes import SILHOUETTE_ERROR, compute_silhouette_totals
from riskloom.schema import SEED

log = logging.getLogger(__name__)

CLUSTER_COUNTS = range(2, 11)
MAX_ITERATIONS = 300

# MLlib tests convergence by centre shift. Clusters tighter than that are refined until little weight is reassigned.
_CONVERGENCE_SHIFT = 0.002
_CONVERGENCE_FRACTION = 0.005
# Initialization finds too few centres among near-duplicate points unless it is retried with more steps.
_INIT_STEPS = (2, 8, 32, 128)


class Clustering(NamedTuple):
    """Cluster centres, with the weighted mean, count and total weight of the points assigned to each."""

    centres: np.ndarray
    means: np.ndarray
    counts: np.ndarray
    weights: np.ndarray


class Candidate(NamedTuple):
    """The clustering and silhouette score for one value of k."""

    k: int
    clustering: Clustering
    silhouette: float


def kmeans(points: Points, k: int, seed: int = SEED) -> Clustering | None:
    """Fit ``k`` clusters, capped at the number of distinct points. Return ``None`` if there are no points."""
    if k < 1:
        raise ValueError("The number of segments must be at least 1")
    points = points.materialized()
    effective_k = points.count_different(up_to=k)
    return _fit(points, effective_k, seed) if effective_k else None


def search_k(
    points: Points,
    k_values: Iterable[int] = CLUSTER_COUNTS,
    seed: int = SEED,
    max_error: float = SILHOUETTE_ERROR,
) -> list[Candidate]:
    """Fit and score a clustering for each k below the number of distinct points, in ascending order."""
    points, k_values = points.materialized(), sorted(k_values)
    distinct_count = points.count_different(up_to=k_values[-1] + 1)
    k_values = [k for k in k_values if k < distinct_count]
    if not k_values:
        return []
    fits = run_concurrently(
        points.frame.sparkSession,
        [partial(_fit, points, k, seed) for k in k_values],
        len(k_values),
    )
    totals = compute_silhouette_totals(
        points, [fit.centres for fit in fits], max_error, per_cluster=False
    )
    return [
        Candidate(k, fit, float(total.sum() / fit.weights.sum()))
        for k, fit, total in zip(k_values, fits, totals, strict=True)
    ]


def select_best_candidate(candidates: Sequence[Candidate]) -> Candidate:
    """Return the candidate with the highest silhouette score. Ties go to the smallest k."""
    return max(candidates, key=lambda candidate: (candidate.silhouette, -candidate.k))


def refine_clusters(
    points: Points, initial_centres: np.ndarray, tolerance: float = 0.0
) -> Clustering:
    """Run Lloyd's algorithm with one aggregation per iteration. Empty clusters keep their centres.

    Stops when updating the centres reassigns at most a ``tolerance`` fraction of the total weight.
    """
    current, _ = _assign_clusters(points, initial_centres)
    for _ in range(MAX_ITERATIONS - 1):
        updated, reassigned_weight = _assign_clusters(
            points, current.means, current.centres
        )
        if reassigned_weight <= tolerance * updated.weights.sum():
            break
        current = updated
    return current


def _fit(points: Points, k: int, seed: int) -> Clustering:
    if k == 1:
        single_cluster, _ = _assign_clusters(points, np.zeros((1, len(points.columns))))
        return single_cluster._replace(centres=single_cluster.means)
    vector = array_to_vector(expr(f"array({idents(points.columns)})"))
    train_df = points.frame.select(
        vector.alias("features"), col(ident(points.weight)).alias("weight")
    )
    for steps in _INIT_STEPS:
        estimator = KMeans(
            k=k,
            weightCol="weight",
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=_CONVERGENCE_SHIFT,
            initSteps=steps,
        )
        clustering = refine_clusters(
            points,
            np.array(estimator.fit(train_df).clusterCenters()),
            _CONVERGENCE_FRACTION,
        )
        if np.count_nonzero(clustering.counts) == k:
            break
    else:
        log.warning(
            "Some of %d clusters stay empty, as the points differ only by rounding", k
        )
    return clustering


def _assign_clusters(
    points: Points, centres: np.ndarray, prev_centres: np.ndarray | None = None
) -> tuple[Clustering, float]:
    """Assign points to the nearest centre. Return the clustering and the weight reassigned since ``prev_centres``."""
    weight = ident(points.weight)
    prev_cluster = (
        "_cluster"
        if prev_centres is None
        else nearest_centre_expr(points.columns, dict(enumerate(prev_centres)))
    )
    sums = [
        "count(*)",
        f"sum({weight})",
        f"sum(if(_cluster != {prev_cluster}, {weight}, 0))",
    ]
    sums += [f"sum({weight} * {ident(name)})" for name in points.columns]
    assigned_df = assign(
        points.complete,
        {"_cluster": nearest_centre_expr(points.columns, dict(enumerate(centres)))},
    )
    totals = np.zeros((len(centres), len(sums)))
    for cluster, cluster_sums in aggregate(
        assigned_df, ["_cluster"], {"sums": f"array({', '.join(sums)})"}
    ).collect():
        totals[cluster] = cluster_sums
    counts, weights, reassigned_weights = totals.T[:3]
    means = np.divide(
        totals[:, 3:],
        weights[:, None],
        out=centres.astype(float),
        where=weights[:, None] > 0,
    )
    return Clustering(centres, means, counts, weights), reassigned_weights.sum()
