"""Approximate Euclidean silhouette scores with bounded error, without computing all pairwise distances.

Each cluster is summarized as a set of cells. A point's mean distance to a cell's points is bounded below
by its distance to the centroid and above by the root mean squared distance, which gives lower and upper
bounds on its silhouette score. The summary resolution is increased until the bounds are tight enough.
"""

import logging
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate, project
from riskloom.operators.points import Cells, Points, nearest_centre_expr
from riskloom.shipping import ship_package
from riskloom.storage import materialize

log = logging.getLogger(__name__)

SILHOUETTE_ERROR = 0.02

# (splits per cluster, bisection depth) pairs, tried from coarsest to finest.
_SUMMARY_RESOLUTIONS = ((64, 8), (256, 16), (1024, 30))
# Position of the estimate between the bounds. Suited to evenly distributed data in three or four dimensions.
_INTERPOLATION_WEIGHT = 0.7
# Sized so that a chunk of distances fits in the CPU cache.
_DISTANCES_PER_CHUNK = 1 << 15


def compute_silhouette_totals(
    points: Points,
    centre_sets: Sequence[np.ndarray],
    max_error: float = SILHOUETTE_ERROR,
    per_cluster: bool = True,
) -> list[np.ndarray]:
    """Return the weighted sum of silhouette scores per cluster for each set of centres.

    The mean of each cluster (or each set, if ``per_cluster`` is false) is within ``max_error`` of the
    exact value. If the finest resolution cannot guarantee that, a warning reports the achieved error bound.
    """
    offsets = np.cumsum([0, *map(len, centre_sets)])
    label_exprs = [
        nearest_centre_expr(points.columns, dict(enumerate(centres, offsets[i])))
        for i, centres in enumerate(centre_sets)
    ]
    columns = [*points.columns, points.weight]
    labelled_df = materialize(
        project(
            points.complete, columns, {"_labels": f"array({', '.join(label_exprs)})"}
        )
    )
    group_starts = np.arange(offsets[-1]) if per_cluster else offsets[:-1]
    for splits, depth in _SUMMARY_RESOLUTIONS:
        cells = Points(labelled_df, points.columns, points.weight).summarize(
            splits, "_labels", depth
        )
        lower, estimate, upper = _compute_sum_bounds(labelled_df, cells, offsets)
        weights = np.add.reduceat(
            np.bincount(cells.labels, cells.weights, offsets[-1]), group_starts
        )
        error = (
            np.add.reduceat(
                np.maximum(estimate - lower, upper - estimate), group_starts
            )
            / np.maximum(weights, 1)
        ).max()
        if error <= max_error:
            break
    else:
        log.warning("Silhouettes may be off by up to %.3f", error)
    return np.split(estimate, offsets[1:-1])


def _compute_sum_bounds(
    labelled_df: DataFrame, cells: Cells, offsets: np.ndarray
) -> np.ndarray:
    """Return the lower bound, estimate and upper bound of each cluster's weighted silhouette sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, offsets[-1]))
        for batch in batches:
            *coordinates, weights = np.array(batch.columns[:-1], dtype=float)
            label_matrix = batch["_labels"].flatten().to_numpy().reshape(len(batch), -1)
            for labels, (start, end) in zip(
                label_matrix.T, pairwise(offsets), strict=True
            ):
                silhouettes = _estimate_silhouettes(
                    np.column_stack(coordinates),
                    labels - start,
                    cells,
                    np.arange(start, end),
                )
                sums += [
                    np.bincount(labels, weights * scores, offsets[-1])
                    for scores in silhouettes
                ]
        yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})

    ship_package(labelled_df.sparkSession)
    partial_sums_df = labelled_df.mapInArrow(
        sum_partition, "place bigint, total double"
    )
    totals = dict(
        aggregate(partial_sums_df, ["place"], {"total": "sum(total)"}).collect()
    )
    return np.reshape([totals[index] for index in sorted(totals)], (3, -1))


def _estimate_silhouettes(
    points: np.ndarray, labels: np.ndarray, cells: Cells, clusters: np.ndarray
) -> list[np.ndarray]:
    cluster_cells = [
        Cells(*(values[cells.labels == cluster] for values in cells))
        for cluster in clusters
    ]
    lower, upper = np.stack(
        [_compute_distance_sum_bounds(points, cluster) for cluster in cluster_cells],
        axis=-1,
    )
    estimate = lower + _INTERPOLATION_WEIGHT * (upper - lower)
    weights = np.array([cluster.weights.sum() for cluster in cluster_cells])
    return [
        _compute_silhouette(*sums, weights, labels)
        for sums in ((upper, lower), (estimate, estimate), (lower, upper))
    ]


def _compute_distance_sum_bounds(points: np.ndarray, cluster: Cells) -> np.ndarray:
    """Return lower and upper bounds on each point's weighted sum of distances to a cluster's points."""
    sums = np.zeros((2, len(points)))
    if not len(cluster.weights):
        return sums
    # Squared distances come from a single matrix product. Shift the origin to the cell nearest the cluster mean
    # to keep rounding errors small relative to the distances, even for very tight clusters.
    offsets = cluster.centroids - np.average(
        cluster.centroids, axis=0, weights=cluster.weights
    )
    origin = cluster.centroids[(offsets**2).sum(axis=1).argmin()]
    points = points - origin
    centroids = cluster.centroids - origin
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
    right = np.vstack(
        [-2 * centroids.T, np.ones(len(centroids)), (centroids**2).sum(axis=1)]
    )
    chunk_size = max(_DISTANCES_PER_CHUNK // len(centroids), 1)
    squared_buffer, sqrt_buffer = np.empty((2, chunk_size, len(centroids)))
    for start in range(0, len(points), chunk_size):
        chunk = left[start : start + chunk_size]
        sq_distances = np.matmul(chunk, right, out=squared_buffer[: len(chunk)])
        scratch = sqrt_buffer[: len(chunk)]
        sums[0, start : start + chunk_size] = (
            np.sqrt(np.abs(sq_distances, out=sq_distances), out=scratch)
            @ cluster.weights
        )
        sq_distances += cluster.variances
        sums[1, start : start + chunk_size] = (
            np.sqrt(sq_distances, out=scratch) @ cluster.weights
        )
    return sums


def _compute_silhouette(
    intra_sums: np.ndarray,
    inter_sums: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Compute silhouette scores from per-cluster distance sums.

    A point scores 0 if its cluster is a singleton or there is no other non-empty cluster.
    """
    assigned_indices = (np.arange(len(labels)), labels)
    with np.errstate(divide="ignore", invalid="ignore"):
        intra_distance = intra_sums[assigned_indices] / (weights[labels] - 1)
        mean_distances = np.where(weights > 0, inter_sums / weights, np.inf)
        mean_distances[assigned_indices] = np.inf
        inter_distance = mean_distances.min(axis=1)
        scores = (inter_distance - intra_distance) / np.maximum(
            intra_distance, inter_distance
        )
    return np.where((weights[labels] > 1) & np.isfinite(scores), scores, 0)
