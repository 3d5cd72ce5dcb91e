"""Resource usage tests for training and serving steps whose cost scales with transaction volume."""

import tracemalloc

import numpy as np
import pytest

from riskloom.operators import silhouettes
from riskloom.operators.points import Cells


@pytest.mark.parametrize("width", [1, 1e-9])
def test_silhouettes_with_many_cells_are_exact_and_use_bounded_memory(width):
    rng = np.random.default_rng(0)
    labels = np.arange(6000) % 3
    cell_centroids = 5 + width * (labels[:, None] + rng.normal(size=(6000, 4)))
    weights = rng.integers(1, 9, 6000) * 1.0
    points = cell_centroids[:100]
    point_labels = labels[:100]
    tracemalloc.start()
    try:
        estimates = silhouettes._estimate_silhouettes(
            points,
            point_labels,
            Cells(cell_centroids, weights, np.zeros(6000), labels),
            np.arange(4),
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    weights_by_cluster = (labels[:, None] == np.arange(4)) * weights[:, None]
    distance_sums = (
        np.linalg.norm(points[:, None] - cell_centroids, axis=2) @ weights_by_cluster
    )
    for scores in estimates:
        assert scores == pytest.approx(
            silhouettes._compute_silhouette(
                distance_sums,
                distance_sums,
                weights_by_cluster.sum(axis=0),
                point_labels,
            ),
            abs=1e-9,
        )
    assert peak_bytes < 2 << 20
