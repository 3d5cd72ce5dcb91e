"""Tests for clustering, silhouette scores and projections against brute-force reference implementations."""

import numpy as np
import pytest

from riskloom.functions.frames import create_local_dataframe
from riskloom.operators import clustering, segments
from riskloom.operators.customers import compute_customer_rfms, compute_normalized_rfms
from riskloom.operators.segments import Segments, build_customer_points
from riskloom.plans.segmentation import segment_customers
from riskloom.queries import segments as queries
from riskloom.queries.features_sql import CUSTOMER_RFMS, NORMALIZE_RFMS
from riskloom.schema import RFMS_COLUMNS
from tests.support import column, run_duckdb_sql


class ReferencePoints:
    """In-memory weighted points with reference k-means and silhouette implementations."""

    def __init__(self, points, weights, ids=None):
        self.points = np.asarray(points, dtype=float)
        self.weights = np.asarray(weights)
        self.ids = ids

    def distributed(self, spark):
        rows = [
            (*point, weight)
            for point, weight in zip(
                self.points.tolist(), self.weights.tolist(), strict=True
            )
        ]
        schema = ", ".join(
            [*(f"{name} double" for name in RFMS_COLUMNS), "payment_count bigint"]
        )
        return build_customer_points(
            create_local_dataframe(spark, [*rows, (0.0, 0.0, 0.0, None, 99)], schema)
        )

    def nearest(self, centroids):
        return np.linalg.norm(
            self.points[:, None] - np.asarray(centroids), axis=2
        ).argmin(axis=1)

    def mean(self, mask):
        return np.average(self.points[mask], axis=0, weights=self.weights[mask])

    def lloyd(self, centroids):
        labels = None
        while not np.array_equal(labels, labels := self.nearest(centroids)):
            centroids = np.array(
                [
                    self.mean(labels == cluster) if cluster in labels else centroid
                    for cluster, centroid in enumerate(centroids)
                ]
            )
        return centroids, labels

    def cost(self, labels):
        centroids = {cluster: self.mean(labels == cluster) for cluster in set(labels)}
        return self.weights @ (
            (self.points - [centroids[cluster] for cluster in labels]) ** 2
        ).sum(axis=1)

    def silhouettes(self, labels):
        weights_by_cluster = {
            cluster: self.weights * (labels == cluster) for cluster in set(labels)
        }
        scores = []
        for point, label in zip(self.points, labels, strict=True):
            distances = np.linalg.norm(self.points - point, axis=1)
            a = (
                distances
                @ weights_by_cluster[label]
                / max(weights_by_cluster[label].sum() - 1, 1)
            )
            b = min(
                distances @ weights / weights.sum()
                for cluster, weights in weights_by_cluster.items()
                if cluster != label
            )
            scores.append(
                (b - a) / max(a, b) if weights_by_cluster[label].sum() > 1 else 0
            )
        return np.array(scores)


@pytest.fixture(scope="module")
def cloud(tables):
    sql = f"""SELECT n.*, c.frequency AS weight FROM ({NORMALIZE_RFMS}) n JOIN ({CUSTOMER_RFMS}) c USING (customer_id)
        WHERE n.severity IS NOT NULL ORDER BY customer_id"""
    customers = run_duckdb_sql(sql, tables).to_pandas()
    return ReferencePoints(
        customers[list(RFMS_COLUMNS)], customers.weight, list(customers.customer_id)
    )


@pytest.fixture(scope="module")
def deployed(tables):
    return (
        run_duckdb_sql(
            f"SELECT {', '.join(RFMS_COLUMNS)} FROM model_centres ORDER BY cluster_no",
            tables,
        )
        .to_pandas()
        .to_numpy()
    )


@pytest.fixture(scope="module")
def crowd():
    """Generate a heavy-tailed sample with more points than summary cells; one point has a third of the weight."""
    rng = np.random.default_rng(4)
    points = rng.standard_t(2, (5000, 4)).clip(-8, 8) * [1, 0.5, 0.2, 0.2]
    weights = rng.integers(1, 20, len(points))
    weights[0] = weights.sum() // 2
    return ReferencePoints(points, weights)


def assert_silhouettes_match_reference(silhouettes_df, reference, centroids):
    labels = reference.nearest(centroids)
    expected = reference.silhouettes(labels)
    rows = silhouettes_df.collect()
    assert {row.cluster_no for row in rows} == set(labels)
    for row in rows:
        mask = labels == row.cluster_no
        assert (row.customer_count, row.payment_count) == (
            mask.sum(),
            reference.weights[mask].sum(),
        )
        assert row.cluster_silhouette == pytest.approx(
            np.average(expected[mask], weights=reference.weights[mask]), abs=0.005
        )
        assert row.overall_silhouette == pytest.approx(
            np.average(expected, weights=reference.weights), abs=0.005
        )


def test_good_segment_breaks_ties_by_lowest_cluster_number():
    assert Segments({}, {3: 1.0, 2: 1.0, 1: 0.5}).good == 2
