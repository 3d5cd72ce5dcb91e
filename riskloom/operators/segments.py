"""Customer segmentation: cluster the normalized RFMS features and label one cluster as Good.

Each customer is a single point weighted by payment count. This is equivalent to clustering
every payment, but processes far fewer rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from riskloom import storage
from riskloom.functions.frames import (
    aggregate,
    assign,
    collect_bounded,
    measure,
    create_local_dataframe,
)
from riskloom.functions.sql import any_of, case, ident, literal
from riskloom.operators import clustering
from riskloom.operators.clustering import Candidate, Clustering
from riskloom.operators.distributions import add_grid_cells
from riskloom.operators.points import Points, nearest_centre_expr
from riskloom.operators.silhouettes import SILHOUETTE_ERROR, compute_silhouette_totals
from riskloom.schema import RFMS_COLUMNS, to_ddl

GOOD, BAD = "Good", "Bad"
SCORE_MEASURE = "monetary"

_SCORE_AXIS = RFMS_COLUMNS.index(SCORE_MEASURE)
_MAX_CENTRES = 1000
_EDGE_TOLERANCE = 1e-9


def build_customer_points(
    customers_df: DataFrame, weight: str = "payment_count"
) -> Points:
    """Build weighted points from the customers that have all four normalized RFMS features."""
    return Points(customers_df, RFMS_COLUMNS, weight)


@dataclass(frozen=True)
class Segments:
    """RFMS cluster centres and scores, keyed by cluster number. The top-scoring segment is Good."""

    centres: Mapping[int, Sequence[float]]
    scores: Mapping[int, float]

    @classmethod
    def of(cls, model: Clustering | None) -> "Segments":
        """Create segments from fitted clusters, scored by the mean monetary value of their points."""
        if model is None:
            return cls({}, {})
        scores = {
            i: float(model.means[i, _SCORE_AXIS])
            for i, weight in enumerate(model.weights)
            if weight
        }
        return cls(dict(enumerate(model.centres.tolist())), scores)

    @classmethod
    def from_table(cls, centres_df: DataFrame) -> "Segments":
        """Create segments from stored centres (``cluster_no`` and RFMS columns), scored by their monetary value."""
        rows = collect_bounded(centres_df, _MAX_CENTRES, "segment centres")
        return cls(
            {
                centre.cluster_no: [centre[name] for name in RFMS_COLUMNS]
                for centre in rows
            },
            {centre.cluster_no: centre[SCORE_MEASURE] for centre in rows},
        )

    @property
    def numbers(self) -> list[int]:
        return sorted(self.centres)

    @property
    def matrix(self) -> np.ndarray:
        """The centres, one per row, in the order of :attr:`numbers`."""
        return np.array(
            [self.centres[cluster_no] for cluster_no in self.numbers], dtype=float
        )

    @property
    def good(self) -> int | None:
        """The cluster number with the highest score. Ties resolve to the lowest number."""
        return max(sorted(self.scores), key=self.scores.get, default=None)

    def nearest(self) -> str:
        """Return a SQL expression for the nearest cluster number: lowest on ties, null if any feature is null."""
        if not self.centres:
            return "int(NULL)"
        has_nulls = any_of(f"{name} IS NULL" for name in RFMS_COLUMNS)
        return (
            f"if({has_nulls}, NULL, {nearest_centre_expr(RFMS_COLUMNS, self.centres)})"
        )

    def transform(self, frame: DataFrame) -> DataFrame:
        """Add ``cluster_no`` and ``rfms_label``; both are null if any RFMS feature is null."""
        label_expr = (
            f"if(cluster_no <=> {literal(self.good)}, {literal(GOOD)}, {literal(BAD)})"
        )
        clustered_df = assign(frame, {"cluster_no": self.nearest()})
        return assign(
            clustered_df, {"rfms_label": f"if(cluster_no IS NULL, NULL, {label_expr})"}
        )

    def census(self, points: Points) -> list[Row]:
        """Collect the customer count, total weight and weighted mean monetary value of each non-empty segment."""
        weight = ident(points.weight)
        aggregations = {
            "customer_count": "count(*)",
            "payment_count": f"sum({weight})",
            "score": f"sum({SCORE_MEASURE} * {weight}) / sum({weight})",
        }
        clustered_df = assign(points.complete, {"cluster_no": self.nearest()})
        return (
            aggregate(clustered_df, ["cluster_no"], aggregations).collect()
            if self.centres
            else []
        )

    def rescored(self, points: Points) -> "Segments":
        """Return a copy with the same centres, scored by the mean monetary value of ``points``."""
        return replace(
            self, scores={row.cluster_no: row.score for row in self.census(points)}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        entries = [
            {
                "cluster_no": cluster_no,
                "centre": list(self.centres[cluster_no]),
                "score": self.scores.get(cluster_no),
            }
            for cluster_no in self.numbers
        ]
        storage.save_json(spark, path, entries)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segments":
        entries = storage.load_json(spark, path)
        return cls(
            {entry["cluster_no"]: entry["centre"] for entry in entries},
            {
                entry["cluster_no"]: entry["score"]
                for entry in entries
                if entry["score"] is not None
            },
        )


def fit_segments(
    points: Points, segment_count: int | None = None
) -> tuple[Segments, list[Candidate]]:
    """Fit ``segment_count`` segments, or search for the best k if it is omitted.

    Return the segments and any candidates evaluated. Too few points result in fewer segments.
    """
    candidates = clustering.search_k(points) if segment_count is None else []
    if candidates:
        return (
            Segments.of(clustering.select_best_candidate(candidates).clustering),
            candidates,
        )
    return (
        Segments.of(
            clustering.kmeans(points, 1 if segment_count is None else segment_count)
        ),
        [],
    )


def build_silhouette_curve(
    spark: SparkSession, candidates: Sequence[Candidate]
) -> DataFrame:
    """Return the centres and silhouette score for each k, flagging the best candidate."""
    rows = [
        (
            c.k,
            c.clustering.centres.tolist(),
            c.silhouette,
            c is clustering.select_best_candidate(candidates),
        )
        for c in candidates
    ]
    return create_local_dataframe(
        spark,
        rows,
        "k int, centres array<array<double>>, silhouette double, is_best boolean",
    )


def label_customers(points: Points, segments: Segments) -> DataFrame:
    """Add each customer's segment, label and ``cluster_score``, with scores recomputed from ``points``."""
    rescored = segments.rescored(points)
    score_expr = case(
        (
            (f"cluster_no = {cluster_no}", literal(value))
            for cluster_no, value in rescored.scores.items()
        )
    )
    return assign(
        rescored.transform(points.complete), {"cluster_score": f"double({score_expr})"}
    )


def refit_centres(points: Points, segments: Segments) -> DataFrame:
    """Refit the centres until cluster assignments converge, preserving cluster numbers."""
    rows = []
    if segments.centres:
        refined = clustering.refine_clusters(points.materialized(), segments.matrix)
        cluster_stats = zip(
            segments.numbers,
            refined.means.tolist(),
            refined.counts,
            refined.weights,
            strict=True,
        )
        rows = [
            (cluster_no, *centre, int(count), int(weight))
            for cluster_no, centre, count, weight in cluster_stats
        ]
    schema = f"cluster_no int, {to_ddl(dict.fromkeys(RFMS_COLUMNS, 'double'))}, customer_count bigint, payment_count bigint"
    return create_local_dataframe(points.frame.sparkSession, rows, schema)


def compute_segment_silhouettes(
    points: Points, segments: Segments, max_error: float = SILHOUETTE_ERROR
) -> DataFrame:
    """Estimate the mean silhouette score per non-empty segment and overall, within ``max_error``.

    Scores are null if there is only one non-empty segment.
    """
    cluster_stats = segments.census(points)
    means, overall_mean = {}, None
    if len(cluster_stats) > 1:
        (sums,) = compute_silhouette_totals(points, [segments.matrix], max_error)
        totals = dict(zip(segments.numbers, sums.tolist(), strict=True))
        means = {
            row.cluster_no: totals[row.cluster_no] / row.payment_count
            for row in cluster_stats
        }
        overall_mean = sum(totals.values()) / sum(
            row.payment_count for row in cluster_stats
        )
    return create_local_dataframe(
        points.frame.sparkSession,
        [
            (cluster_no, count, weight, means.get(cluster_no), overall_mean)
            for cluster_no, count, weight, _ in cluster_stats
        ],
        "cluster_no int, customer_count bigint, payment_count bigint, "
        "cluster_silhouette double, overall_silhouette double",
    )


def profile_segments(
    labelled_df: DataFrame, mean_columns: Mapping[str, str]
) -> DataFrame:
    """Compute the size, customer-level means and default rate of each labelled segment.

    ``mean_columns`` maps output names to the columns to average. The input must include
    ``payment_count``, ``labelled_count`` and ``fraud_count``.
    """
    return aggregate(
        labelled_df,
        ["cluster_no", "rfms_label"],
        {
            "customer_count": "count(*)",
            "payment_count": "sum(payment_count)",
            **{name: f"avg({ident(column)})" for name, column in mean_columns.items()},
            "fraud_count": "sum(fraud_count)",
            "default_rate": "try_divide(sum(fraud_count), sum(labelled_count))",
        },
    )


def compute_segment_scatter(
    labelled_df: DataFrame, x: str = "recency", y: str = SCORE_MEASURE
) -> DataFrame:
    """Count Good and Bad customers and their payments in each cell of a grid over two features."""
    return aggregate(
        add_grid_cells(labelled_df, [x, y], slack=_EDGE_TOLERANCE),
        ["rfms_label", f"{x}_cell", f"{y}_cell"],
        {"customer_count": "count(*)", "payment_count": "sum(payment_count)"},
    )


def add_principal_components(points: Points, component_count: int = 2) -> DataFrame:
    """Add ``pca1``, ``pca2``, ... by projecting the centred points onto their weighted principal components.

    Moments are computed in a single pass, which is precise enough for standardized features.
    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    terms = ["1D", *map(ident, points.columns)]
    products = ", ".join(
        f"sum({ident(points.weight)} * {a} * {b})" for a in terms for b in terms
    )
    sums = measure(points.complete, {"sums": f"array({products})"})["sums"]
    moments = (
        np.reshape(sums, (len(terms), -1)) / sums[0] if sums[0] else np.eye(len(terms))
    )
    mean = moments[0, 1:]
    _, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))

    component_exprs = {}
    for component_no, axis in enumerate(eigenvectors.T[::-1][:component_count], 1):
        loadings = axis * np.sign(axis[np.abs(axis).argmax()])
        parts = zip(terms[1:], mean, loadings, strict=True)
        component_exprs[f"pca{component_no}"] = " + ".join(
            f"({x} - {literal(m)}) * {literal(w)}" for x, m, w in parts
        )
    return assign(points.complete, component_exprs)
