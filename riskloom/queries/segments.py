"""Queries that segment customers by fitting new clusters or using the deployed centroids."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import assign
from riskloom.operators import clustering, segments
from riskloom.operators.customers import compute_customer_rfms, compute_normalized_rfms
from riskloom.operators.metrics import label_count_exprs
from riskloom.operators.points import Points
from riskloom.operators.scaling import fit_clipped_scaler
from riskloom.operators.segments import Segments, build_customer_points
from riskloom.plans.segmentation import segment_customers
from riskloom.schema import RFMS_COLUMNS, ROLES
from riskloom.sources.tables import load_table
from riskloom.storage import materialize, new_folder

SEGMENT_COUNT = 4


def _load_customer_points(spark: SparkSession, data_dir: str) -> Points:
    normalized_df, _ = compute_normalized_rfms(load_table(spark, data_dir, "payments"))
    return build_customer_points(normalized_df)


def _load_deployed_segments(spark: SparkSession, data_dir: str) -> Segments:
    return Segments.from_table(load_table(spark, data_dir, "model_centres"))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four k-means clusters."""
    points = _load_customer_points(spark, data_dir)
    clustered_df = Segments.of(clustering.kmeans(points, SEGMENT_COUNT)).transform(
        points.complete
    )
    return clustered_df.select(ROLES.customer, "payment_count", "cluster_no")


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three segments, publish them with their reports, and return the labelled customers."""
    return segment_customers(
        load_table(spark, data_dir, "payments"),
        new_folder(spark, "segments"),
        segment_count=3,
    )


def find_optimal_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centroids and silhouette scores for k from 2 to 10 and flag the best k."""
    return segments.build_silhouette_curve(
        spark, clustering.search_k(_load_customer_points(spark, data_dir))
    )


def refit_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the deployed centroids on the current customers."""
    return segments.refit_centres(
        _load_customer_points(spark, data_dir), _load_deployed_segments(spark, data_dir)
    )


def label_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to the deployed segments, labelling the one with the highest monetary value as Good."""
    labelled_df = segments.label_customers(
        _load_customer_points(spark, data_dir), _load_deployed_segments(spark, data_dir)
    )
    return labelled_df.select(
        ROLES.customer, "payment_count", "cluster_no", "cluster_score", "rfms_label"
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the deployed segments on the current customers."""
    return segments.compute_segment_silhouettes(
        _load_customer_points(spark, data_dir), _load_deployed_segments(spark, data_dir)
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first two RFMS principal components and deployed segment."""
    projected_df = segments.add_principal_components(
        _load_customer_points(spark, data_dir)
    )
    return (
        _load_deployed_segments(spark, data_dir)
        .transform(projected_df)
        .select(ROLES.customer, "pca1", "pca2", "cluster_no")
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, mean unscaled RFMS values and default rate of each deployed segment."""
    count_exprs = label_count_exprs(ROLES.target)
    label_aggs = {name: count_exprs[name] for name in ("labelled_count", "fraud_count")}
    rfms_df = materialize(
        compute_customer_rfms(load_table(spark, data_dir, "payments"), extra=label_aggs)
    )
    unscaled_columns = {f"unscaled_{name}": name for name in RFMS_COLUMNS}
    normalized_df = fit_clipped_scaler(rfms_df, RFMS_COLUMNS).transform(
        assign(rfms_df, unscaled_columns)
    )
    labelled_df = segments.label_customers(
        build_customer_points(normalized_df), _load_deployed_segments(spark, data_dir)
    )
    return segments.profile_segments(
        labelled_df,
        {f"mean_{name}": column for column, name in unscaled_columns.items()},
    )


def segment_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Good and Bad customers in 2D bins of recency and monetary value."""
    return segments.compute_segment_scatter(
        segments.label_customers(
            _load_customer_points(spark, data_dir),
            _load_deployed_segments(spark, data_dir),
        )
    )
