"""Fit customer segments on payment data and publish them with summary reports."""

from functools import partial

from pyspark.sql import DataFrame

from riskloom import storage
from riskloom.concurrency import run_concurrently
from riskloom.functions.frames import aggregate, project
from riskloom.operators.customers import compute_normalized_rfms
from riskloom.operators.segments import (
    add_principal_components,
    build_customer_points,
    fit_segments,
    build_silhouette_curve,
    compute_segment_scatter,
)
from riskloom.schema import RFMS_COLUMNS, ROLES, SEGMENT_COLUMNS, Roles
from riskloom.sources.sinks import publish_table, write_report, write_table


def segment_customers(
    payments: DataFrame,
    output_dir: str,
    segment_count: int | None = None,
    roles: Roles = ROLES,
) -> DataFrame:
    """Label every customer Good or Bad into ``customers.parquet``, replacing earlier output.

    Without a ``segment_count`` the number with the best silhouette is chosen, and ``silhouettes``
    lists those that were tried. Beside the customers go the segments' ``sizes``, the ``projection``
    on two main axes and the recency-monetary ``grid``. ``scaler.json`` and ``segments.json``, whose
    highest score marks the Good segment, label later data alike.
    """
    spark = payments.sparkSession
    output_path = partial(storage.join, output_dir)
    normalized, scaler = compute_normalized_rfms(payments, roles)
    segment_model, silhouettes = fit_segments(
        build_customer_points(normalized), segment_count
    )
    columns = [roles.customer, "payment_count", *RFMS_COLUMNS, *SEGMENT_COLUMNS]
    customers = publish_table(
        project(segment_model.transform(normalized), columns),
        output_path("customers.parquet"),
    )
    points = build_customer_points(customers)

    def write_projection() -> None:
        projected = project(
            add_principal_components(points),
            [roles.customer, "pca1", "pca2", *SEGMENT_COLUMNS],
        )
        write_table(projected, output_path("projection.parquet"))

    sizes = aggregate(
        points.complete,
        SEGMENT_COLUMNS,
        {"customer_count": "count(*)", "payment_count": "sum(payment_count)"},
    )
    run_concurrently(
        spark,
        [
            write_projection,
            lambda: write_report(
                compute_segment_scatter(points.complete), output_path("grid.parquet")
            ),
            partial(write_report, sizes, output_path("sizes.parquet")),
            partial(
                write_report,
                build_silhouette_curve(spark, silhouettes),
                output_path("silhouettes.parquet"),
            ),
            partial(scaler.save, spark, output_path("scaler.json")),
            partial(segment_model.save, spark, output_path("segments.json")),
        ],
    )
    return customers
