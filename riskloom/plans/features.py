"""Build the feature table, auxiliary tables and fitted encoders from payment records."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom import storage
from riskloom.concurrency import run_concurrently
from riskloom.functions.frames import assign, project
from riskloom.functions.sql import ident
from riskloom.modeling.features import FeatureEncoder, FittedFeatures, fit_features
from riskloom.operators.encoding import fit_category_encoders
from riskloom.operators.metrics import default_rate
from riskloom.schema import (
    AGGREGATE_COLUMNS,
    CALENDAR_COLUMNS,
    RFMS_COLUMNS,
    ROLES,
    SEGMENT_COLUMNS,
    Roles,
)
from riskloom.sources.sinks import publish_table, write_table


class FeatureRun(NamedTuple):
    """The classified table, its encoder, and the run's report as written to ``features.json``."""

    table: DataFrame
    encoder: FeatureEncoder
    report: dict


def get_classified_columns(payments_df: DataFrame) -> list[str]:
    """Return the input column names followed by all derived column names."""
    return [
        *payments_df.columns,
        *AGGREGATE_COLUMNS,
        *CALENDAR_COLUMNS,
        *RFMS_COLUMNS,
        *SEGMENT_COLUMNS,
    ]


def build_features(
    payments_df: DataFrame,
    output_dir: str,
    roles: Roles = ROLES,
    segment_count: int | None = None,
    compress: bool = True,
) -> FeatureRun:
    """Fit all encoders on the payments and publish the results, overwriting existing output.

    Customers are joined to payments once to produce ``features.parquet``: the classified table,
    followed by the ``raw_`` categorical and ``scaled_`` numeric columns. The CSV and JSON Lines
    exports and the calendar, one-hot/label, scaled and WoE auxiliary tables are projections of it.
    Encoders and their category levels are saved to ``encoder/``. The text outputs are roughly
    50 times the input size, so their part files are gzipped unless ``compress`` is false.
    """
    spark = payments_df.sparkSession
    output_path = partial(storage.join, output_dir)
    fitted, (label_encoder, one_hot_encoder) = run_concurrently(
        spark,
        [
            partial(fit_features, payments_df, roles, segment_count=segment_count),
            partial(
                fit_category_encoders, payments_df, roles.label_coded, roles.one_hot
            ),
        ],
    )
    features_df = publish_table(
        _build_feature_table(payments_df, fitted), output_path("features.parquet")
    )
    classified_df = project(features_df, get_classified_columns(payments_df))

    def select_features(prefix: str, columns: tuple[str, ...]) -> DataFrame:
        return project(
            features_df, [roles.key], {name: ident(prefix + name) for name in columns}
        )

    categories_df = select_features("raw_", roles.label_coded + roles.one_hot)
    outputs = {
        "classified.csv": classified_df,
        "classified.json": classified_df,
        "customer_aggregates.csv": project(
            fitted.customers, [roles.customer, *AGGREGATE_COLUMNS]
        ),
        "calendar_columns.parquet": select_features("", CALENDAR_COLUMNS),
        "encoded_columns.parquet": label_encoder.transform(
            one_hot_encoder.add_flags(categories_df)
        ).drop(*roles.one_hot),
        "scaled_columns.parquet": select_features("scaled_", roles.numeric_features),
        "woe_columns.csv": select_features("", roles.woe_features),
    }
    write_tasks = [
        partial(write_table, df, output_path(name), compress=compress)
        for name, df in outputs.items()
    ]
    encoders = {
        "encoder": fitted.encoder,
        "encoder/labels": label_encoder,
        "encoder/one_hot": one_hot_encoder,
    }
    write_tasks += [
        partial(encoder.save, output_path(name)) for name, encoder in encoders.items()
    ]
    rate_row, *_ = run_concurrently(
        spark, [default_rate(features_df, roles.target).first, *write_tasks]
    )

    report = {
        "default_rate": rate_row.default_rate,
        "segments": len(fitted.encoder.segments.centres),
        "silhouettes": {
            str(candidate.k): candidate.silhouette for candidate in fitted.candidates
        },
    }
    storage.save_json(spark, output_path("features.json"), report)
    return FeatureRun(classified_df, fitted.encoder, report)


def _build_feature_table(payments_df: DataFrame, fitted: FittedFeatures) -> DataFrame:
    encoder = fitted.encoder
    roles = fitted.encoder.roles
    numeric_exprs, aggregate_exprs = (
        {
            f"scaled_{name}": encoder.scaler[name].expression(ident(name))
            for name in columns
        }
        for columns in (roles.numbers, AGGREGATE_COLUMNS)
    )
    category_exprs = {
        f"raw_{name}": ident(name) for name in roles.label_coded + roles.one_hot
    }
    profiles_df = encoder.encode_measures(assign(fitted.customers, aggregate_exprs))
    encoded_df = encoder.transform(
        assign(payments_df, category_exprs | numeric_exprs),
        profiles_df,
        keep=list(aggregate_exprs),
    )
    return project(
        encoded_df,
        [
            *get_classified_columns(payments_df),
            *category_exprs,
            *numeric_exprs,
            *aggregate_exprs,
        ],
    )
