"""An end-to-end scoring model: feature encoder, imputer and classifier, saved and loaded together."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom import storage
from riskloom.concurrency import run_concurrently
from riskloom.functions.frames import aggregate, collect_bounded, create_local_dataframe
from riskloom.functions.sql import ident
from riskloom.modeling.classifiers import (
    CLASSIFIER_FILE,
    Classifier,
    LinearClassifier,
    load_classifier,
    predict,
    save_classifier,
)
from riskloom.modeling.features import (
    FeatureEncoder,
    fit_median_imputer,
    prepare_model_input,
)
from riskloom.operators.cleaning import parse_timestamp_column, standardize_categories
from riskloom.operators.imputation import Imputer
from riskloom.operators.scaling import Scale, Scaler
from riskloom.operators.segments import Segments
from riskloom.operators.woe import WoeEncoder
from riskloom.schema import RFMS_COLUMNS, ROLES, Roles, require_columns
from riskloom.sources.tables import load_table, table_path

MEDIANS_FILE = "medians.json"

_MAX_FEATURES = 1000
_MAX_STORED_BINS = 100_000


@dataclass(frozen=True)
class ScoringModel:
    """The fitted components needed for inference. No method fits anything or reads labels."""

    encoder: FeatureEncoder
    gaps: Imputer
    classifier: Classifier

    @property
    def roles(self) -> Roles:
        return self.encoder.roles

    def payment_features(
        self,
        payments: DataFrame,
        profiles: DataFrame | None = None,
        **join_options: Sequence[str],
    ) -> DataFrame:
        """Encode payments with :meth:`FeatureEncoder.transform`, using full customer histories by default."""
        return self.encoder.transform(
            self._respelled(payments), profiles, **join_options
        )

    def score_payments(
        self,
        payments: DataFrame,
        profiles: DataFrame | None = None,
        **join_options: Sequence[str],
    ) -> DataFrame:
        """Return every payment with its features, fraud ``probability`` and ``prediction``."""
        features_df = self.payment_features(payments, profiles, **join_options)
        return predict(
            self.classifier,
            prepare_model_input(features_df, self.gaps, self.roles, "double"),
        )

    def request_features(self, records: DataFrame) -> DataFrame:
        """Deduplicate valid records within each request, keeping the first occurrence, and encode them.

        Customer aggregates are computed per request, so requests do not affect each other.
        """
        dedup_cols = [name for name in records.columns if name != "record_no"]
        deduped_df = aggregate(
            records.repartition("request_id"),
            dedup_cols,
            {"record_no": "min(record_no)"},
        )
        cleaned_df = self._respelled(
            parse_timestamp_column(deduped_df, self.roles.time)
        )
        return prepare_model_input(
            self.encoder.transform_within(cleaned_df, "request_id"),
            self.gaps,
            self.roles,
        )

    def score_requests(self, records: DataFrame) -> DataFrame:
        """Return a ``probability`` and ``prediction`` for each row of :meth:`request_features`."""
        scored_df = predict(self.classifier, self.request_features(records))
        return scored_df.select(
            "request_id",
            "record_no",
            ident(self.roles.key),
            "probability",
            "prediction",
        )

    def save(self, folder: str) -> None:
        """Save all artifacts needed to score in a new session."""
        spark = self.encoder.woe.bins.sparkSession
        self.encoder.save(folder)
        self.gaps.save(spark, storage.join(folder, MEDIANS_FILE))
        save_classifier(spark, folder, self.classifier)

    def _respelled(self, df: DataFrame) -> DataFrame:
        require_columns(
            df,
            self.roles.customer,
            self.roles.time,
            *self.roles.categories,
            *self.roles.numbers,
        )
        return standardize_categories(df, self.roles.categories)


def load_model(spark: SparkSession, folder: str) -> ScoringModel:
    """Load a model from a folder containing either :meth:`ScoringModel.save` output or the deployed tables."""
    if storage.exists(spark, table_path(folder, "model_features")):
        return load_deployed_model(spark, folder)
    if not storage.exists(spark, storage.join(folder, CLASSIFIER_FILE)):
        raise FileNotFoundError(
            f"{folder} holds neither a saved model nor the deployed model's tables"
        )
    return ScoringModel(
        FeatureEncoder.load(spark, folder),
        Imputer.load(spark, storage.join(folder, MEDIANS_FILE)),
        load_classifier(spark, folder),
    )


def load_deployed_model(spark: SparkSession, folder: str) -> ScoringModel:
    """Load the logistic model from the ``model_features``, ``model_bins`` and ``model_centres`` tables."""
    feature_params, woe, segments = run_concurrently(
        spark,
        [
            partial(_load_deployed_features, spark, folder),
            partial(load_deployed_woe, spark, folder),
            lambda: Segments.from_table(load_table(spark, folder, "model_centres")),
        ],
    )
    encoder = FeatureEncoder(
        ROLES,
        _build_scaler(feature_params, ROLES.numeric_features),
        _build_scaler(feature_params, RFMS_COLUMNS),
        woe,
        segments,
    )
    weights = {name: feature_params[name].weight for name in ROLES.model_features}
    return ScoringModel(
        encoder,
        Imputer({}),
        LinearClassifier(feature_params["intercept"].weight, weights),
    )


def load_bins(spark: SparkSession, folder: str) -> tuple[Roles, Scaler, WoeEncoder]:
    """Load the column roles, scaler and WoE encoder needed for binning from a saved or deployed model."""
    if storage.exists(spark, table_path(folder, "model_features")):
        scaler = _build_scaler(
            _load_deployed_features(spark, folder), ROLES.numeric_features
        )
        return ROLES, scaler, load_deployed_woe(spark, folder)
    encoder = FeatureEncoder.load(spark, folder)
    return encoder.roles, encoder.scaler, encoder.woe


def load_deployed_woe(spark: SparkSession, folder: str) -> WoeEncoder:
    """Load the WoE encoder from ``model_bins``. If bins overlap, the lowest ``bin_id`` takes precedence."""
    unique_bins = {}
    for row in sorted(
        collect_bounded(
            load_table(spark, folder, "model_bins"), _MAX_STORED_BINS, "stored bins"
        )
    ):
        unique_bins.setdefault(
            (
                row.feature,
                row.category if row.feature in ROLES.categories else row.bin_id,
            ),
            row,
        )
    schema = "bin_no bigint, feature string, category string, lower_bound double, upper_bound double, woe double"
    return WoeEncoder(
        ROLES.categories,
        ROLES.numeric_features,
        bins=create_local_dataframe(spark, unique_bins.values(), schema),
    )


def build_training_table(payments: DataFrame, model: ScoringModel) -> DataFrame:
    """Return the key, features and target of the labelled payments, using an existing model's encoder.

    All payments contribute to customer histories. Nulls are imputed with the median over labelled payments.
    """
    roles = model.roles
    target = ident(model.roles.target)
    profiles = model.encoder.profile_customers(
        payments, {"labelled_count": f"count({target})"}
    )
    features_df = model.payment_features(
        payments.filter(f"{target} IS NOT NULL"), profiles
    )
    train_df = prepare_model_input(
        features_df, fit_median_imputer(profiles, "labelled_count"), roles
    )
    return train_df.select(
        *map(ident, [roles.key, *roles.model_features, roles.target])
    )


def _load_deployed_features(spark: SparkSession, folder: str) -> dict[str, Row]:
    rows = collect_bounded(
        load_table(spark, folder, "model_features"), _MAX_FEATURES, "model features"
    )
    feature_params = {row.feature: row for row in rows}
    if missing := [
        name
        for name in ("intercept", *ROLES.model_features)
        if name not in feature_params
    ]:
        raise ValueError(f"The model in {folder} lacks {', '.join(missing)}")
    return feature_params


def _build_scaler(
    feature_params: Mapping[str, Row], feature_cols: Sequence[str]
) -> Scaler:
    rows = (feature_params[name] for name in feature_cols)
    return Scaler(
        {
            row.feature: Scale(row.centre, row.spread, row.clip_low, row.clip_high)
            for row in rows
        }
    )
