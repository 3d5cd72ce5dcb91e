"""Queries that score payments and scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.modeling.features import assemble_feature_vector, encode_rfms_label
from riskloom.modeling.scoring import load_deployed_model
from riskloom.operators.metrics import evaluate
from riskloom.plans import monitoring, serving
from riskloom.plans.ingest import quarantine
from riskloom.schema import ROLES
from riskloom.sources import requests
from riskloom.sources.requests import RECORD_KEY
from riskloom.sources.sinks import publish_table, write_table
from riskloom.sources.tables import load_table
from riskloom.storage import join, new_folder


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.deduplicate_requests(
        load_table(spark, data_dir, "scoring_requests")
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scoring requests in any supported JSON layout into typed transactions."""
    return (
        requests.parse_requests(_load_requests(spark, data_dir))
        .filter("record_no > 0")
        .drop("unread_payload")
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid request records, quarantine the rest and return each record's validation result."""
    output_dir = new_folder(spark, "requests")
    validated = quarantine(
        requests.validate_requests(_load_requests(spark, data_dir)), output_dir
    )
    write_table(validated.rows, join(output_dir, "valid.parquet"))
    return validated.frame.selectExpr(
        *RECORD_KEY, ROLES.key, "reason IS NULL AS is_valid", "bad_fields"
    )


def stored_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's 23 features for every payment."""
    features_df = load_deployed_model(spark, data_dir).payment_features(
        load_table(spark, data_dir, "payments")
    )
    return encode_rfms_label(features_df).select(ROLES.key, *ROLES.model_features)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's 23 features for valid request records and write them with feature vectors."""
    valid_df = requests.validate_requests(_load_requests(spark, data_dir)).rows
    features_df = load_deployed_model(spark, data_dir).request_features(valid_df)
    vectors_df = assemble_feature_vector(
        features_df.select(*RECORD_KEY, ROLES.key, *ROLES.model_features),
        ROLES.model_features,
    )
    return publish_table(
        vectors_df, join(new_folder(spark, "requests"), "features.parquet")
    ).drop("features")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's probability and prediction for each valid request record."""
    valid_df = requests.validate_requests(_load_requests(spark, data_dir)).rows
    return load_deployed_model(spark, data_dir).score_requests(valid_df)


def score_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deployed model's probability and prediction for each payment."""
    return serving.score_ledger(
        load_table(spark, data_dir, "payments"), data_dir, new_folder(spark, "scores")
    )


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model against the payment labels."""
    scored_df = load_deployed_model(spark, data_dir).score_payments(
        load_table(spark, data_dir, "payments")
    )
    return evaluate(scored_df, "probability", ROLES.target)


def score_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw transactions using imputation values fitted on payments, then score with the deployed model."""
    output_dir = new_folder(spark, "scores")
    fill_values_path = join(output_dir, serving.FILL_VALUES_FILE)
    serving.fit_fill_values(load_table(spark, data_dir, "payments"), fill_values_path)
    return serving.score_raw(
        load_table(spark, data_dir, "raw_transactions"),
        data_dir,
        output_dir,
        fill_values_path,
    )


def backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the deployed model using point-in-time features as of each payment's arrival."""
    return monitoring.backtest(
        load_table(spark, data_dir, "payments"), data_dir, new_folder(spark, "backtest")
    )


def drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly drift of each encoded feature across the deployed model's bins."""
    return monitoring.write_drift_report(
        load_table(spark, data_dir, "payments"), data_dir, new_folder(spark, "drift")
    )


def serve_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every request with the deployed model and return the responses."""
    requests_df = load_table(spark, data_dir, "scoring_requests")
    return serving.serve_requests(requests_df, data_dir, new_folder(spark, "replies"))


def train_and_serve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scorecard on the payments, then reload it and score the requests."""
    payments_df, requests_df = (
        load_table(spark, data_dir, name) for name in ("payments", "scoring_requests")
    )
    return serving.train_and_serve(
        payments_df, requests_df, new_folder(spark, "scorecard")
    )
