"""Batch-score payments and raw data, and serve scoring requests with a saved model."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame

from riskloom import storage
from riskloom.concurrency import job_pool
from riskloom.functions.frames import aggregate, project
from riskloom.functions.numbers import DECIMAL_PATTERN
from riskloom.functions.sql import case, ident, literal
from riskloom.modeling.classifiers import LOGISTIC, fit_classifier
from riskloom.modeling.features import (
    fit_features,
    fit_median_imputer,
    prepare_model_input,
)
from riskloom.modeling.scoring import ScoringModel, load_model
from riskloom.operators.cleaning import (
    RULES,
    Cleaner,
    CleaningRules,
    standardize_categories,
)
from riskloom.operators.imputation import Imputer, fit_imputer
from riskloom.plans.ingest import quarantine
from riskloom.plans.preprocess import clean
from riskloom.schema import REQUEST_RECORD_SCHEMA, ROLES, Roles, require_columns
from riskloom.sources.requests import (
    RECORD_KEY,
    deduplicate_requests,
    validate_requests,
)
from riskloom.sources.sinks import publish_table

# The only field that clients of the scoring service expect in the JSON reply.
REPLY_FIELD = "PredictedCreditScores"
FILL_VALUES_FILE = "fill_values.json"


def score_ledger(payments: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score every payment with its customer's full history into ``scores.parquet``."""
    model = load_model(payments.sparkSession, model_dir)
    roles = model.roles
    inputs = project(
        payments,
        [roles.key, roles.customer, roles.time, *roles.categories, *roles.numbers],
    )
    scores = project(
        model.score_payments(inputs),
        [roles.key, roles.customer, "probability", "prediction"],
    )
    return publish_table(scores, storage.join(output_dir, "scores.parquet"))


def fit_fill_values(
    payments: DataFrame, path: str, rules: CleaningRules = RULES
) -> None:
    """Fit and save fill values for raw data. Raw code columns are numeric, so non-numeric codes are omitted."""
    fill_values = dict(fit_imputer(payments, rules.fills).values)
    codes = {
        name: str(fill_values.pop(name)).strip()
        for name in rules.codes
        if name in fill_values
    }
    fill_values |= {
        name: float(code)
        for name, code in codes.items()
        if re.fullmatch(DECIMAL_PATTERN, code)
    }
    Imputer(fill_values).save(payments.sparkSession, path)


def score_raw(
    raw_df: DataFrame,
    model_dir: str,
    output_dir: str,
    fill_values_path: str | None = None,
    rules: CleaningRules = RULES,
    required_columns: Collection[str] = tuple(REQUEST_RECORD_SCHEMA),
) -> DataFrame:
    """Clean a raw load with stored fill values and score it into ``scores.parquet``, fitting nothing.

    ``fill_values`` is their file, by default the one in the model's folder. Only the ``required``
    columns are read, so labels change nothing. Each score stands beside the cleaned values of the
    key, customer, time and filled columns. ``cleaning.json`` tells how many repeats were removed.
    """
    spark = raw_df.sparkSession
    require_columns(raw_df, *required_columns)
    model = load_model(spark, model_dir)
    unlabelled = project(raw_df, required_columns)
    imputer = Imputer.load(
        spark, fill_values_path or storage.join(model_dir, FILL_VALUES_FILE)
    )
    cleaned = clean(
        unlabelled, Cleaner(rules, imputer).checked_on(unlabelled), output_dir
    ).table

    roles = model.roles
    output_columns = [
        name
        for name in required_columns
        if name in (roles.key, roles.customer, roles.time, *rules.fills)
    ]
    scored = model.score_payments(
        project(
            cleaned,
            required_columns,
            {f"_clean_{name}": ident(name) for name in output_columns},
        )
    )
    exprs = {name: ident(f"_clean_{name}") for name in output_columns} | {
        name: name for name in ("probability", "prediction")
    }
    return publish_table(
        project(scored, [], exprs), storage.join(output_dir, "scores.parquet")
    )


def serve_requests(requests: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Answer each distinct request into ``replies.parquet``, and quarantine what cannot be scored.

    The model is loaded first, so that a bad model fails the job before any output is touched.
    """
    model = load_model(requests.sparkSession, model_dir)
    validated = quarantine(
        validate_requests(deduplicate_requests(requests)), output_dir
    )
    replies = build_replies(
        model.score_requests(validated.rows), validated.rejects, model.roles.key
    )
    return publish_table(replies, storage.join(output_dir, "replies.parquet"))


def build_replies(
    scores: DataFrame, rejects: DataFrame, key: str = ROLES.key
) -> DataFrame:
    """Build one row per request. ``reply`` holds a scalar prediction for one scored record and a list for several.

    Each group contains the records of a single payload, so its size is bounded by that of the source row.
    """
    score_structs = project(
        scores,
        ["request_id"],
        {"score": f"struct(record_no, {ident(key)} AS key, prediction)"},
    )
    requests = aggregate(
        score_structs.unionByName(
            project(rejects, RECORD_KEY), allowMissingColumns=True
        ),
        ["request_id"],
        {
            "scored": "sort_array(collect_list(score))",
            "rejected_count": "int(count_if(record_no > 0))",
        },
    )
    predictions_expr = "array_join(cast(cast(scored.prediction AS array<double>) AS array<string>), ',')"
    json_value = case(
        [
            ("size(scored) = 1", predictions_expr),
            ("size(scored) > 1", f"concat('[', {predictions_expr}, ']')"),
        ]
    )
    json_prefix = literal(f'{{"{REPLY_FIELD}":')
    return project(
        requests,
        ["request_id"],
        {
            "status": "if(size(scored) > 0, 'ok', 'error')",
            "transaction_ids": "scored.key",
            "predictions": "scored.prediction",
            "rejected_count": "rejected_count",
            "reply": f"concat({json_prefix}, {json_value}, '}}')",
        },
    )


def fit_scorecard(payments: DataFrame, roles: Roles = ROLES) -> ScoringModel:
    """Fit all encoders and an untuned logistic regression on every labelled payment."""
    is_labelled = f"{ident(roles.target)} IS NOT NULL"
    standardized = standardize_categories(payments, roles.categories)
    fitted = fit_features(standardized, roles, learn=is_labelled)
    profiles = fitted.profiles
    imputer = fit_median_imputer(profiles, "learning_count")
    inputs = prepare_model_input(
        fitted.encoder.transform(standardized.filter(is_labelled), profiles),
        imputer,
        roles,
    )
    train_df = storage.stage_parquet(
        project(inputs, [*roles.model_features, roles.target]), "training-rows"
    )
    return ScoringModel(
        fitted.encoder, imputer, fit_classifier(train_df, LOGISTIC, roles=roles)
    )


def train_and_serve(
    payments: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Fit a scorecard, save it to ``model/``, and score requests with the reloaded model.

    ``probability_before_save`` comes from the in-memory model, to verify the save/load round trip.
    """
    model_dir = storage.join(output_dir, "model")
    with job_pool(payments.sparkSession) as submit:
        validation_future = submit(
            quarantine, validate_requests(deduplicate_requests(requests)), output_dir
        )
        original_model = fit_scorecard(payments)
        original_model.save(model_dir)
        records = validation_future.result().rows

    reloaded_model = load_model(payments.sparkSession, model_dir)
    original_scores = project(
        original_model.score_requests(records),
        RECORD_KEY,
        {"probability_before_save": "probability"},
    )
    comparison = reloaded_model.score_requests(records).join(
        original_scores, list(RECORD_KEY)
    )
    return project(
        comparison,
        [
            *RECORD_KEY,
            ROLES.key,
            "probability",
            "probability_before_save",
            "prediction",
        ],
    )
