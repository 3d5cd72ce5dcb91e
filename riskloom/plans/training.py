"""Train, tune and compare classifiers, then select the best and evaluate it on the test set."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom import storage
from riskloom.concurrency import job_pool
from riskloom.functions.frames import project, create_local_dataframe
from riskloom.modeling.classifiers import (
    Classifier,
    fit_classifier,
    load_classifier,
    predict,
    save_classifier,
    score_classifiers,
    sample_training_rows,
)
from riskloom.modeling.features import (
    FeatureEncoder,
    fit_features,
    fit_median_imputer,
    prepare_model_input,
)
from riskloom.modeling.scoring import MEDIANS_FILE
from riskloom.modeling.splitting import IS_TEST, IS_TRAIN, IS_VALIDATION, add_split
from riskloom.modeling.tuning import (
    GRIDS,
    LIMITS,
    FitLimits,
    Grid,
    grid_search,
    search_report,
)
from riskloom.operators.cleaning import standardize_categories
from riskloom.operators.imputation import Imputer
from riskloom.operators.metrics import CONFUSION_COLUMNS, RATE_EXPRS, evaluate
from riskloom.plans.features import get_classified_columns
from riskloom.schema import ROLES, Roles, to_ddl, require_columns
from riskloom.sources.sinks import read_table, write_report, write_table

_METRIC_TYPES = dict.fromkeys(CONFUSION_COLUMNS, "bigint") | dict.fromkeys(
    [*RATE_EXPRS, "roc_auc"], "double"
)
_LEADERBOARD_SCHEMA = f"model_name string, tuned boolean, {to_ddl(_METRIC_TYPES)}, is_best boolean, test_roc_auc double"


class TrainingFolder(NamedTuple):
    """The artifacts of a training run. Stages exchange data through them, so a run can resume at any stage."""

    spark: SparkSession
    path: str

    def file(self, name: str) -> str:
        return storage.join(self.path, name)

    @property
    def model_dir(self) -> str:
        """The directory to pass to ``load_model``."""
        return self.file("model")

    def features(self) -> DataFrame:
        """Read the classified feature table, including each labelled row's ``split_name``."""
        return read_table(self.spark, self.file("classified.parquet"))

    def inputs(self) -> DataFrame:
        """Return the labelled rows, imputed and prepared as classifier input."""
        imputer = Imputer.load(self.spark, storage.join(self.model_dir, MEDIANS_FILE))
        return prepare_model_input(
            self.features().filter("split_name IS NOT NULL"), imputer, self.roles()
        )

    def roles(self) -> Roles:
        return FeatureEncoder.load_roles(self.spark, self.model_dir)

    def leaderboard(self) -> DataFrame:
        """Read the validation metrics of every model, untuned and tuned."""
        return read_table(
            self.spark, self.file("leaderboard.parquet"), _LEADERBOARD_SCHEMA
        )

    def report(self) -> dict:
        """Load the best model's name and test metrics, and each model's best hyperparameters."""
        return storage.load_json(self.spark, self.file("training.json"))

    def scores(self) -> DataFrame:
        """Return the labelled rows with the saved classifier's ``probability`` and ``prediction``."""
        return predict(load_classifier(self.spark, self.model_dir), self.inputs())


def train(
    payments: DataFrame,
    output_dir: str,
    roles: Roles = ROLES,
    grids: Mapping[str, Grid] = GRIDS,
    limits: FitLimits = LIMITS,
    segment_count: int | None = None,
) -> TrainingFolder:
    """Run feature preparation and model selection. ``grids`` maps model names to hyperparameter grids."""
    folder = TrainingFolder(payments.sparkSession, str(output_dir))
    prepare_features(payments, folder, roles, segment_count)
    select_model(folder, grids, limits)
    return folder


def prepare_features(
    payments: DataFrame,
    folder: TrainingFolder,
    roles: Roles = ROLES,
    segment_count: int | None = None,
) -> None:
    """Split the payments, fit encoders and a median imputer on the training set, and write all features.

    To prevent leakage, test rows are treated as future payments and excluded from the customer
    histories used for the other rows. Categories are standardized the same way as at scoring time.
    """
    require_columns(payments, roles.key, roles.target)
    split_df = add_split(
        standardize_categories(payments, roles.categories), roles.key, roles.target
    )
    non_test_df = split_df.filter(f"({IS_TEST}) IS NOT TRUE")
    fitted = fit_features(non_test_df, roles, IS_TRAIN, segment_count)
    encoder = fitted.encoder
    profiles = fitted.profiles

    test_features = encoder.transform(
        split_df.filter(IS_TEST), encoder.profile_customers(split_df)
    )
    features = encoder.transform(non_test_df, profiles).unionByName(test_features)
    write_table(
        project(features, [*get_classified_columns(payments), "split_name"]),
        folder.file("classified.parquet"),
    )
    encoder.save(folder.model_dir)
    fit_median_imputer(profiles, "learning_count").save(
        folder.spark, storage.join(folder.model_dir, MEDIANS_FILE)
    )


def select_model(
    folder: TrainingFolder,
    grids: Mapping[str, Grid] = GRIDS,
    limits: FitLimits = LIMITS,
) -> None:
    """Fit and tune each model on the training set and save the tuned model with the best validation AUC.

    The test set is read only once, after model selection.
    """
    spark = folder.spark
    roles = folder.roles()
    inputs = folder.inputs()
    train_df = project(
        inputs.filter(IS_TRAIN), [roles.key, *roles.model_features, roles.target]
    )
    sample = sample_training_rows(train_df, roles, limits.max_rows)
    with job_pool(spark, limit=1) as submit:
        untuned_futures = {
            name: submit(fit_classifier, sample, name, None, roles) for name in grids
        }
        searches = grid_search(train_df, grids, roles, limits)
        candidates = {
            (name, is_tuned): (
                searches[name].classifier
                if is_tuned
                else untuned_futures[name].result()
            )
            for name in grids
            for is_tuned in (False, True)
        }

    validation_metrics = _evaluate_models(
        candidates, inputs.filter(IS_VALIDATION), roles
    )
    best_name = max(
        grids, key=lambda name: _auc_sort_key(validation_metrics[name, True]["roc_auc"])
    )
    best_key = (best_name, True)
    test_metrics = _evaluate_models(
        {best_key: candidates[best_key]}, inputs.filter(IS_TEST), roles
    )[best_key]

    save_classifier(spark, folder.model_dir, candidates[best_key])
    leaderboard_rows = [
        (
            *model_key,
            *metrics.values(),
            model_key == best_key,
            test_metrics["roc_auc"] if model_key == best_key else None,
        )
        for model_key, metrics in validation_metrics.items()
    ]
    write_report(
        create_local_dataframe(spark, leaderboard_rows, _LEADERBOARD_SCHEMA),
        folder.file("leaderboard.parquet"),
    )
    write_report(search_report(spark, searches), folder.file("grid_search.parquet"))
    report = {
        "best_model": best_name,
        "test_metrics": test_metrics,
        "winning_settings": {
            name: search.best.settings for name, search in searches.items()
        },
    }
    storage.save_json(spark, folder.file("training.json"), report)


def _evaluate_models(
    candidates: Mapping[tuple, Classifier], inputs: DataFrame, roles: Roles
) -> dict[tuple, dict]:
    """Compute metrics for all candidate models on the same rows in a single evaluation."""
    scores = score_classifiers(
        dict(enumerate(candidates.values())), inputs, [roles.target]
    )
    metric_rows = evaluate(scores, "probability", roles.target, ["entrant"]).collect()
    metrics_by_index = {
        row.entrant: {name: row[name] for name in _METRIC_TYPES} for row in metric_rows
    }
    empty_metrics = dict.fromkeys(_METRIC_TYPES, 0) | {"roc_auc": None}
    return {
        model_key: metrics_by_index.get(index, empty_metrics)
        for index, model_key in enumerate(candidates)
    }


def _auc_sort_key(auc: float | None) -> float:
    return -1.0 if auc is None else auc
