"""A common interface for fitting, scoring and saving the four fraud classifiers."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom import storage
from riskloom.functions.frames import assign, unpivot_columns, measure, project
from riskloom.functions.sql import ident, idents, literal
from riskloom.modeling.features import assemble_feature_vector
from riskloom.modeling.tree_nodes import TreeNodes
from riskloom.operators.metrics import DECISION_THRESHOLD
from riskloom.operators.sampling import sample_by_hash
from riskloom.schema import ROLES, SEED, Roles

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTING = "gradient_boosting"
TREE = "decision_tree"

# Default hyperparameters per model. ``c`` is the inverse L2 strength, and a depth of None is unlimited.
# Trees split a feature only at the boundaries of its ``max_bins`` quantile bins.
DEFAULT_SETTINGS = {
    LOGISTIC: {"c": 1.0},
    FOREST: {"max_depth": None, "trees": 100, "max_bins": 32},
    BOOSTING: {"learning_rate": 0.1, "trees": 100, "max_depth": 3, "max_bins": 256},
    TREE: {"criterion": "gini", "max_depth": None, "max_bins": 256},
}

CLASSIFIER_FILE = "classifier.json"
MAX_FITTED_ROWS = 250_000

_MAX_TREE_DEPTH = 30
_LOGISTIC_ITERATIONS = 100
_ROWS_PER_PARTITION = 20_000
_SATURATED_LOG_ODDS = 40.0


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic regression model, scored as a SQL expression over the feature columns."""

    intercept: float
    weights: Mapping[str, float]

    def add_probability(self, df: DataFrame) -> DataFrame:
        terms = [
            f"{literal(weight)} * {ident(name)}"
            for name, weight in self.weights.items()
        ]
        log_odds = " + ".join([literal(self.intercept), *terms])
        return assign(df, {"probability": f"1 / (1 + exp(-({log_odds})))"})


@dataclass(frozen=True)
class TreeClassifier:
    """An MLlib decision tree, random forest or boosted ensemble, with its ordered feature names.

    Forests are scored from ``nodes``, which are cached because extracting them scans the whole model.
    """

    model: classification.ProbabilisticClassificationModel
    features: Sequence[str]
    nodes: TreeNodes | None = field(default=None, repr=False, compare=False)

    def add_probability(self, df: DataFrame) -> DataFrame:
        if self.nodes is not None:
            return self.nodes.add_probability(df, self.features)
        scored_df = self.model.transform(assemble_feature_vector(df, self.features))
        return scored_df.select(
            *map(ident, df.columns),
            vector_to_array("probability")[1].alias("probability"),
        )


Classifier = LinearClassifier | TreeClassifier


def predict(classifier: Classifier, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of fraud and the 0/1 ``prediction``, which is the credit score."""
    prediction_expr = f"int(probability > {literal(DECISION_THRESHOLD)})"
    return assign(classifier.add_probability(df), {"prediction": prediction_expr})


def score_classifiers(
    classifiers: Mapping[int, Classifier], df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns with a ``probability`` per classifier ID (``entrant``), in a single scan."""
    for classifier_id, classifier in classifiers.items():
        df = classifier.add_probability(df).withColumnRenamed(
            "probability", str(classifier_id)
        )
    scores_df = unpivot_columns(
        df, list(map(str, classifiers)), "double", keep, ("entrant", "probability")
    )
    return assign(scores_df, {"entrant": "int(entrant)"})


def save_classifier(spark: SparkSession, folder: str, classifier: Classifier) -> None:
    """Save a classifier as JSON. Tree models are also saved alongside it in MLlib's native format."""
    if isinstance(classifier, TreeClassifier):
        storage.write_folder(
            spark, storage.join(folder, "trees"), classifier.model.save
        )
        metadata = {
            "kind": type(classifier.model).__name__,
            "features": list(classifier.features),
        }
    else:
        metadata = {"kind": type(classifier).__name__, **asdict(classifier)}
    storage.save_json(spark, storage.join(folder, CLASSIFIER_FILE), metadata)


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Load a classifier saved by :func:`save_classifier`."""
    metadata = storage.load_json(spark, storage.join(folder, CLASSIFIER_FILE))
    class_name = metadata.pop("kind")
    if class_name == LinearClassifier.__name__:
        return LinearClassifier(**metadata)
    model = getattr(classification, class_name).load(
        trees_path := storage.join(folder, "trees")
    )
    is_forest = isinstance(model, classification.RandomForestClassificationModel)
    return TreeClassifier(
        model,
        **metadata,
        nodes=TreeNodes.read(spark, model, trees_path) if is_forest else None,
    )


def sample_training_rows(
    df: DataFrame, roles: Roles = ROLES, max_rows: int = MAX_FITTED_ROWS
) -> DataFrame:
    """Sample at most ``max_rows`` materialized, labelled rows by key hash, for fitting trees.

    Trees without a depth limit grow with the training set and must fit in one JVM, so sampling bounds
    their size. Partitioning and sort order depend only on the row count and content, so a seeded fit
    is reproducible regardless of the input file layout or the cluster.
    """
    row_count = df.count()
    sample_df = sample_by_hash(df, roles.key, max_rows, row_count)
    row_hash = expr(
        f"xxhash64({idents([roles.key, *roles.model_features, roles.target])})"
    )
    num_partitions = math.ceil(min(row_count, max_rows) / _ROWS_PER_PARTITION) or 1
    return storage.materialize(
        sample_df.repartition(num_partitions, row_hash).sortWithinPartitions(row_hash)
    )


def fit_classifier(
    rows: DataFrame,
    model_name: str,
    settings: Mapping | None = None,
    roles: Roles = ROLES,
    seed: int = SEED,
) -> Classifier:
    """Fit the named model without class weights on materialized rows, e.g. from :func:`sample_training_rows`.

    If the rows contain only one class, return a constant model that always predicts it.
    """
    params = resolve_settings(model_name, settings)
    feature_cols = roles.model_features
    counts = measure(
        rows, {"rows": "count(*)", "frauds": f"count_if({ident(roles.target)} = 1)"}
    )
    if counts["frauds"] in (0, counts["rows"]):
        log_odds = _SATURATED_LOG_ODDS if counts["frauds"] else -_SATURATED_LOG_ODDS
        return LinearClassifier(log_odds, dict.fromkeys(feature_cols, 0.0))

    train_df = project(
        assemble_feature_vector(rows, feature_cols),
        ["features"],
        {"label": ident(roles.target)},
    )
    model = _build_estimator(model_name, params, counts["rows"], seed).fit(train_df)
    if model_name == LOGISTIC:
        weights = dict(
            zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
        )
        return LinearClassifier(model.intercept, weights)
    return TreeClassifier(
        model,
        feature_cols,
        TreeNodes.of(rows.sparkSession, model) if model_name == FOREST else None,
    )


def resolve_settings(model_name: str, settings: Mapping | None = None) -> dict:
    """Return the model's default hyperparameters, overridden by ``settings``."""
    if model_name not in DEFAULT_SETTINGS:
        raise ValueError(
            f"Unknown model {model_name!r}; use one of {tuple(DEFAULT_SETTINGS)}"
        )
    defaults = DEFAULT_SETTINGS[model_name]
    if unknown_keys := set(settings or {}) - set(defaults):
        raise ValueError(
            f"{model_name} has no setting {', '.join(sorted(unknown_keys))}"
        )
    return defaults | dict(settings or {})


def _build_estimator(model_name: str, settings: Mapping, row_count: int, seed: int):
    if model_name == LOGISTIC:
        # MLlib averages the loss over the rows, so the penalty is also divided by the row count.
        return classification.LogisticRegression(
            regParam=1 / (settings["c"] * row_count),
            standardization=False,
            maxIter=_LOGISTIC_ITERATIONS,
        )
    tree_params = {
        "maxDepth": settings["max_depth"] or _MAX_TREE_DEPTH,
        "maxBins": settings["max_bins"],
        "seed": seed,
    }
    if model_name == BOOSTING:
        return classification.GBTClassifier(
            maxIter=settings["trees"], stepSize=settings["learning_rate"], **tree_params
        )
    if model_name == TREE:
        return classification.DecisionTreeClassifier(
            impurity=settings["criterion"], **tree_params
        )
    # Cache node IDs to avoid traversing each deep tree from the root at every level.
    return classification.RandomForestClassifier(
        numTrees=settings["trees"],
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        **tree_params,
    )
