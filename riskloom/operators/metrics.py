"""Binary classification metrics for fraud (label 1) versus non-fraud (label 0)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.frames import (
    aggregate,
    assign,
    unpivot_columns,
    project,
    create_local_dataframe,
)
from riskloom.functions.numbers import safe_divide
from riskloom.functions.sql import ident, literal
from riskloom.operators.ordering import add_running_totals

DECISION_THRESHOLD = 0.5

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
RATE_EXPRS = {
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
    "precision_score": safe_divide("tp", "tp + fp"),
    "recall_score": safe_divide("tp", "tp + fn"),
    "f1_score": safe_divide("2 * tp", "2 * tp + fp + fn"),
}


def label_count_exprs(target: str) -> dict[str, str]:
    """Build aggregate expressions for label counts and the default rate. The rate excludes unlabelled payments."""
    label = ident(target)
    return {
        "payment_count": "count(*)",
        "labelled_count": f"count({label})",
        "fraud_count": f"count_if({label} = 1)",
        "default_rate": f"try_divide(count_if({label} = 1), count({label}))",
    }


def default_rate(
    frame: DataFrame, target: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the fraud rate among labelled rows and its underlying counts, overall or per group."""
    return aggregate(frame, groups, label_count_exprs(target))


def evaluate(
    frame: DataFrame,
    score: str,
    target: str,
    groups: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall, F1 and exact ROC AUC, overall or per group.

    Scores above ``threshold`` predict fraud. The AUC is the fraction of (fraud, non-fraud) pairs
    that the score ranks correctly, with ties counting as half; it is null if either class is absent.
    It is computed from running totals, which avoids generating pairs or binning scores.
    """
    predicted_fraud = f"score > {literal(threshold)}"
    u_statistic = "sum(positives * (running_negatives - negatives / 2D))"
    metrics = aggregate(
        _count_classes_by_score(frame, score, target, groups),
        groups,
        {
            "tp": f"coalesce(sum(if({predicted_fraud}, positives, 0)), 0)",
            "fp": f"coalesce(sum(if({predicted_fraud}, negatives, 0)), 0)",
            "fn": f"coalesce(sum(if({predicted_fraud}, 0, positives)), 0)",
            "tn": f"coalesce(sum(if({predicted_fraud}, 0, negatives)), 0)",
            "roc_auc": f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))",
        },
    )
    return project(
        metrics, [*groups, *CONFUSION_COLUMNS], RATE_EXPRS | {"roc_auc": "roc_auc"}
    )


def compute_column_aucs(
    frame: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute the exact AUC of each column used as a score, over labelled rows where it is not null."""
    scores = unpivot_columns(
        frame, columns, "double", [target], ("score_column", "score")
    )
    columns_df = create_local_dataframe(
        frame.sparkSession, [(name,) for name in columns], "score_column string"
    )
    return project(
        columns_df.join(
            evaluate(scores, "score", target, ["score_column"]), "score_column", "left"
        ),
        ["score_column"],
        {
            "positives": "coalesce(tp + fn, 0)",
            "negatives": "coalesce(fp + tn, 0)",
            "roc_auc": "roc_auc",
        },
    )


def compute_threshold_metrics(frame: DataFrame, score: str, target: str) -> DataFrame:
    """Compute the confusion matrix and rates at each distinct score, predicting fraud if score >= threshold."""
    below_threshold_exprs = {
        "fn": "running_positives - positives",
        "tn": "running_negatives - negatives",
    }
    counts = assign(
        assign(
            _count_classes_by_score(frame, score, target, []), below_threshold_exprs
        ),
        {
            "threshold": "score",
            "tp": "total_positives - fn",
            "fp": "total_negatives - tn",
        },
    )
    return project(counts, ["threshold", *CONFUSION_COLUMNS], RATE_EXPRS)


def _count_classes_by_score(
    frame: DataFrame, score: str, target: str, groups: Sequence[str]
) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals in ascending score order."""
    scored = project(
        frame, groups, {"score": f"double({ident(score)})", "label": ident(target)}
    )
    counts = aggregate(
        scored.filter("score IS NOT NULL AND label IS NOT NULL"),
        [*groups, "score"],
        {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"},
    )
    return add_running_totals(counts, groups, ["score"], ["positives", "negatives"])
