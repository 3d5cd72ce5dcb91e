"""DuckDB SQL for the baselines and the training table."""

from riskloom.queries.scoring_sql import STORED_MODEL_FEATURES
from riskloom.queries.shared_sql import (
    CLASSIFICATION_METRICS,
    auc,
    format_each,
    union_selects,
)
from riskloom.schema import ROLES

LABEL_COUNTS = """
    count(*) AS payment_count, count(fraud_result) AS labelled_count,
    count(*) FILTER (fraud_result = 1) AS fraud_count, avg(fraud_result) AS default_rate"""

DEFAULT_RATE = f"SELECT {LABEL_COUNTS} FROM payments"

ROC_AUC = union_selects(
    f"""SELECT '{{0}}' AS score_column, count({{0}}) FILTER (fraud_result = 1) AS positives,
        count({{0}}) FILTER (fraud_result = 0) AS negatives,
        {auc("(SELECT {0} AS score, fraud_result FROM payments)")} AS roc_auc
    FROM payments""",
    ROLES.numbers,
)

THRESHOLD_METRICS = f"""
    SELECT *, {CLASSIFICATION_METRICS} FROM (
        SELECT DISTINCT txn_value AS threshold,
            count(*) FILTER (fraud_result = 1) OVER flagged AS tp,
            count(*) FILTER (fraud_result = 0) OVER flagged AS fp,
            count(*) FILTER (fraud_result = 1) OVER () - tp AS fn,
            count(*) FILTER (fraud_result = 0) OVER () - fp AS tn
        FROM payments WHERE txn_value IS NOT NULL AND fraud_result IS NOT NULL
        WINDOW flagged AS (ORDER BY txn_value DESC))"""

_MEDIAN_IMPUTED = "coalesce({0}, median({0}::DOUBLE) OVER (), 0)::FLOAT AS {0}"

TRAINING_TABLE = f"""
    SELECT transaction_id, {format_each(_MEDIAN_IMPUTED, ROLES.model_features)}, fraud_result
    FROM ({STORED_MODEL_FEATURES})
    JOIN (SELECT transaction_id, fraud_result FROM payments WHERE fraud_result IS NOT NULL) USING (transaction_id)"""
