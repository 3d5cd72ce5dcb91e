"""Streaming request scoring with exactly-once semantics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.modeling.scoring import load_model
from riskloom.schema import REQUEST_RECORD_SCHEMA, to_ddl
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.requests import validate_requests
from riskloom.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    cached,
    deduplicate_stream,
    start,
)

_RECORD_KEY_SCHEMA = "request_id bigint, record_no int"
_SCORES_SCHEMA = (
    f"{_RECORD_KEY_SCHEMA}, transaction_id string, probability double, prediction int"
)
_QUARANTINE_SCHEMA = f"{_RECORD_KEY_SCHEMA}, {to_ddl(REQUEST_RECORD_SCHEMA)}, unread_payload string, bad_fields array<string>, reason string"


def start_scoring(
    requests: DataFrame,
    model_dir: str,
    output_dir: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that appends scores to ``scores/`` and invalid payloads and records to ``quarantine/``.

    The only streaming state is the set of request IDs used for deduplication. Features are computed
    from each request's own records, so scores do not depend on micro-batch boundaries.
    """
    model = load_model(requests.sparkSession, model_dir)
    scores_table, quarantine_table = (
        BatchTable(requests.sparkSession, output_dir, name)
        for name in ("scores", "quarantine")
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_requests(batch_df)
        with cached(validated.frame):
            quarantine_table.append(validated.rejects, batch_id)
            scores_table.append(model.score_requests(validated.rows), batch_id)

    deduplicated_df = deduplicate_stream(
        requests.select("request_id", "payload"), "request_id"
    )
    return start(
        requests.sparkSession,
        deduplicated_df.writeStream.foreachBatch(score_batch),
        output_dir,
        trigger,
        large_state=True,
    )


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scores written so far."""
    return BatchTable(spark, output_dir, "scores").read(_SCORES_SCHEMA)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the quarantined payloads and records with their rejection reasons."""
    return BatchTable(spark, output_dir, "quarantine").read(_QUARANTINE_SCHEMA)
