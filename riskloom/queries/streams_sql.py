"""DuckDB SQL for the streaming jobs' output, which matches the batch results once all input is processed."""

from riskloom.queries.cleaning_sql import PREPROCESS_JOB
from riskloom.queries.features_sql import AMOUNT_AGGREGATES
from riskloom.queries.files_sql import CSV_LINES
from riskloom.queries.scoring_sql import SCORE_REQUESTS
from riskloom.queries.shared_sql import to_local_time
from riskloom.queries.training_sql import LABEL_COUNTS
from riskloom.queries.woe_sql import WOE_IV_TABLE

INGEST_CSV_STREAM = f"""
    SELECT file_id, count(*) FILTER (reason IS NULL) AS good_rows, count(reason) AS bad_rows,
        coalesce(sum(amount) FILTER (reason IS NULL), 0) AS amount_sum
    FROM ({CSV_LINES}) GROUP BY 1"""

STREAM_CLEAN_TRANSACTIONS = PREPROCESS_JOB

STREAM_CUSTOMER_AGGREGATES = f"""
    SELECT customer_id, {AMOUNT_AGGREGATES}, max(transaction_start_time) AS last_time
    FROM payments WHERE customer_id IS NOT NULL GROUP BY 1"""

STREAM_DEFAULT_RATE = f"""
    SELECT {to_local_time("transaction_start_time")}::DATE AS local_date, {LABEL_COUNTS} FROM payments GROUP BY 1"""

STREAM_WOE_IV = WOE_IV_TABLE

SCORE_REQUESTS_STREAM = SCORE_REQUESTS
