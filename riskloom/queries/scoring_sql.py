"""DuckDB reference SQL for the request and scoring queries."""

from riskloom.operators.cleaning import RULES
from riskloom.queries.features_sql import AMOUNT_AGGREGATES, PAYMENTS_WITH_AGGREGATES
from riskloom.queries.segments_sql import NEAREST_CENTRE
from riskloom.queries.shared_sql import (
    CLASSIFICATION_METRICS,
    auc,
    extract_date_parts,
    clip,
    format_each,
    parse_utc_timestamp,
    normalize_category,
    union_selects,
)
from riskloom.schema import REQUEST_RECORD_SCHEMA, RFMS_COLUMNS, ROLES

_IS_NUMBER = "json_type({0}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
_TEXT = "if(json_type({0}) = 'VARCHAR', {0} ->> '$', NULL)"
_CODE = f"if({_IS_NUMBER}, trunc({{0}}::DOUBLE)::HUGEINT::VARCHAR, {_TEXT})"
_NUMBER = rf"if({_IS_NUMBER} OR regexp_full_match({_TEXT}, '-?[0-9]+(\.[0-9]+)?'), ({{0}} ->> '$')::DOUBLE, NULL)"
_TYPED_FIELDS = ", ".join(
    format_each(
        _NUMBER if dtype == "double" else _CODE if name == "country_code" else _TEXT,
        [name],
    )
    + f" AS {name}"
    for name, dtype in REQUEST_RECORD_SCHEMA.items()
)
_LAST_FIELD_VALUE = "[pair[2] FOR pair IN pairs IF pair[1] = '{0}'][-1] AS {0}"

PARSE_REQUESTS = f"""
    WITH documents AS (
        SELECT request_id, doc, if(json_type(doc) = 'ARRAY', json_extract(doc, '$[*]'), [doc]) AS objects
        FROM (SELECT DISTINCT request_id, if(json_valid(payload), payload, NULL)::JSON AS doc FROM scoring_requests)
    ), listed AS (
        SELECT request_id, CASE
            WHEN json_type(doc, '$.columns') = 'ARRAY' AND json_type(doc, '$.data') = 'ARRAY' THEN [
                list_zip(json_extract_string(doc, '$.columns[*]'), json_extract(cells, '$[*]'), true)
                FOR cells IN json_extract(doc, '$.data[*]')]
            WHEN list_bool_and([json_type(item) = 'OBJECT' FOR item IN objects]) THEN [
                list_zip(json_keys(item), json_extract(item, '$.*')) FOR item IN objects]
            END AS records
        FROM documents)
    SELECT request_id, record_no::INT AS record_no, {_TYPED_FIELDS}
    FROM (
        SELECT request_id, record_no, {format_each(_LAST_FIELD_VALUE, REQUEST_RECORD_SCHEMA)}
        FROM (SELECT request_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS pairs FROM listed))"""

_VALIDATED_RECORDS = f"""
    SELECT *, [name FOR name IN [{format_each("if({0} IS NULL, '{0}', NULL)", REQUEST_RECORD_SCHEMA)}] IF name IS NOT NULL]
        AS bad_fields
    FROM (
        SELECT * REPLACE ({parse_utc_timestamp("transaction_start_time")} AS transaction_start_time),
            record_no = min(record_no) OVER (PARTITION BY request_id, {", ".join(REQUEST_RECORD_SCHEMA)}) AS is_first
        FROM ({PARSE_REQUESTS}))"""

VALIDATE_REQUESTS = f"""
    SELECT request_id, coalesce(record_no, 0) AS record_no, transaction_id,
        coalesce(len(checked.bad_fields) = 0, false) AS is_valid,
        coalesce(checked.bad_fields, ['payload']) AS bad_fields
    FROM (SELECT DISTINCT request_id FROM scoring_requests) LEFT JOIN ({_VALIDATED_RECORDS}) checked USING (request_id)"""

_SCALED = f"""(
    SELECT ({clip("p.{0}", "clip_low", "clip_high")} - centre) / spread
    FROM model_features WHERE feature = '{{0}}')"""
_CATEGORY_WOE = f"""coalesce((
    SELECT arg_min(woe, bin_id) FROM model_bins
    WHERE feature = '{{0}}' AND category = {normalize_category("p.{0}")}), 0) AS {{0}}"""
_INTERVAL_WOE = """coalesce((
    SELECT arg_min(woe, bin_id) FROM model_bins WHERE feature = '{0}'
        AND p.{0} > coalesce(lower_bound, '-inf') AND p.{0} <= coalesce(upper_bound, 'inf')), 0) AS {0}"""


_FULL_HISTORY_AGGREGATES = f"""
    SELECT scope, customer_id, {AMOUNT_AGGREGATES},
        (epoch_us(max(latest)) - epoch_us(max(transaction_start_time))) // 86400000000 AS recency,
        count(*) AS frequency, coalesce(sum(scaled_amount), 0) AS monetary, avg(scaled_txn_value) AS severity
    FROM (SELECT *, max(transaction_start_time) OVER (PARTITION BY scope) AS latest FROM source) GROUP BY 1, 2"""

# The default frame of an ordered window includes all rows up to the current row, plus its ties.
_POINT_IN_TIME_AGGREGATES = """
    SELECT DISTINCT ON (scope, customer_id) scope, customer_id,
        coalesce(sum(amount) OVER known, 0) AS total_transaction_amount,
        avg(amount) OVER known AS avg_transaction_amount, count(amount) OVER known AS transaction_count,
        coalesce(stddev_samp(amount) OVER known, 0) AS std_transaction_amount,
        (epoch_us(max(transaction_start_time) OVER (ORDER BY scope))
            - epoch_us(max(transaction_start_time) OVER known)) // 86400000000 AS recency,
        count(*) OVER known AS frequency, coalesce(sum(scaled_amount) OVER known, 0) AS monetary,
        avg(scaled_txn_value) OVER known AS severity, frequency AS known_payments, recency AS known_recency
    FROM source WINDOW known AS (PARTITION BY customer_id ORDER BY scope)"""


def _build_deployed_features_sql(
    source_sql: str, keep: str, aggregates_sql: str = _FULL_HISTORY_AGGREGATES
) -> str:
    """Build SQL for the 23 model features, joining source rows to ``aggregates_sql`` on ``scope`` and customer."""
    return f"""
        WITH source AS MATERIALIZED (
            SELECT *, {format_each(_SCALED + " AS scaled_{0}", ("amount", "txn_value"))} FROM ({source_sql}) p
        ), customers AS ({aggregates_sql}
        ), scaled AS MATERIALIZED (
            SELECT * REPLACE ({format_each(_SCALED + " AS {0}", ROLES.numeric_features + RFMS_COLUMNS)})
            FROM (SELECT * FROM source LEFT JOIN customers USING (scope, customer_id)) p)
        SELECT {keep}, {format_each(_CATEGORY_WOE, ROLES.categories)}, {format_each(_INTERVAL_WOE, ROLES.numeric_features)},
            {extract_date_parts("transaction_start_time")}, {", ".join(RFMS_COLUMNS)}, cluster_no,
            coalesce(cluster_no = (SELECT first(cluster_no ORDER BY monetary DESC, cluster_no) FROM model_centres),
                false)::INT AS rfms_label
        FROM (SELECT *, {NEAREST_CENTRE} AS cluster_no FROM scaled p) p"""


def _build_scoring_sql(features_sql: str, keep: str) -> str:
    weight_template = "(SELECT weight FROM model_features WHERE feature = '{0}')"
    weighted_sum = format_each(
        weight_template + " * coalesce({0}, 0)::DOUBLE", ROLES.model_features, " + "
    )
    return f"""
        SELECT *, (probability > 0.5)::INT AS prediction
        FROM (SELECT {keep}, 1 / (1 + exp(-({format_each(weight_template, ["intercept"])} + {weighted_sum}))) AS probability
            FROM ({features_sql}))"""


STORED_MODEL_FEATURES = _build_deployed_features_sql(
    "SELECT *, 0 AS scope FROM payments", "transaction_id"
)

_LEDGER_FEATURES = _build_deployed_features_sql(
    "SELECT *, 0 AS scope FROM payments", "transaction_id, customer_id, fraud_result"
)

SCORE_PAYMENTS = _build_scoring_sql(_LEDGER_FEATURES, "transaction_id, customer_id")

EVALUATE_STORED_MODEL = f"""
    WITH scores AS MATERIALIZED (SELECT *, probability AS score FROM ({_build_scoring_sql(_LEDGER_FEATURES, "fraud_result")}))
    SELECT count(*) FILTER (prediction = 1 AND fraud_result = 1) AS tp,
        count(*) FILTER (prediction = 1 AND fraud_result = 0) AS fp,
        count(*) FILTER (prediction = 0 AND fraud_result = 1) AS fn,
        count(*) FILTER (prediction = 0 AND fraud_result = 0) AS tn,
        {CLASSIFICATION_METRICS}, {auc("scores")} AS roc_auc
    FROM scores"""

_STORED_MODE = "(SELECT {0} FROM payments WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
_CLEANED_LOAD = f"""
    SELECT * REPLACE ({format_each(normalize_category("{0}") + " AS {0}", RULES.categories)},
            {parse_utc_timestamp(ROLES.time)} AS transaction_start_time, trunc(country_code)::BIGINT::VARCHAR AS country_code),
        0 AS scope
    FROM (
        SELECT DISTINCT * EXCLUDE (unnamed_16, unnamed_17, fraud_result) REPLACE (
            {format_each(f"coalesce({{0}}, {_STORED_MODE}) AS {{0}}", ("account_id", "provider_id"))},
            coalesce(country_code, try_cast({format_each(_STORED_MODE, ["country_code"])} AS DOUBLE)) AS country_code,
            coalesce(txn_value, (SELECT avg(txn_value) FROM payments)) AS txn_value,
            coalesce(pricing_strategy, (SELECT median(pricing_strategy) FROM payments)) AS pricing_strategy)
        FROM raw_transactions)
    WHERE {parse_utc_timestamp(ROLES.time)} IS NOT NULL"""
_DISPLAY_STRUCT = """struct_pack(transaction_id, account_id, customer_id, country_code, provider_id, txn_value,
    transaction_start_time, pricing_strategy) AS shown"""

SCORE_RAW_JOB = f"""
    SELECT shown.*, probability, prediction
    FROM ({_build_scoring_sql(_build_deployed_features_sql(f"SELECT *, {_DISPLAY_STRUCT} FROM ({_CLEANED_LOAD})", "shown"), "shown")})"""

_BACKTEST_COLUMNS = (
    "transaction_id, customer_id, fraud_result, known_payments, known_recency"
)

BACKTEST_JOB = _build_scoring_sql(
    _build_deployed_features_sql(
        "SELECT *, recorded_at AS scope FROM payments",
        _BACKTEST_COLUMNS,
        _POINT_IN_TIME_AGGREGATES,
    ),
    _BACKTEST_COLUMNS,
)

_BIN_LOOKUP_PREFIX = "SELECT '{0}' AS feature, month, (SELECT min(bin_id) FROM model_bins WHERE feature = '{0}' AND "
_CATEGORY_BIN_LOOKUP = f"{_BIN_LOOKUP_PREFIX} category = {normalize_category('p.{0}')}) AS bin FROM scaled p"
_INTERVAL_BIN_LOOKUP = f"""{_BIN_LOOKUP_PREFIX} p.{{0}} > coalesce(lower_bound, '-inf') AND p.{{0}} <= coalesce(upper_bound, 'inf'))
    FROM scaled p"""

DRIFT_REPORT_JOB = f"""
    WITH scaled AS MATERIALIZED (
        SELECT * REPLACE ({format_each(_SCALED + " AS {0}", ROLES.numeric_features)}),
            date_trunc('month', transaction_start_time)::DATE AS month
        FROM ({PAYMENTS_WITH_AGGREGATES}) p
    ), counts AS (
        SELECT feature, month_start, bin IS NULL AS unmatched, count(*) FILTER (month = month_start) AS own,
            count(*) FILTER (month < month_start) AS earlier
        FROM ({union_selects(_CATEGORY_BIN_LOOKUP, ROLES.categories)} UNION ALL {union_selects(_INTERVAL_BIN_LOOKUP, ROLES.numeric_features)}),
            (SELECT DISTINCT month AS month_start FROM scaled WHERE month > (SELECT min(month) FROM scaled))
        GROUP BY feature, month_start, bin)
    SELECT feature, month_start, sum(own)::BIGINT AS payment_count, sum(earlier)::BIGINT AS baseline_count,
        sum(if(unmatched, own, 0))::BIGINT AS unmatched_count,
        sum((p - q) * ln((p + 1e-9) / (q + 1e-9))) AS stability_index
    FROM (
        SELECT *, own / sum(own) OVER whole AS p, earlier / sum(earlier) OVER whole AS q
        FROM counts WINDOW whole AS (PARTITION BY feature, month_start))
    GROUP BY 1, 2"""

_RECORD_ID_COLUMNS = "request_id, record_no, transaction_id"
_VALID_RECORDS = f"SELECT *, request_id AS scope FROM ({_VALIDATED_RECORDS}) WHERE is_first AND len(bad_fields) = 0"

REQUEST_FEATURES = f"""
    SELECT {_RECORD_ID_COLUMNS}, {format_each("{0}::FLOAT AS {0}", ROLES.model_features)}
    FROM ({_build_deployed_features_sql(_VALID_RECORDS, _RECORD_ID_COLUMNS)})"""

SCORE_REQUESTS = _build_scoring_sql(REQUEST_FEATURES, _RECORD_ID_COLUMNS)

SERVE_REQUESTS_JOB = f"""
    SELECT request_id, if(classes IS NULL, 'error', 'ok') AS status, coalesce(ids, []) AS transaction_ids,
        coalesce(classes, []) AS predictions, rejected_count,
        '{{"PredictedCreditScores":' || if(len(classes) = 1, listed, '[' || listed || ']') || '}}' AS reply
    FROM (
        SELECT request_id, (count(*) FILTER (record_no > 0 AND NOT is_valid))::INT AS rejected_count
        FROM ({VALIDATE_REQUESTS}) GROUP BY 1)
    LEFT JOIN (
        SELECT request_id, list(transaction_id ORDER BY record_no) AS ids,
            list(prediction ORDER BY record_no) AS classes,
            string_agg(prediction || '.0', ',' ORDER BY record_no) AS listed
        FROM ({SCORE_REQUESTS}) GROUP BY 1) USING (request_id)"""
