"""DuckDB reference SQL for the cleaning queries."""

from riskloom.operators.cleaning import RULES
from riskloom.queries.cleaning import INTEGER_CANDIDATE_COLUMNS
from riskloom.queries.shared_sql import (
    format_each,
    parse_utc_timestamp,
    normalize_category,
    strip_whitespace,
)
from riskloom.schema import SHEET_TRANSACTION_SCHEMA

_MODE = """coalesce({0}, (
    SELECT {0} FROM raw_transactions WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {0}"""

_IMPUTED = f"""
    SELECT * EXCLUDE (unnamed_16, unnamed_17) REPLACE (
        {format_each(_MODE, ("account_id", "country_code", "provider_id"))},
        coalesce(txn_value, (SELECT avg(txn_value) FROM raw_transactions)) AS txn_value,
        coalesce(pricing_strategy, (SELECT median(pricing_strategy) FROM raw_transactions)) AS pricing_strategy)
    FROM raw_transactions"""

_STANDARDIZED_CATEGORY_COLUMNS = format_each(
    normalize_category("{0}") + " AS {0}", RULES.categories
)
_PARSED_TIMESTAMP = parse_utc_timestamp("transaction_start_time")

DROP_INCOMPLETE_ROWS = """
    SELECT * EXCLUDE (unnamed_16, unnamed_17) FROM raw_transactions
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL
        AND transaction_start_time IS NOT NULL AND fraud_result IS NOT NULL"""

IMPUTE_MISSING = f"""
    SELECT transaction_id, account_id, country_code, provider_id,
        coalesce(product_category, 'missing_value') AS product_category,
        coalesce(amount, 0) AS amount, txn_value, pricing_strategy
    FROM ({_IMPUTED})"""

REMOVE_DUPLICATES = "SELECT *, count(*) AS copies FROM raw_transactions GROUP BY ALL"

_INTEGER_EXPRS = {
    "string": f"if(regexp_full_match({strip_whitespace('{0}')}, '[+-]?[0-9]+'), {strip_whitespace('{0}')}, NULL)",
    "double": "trunc({0})",
}

CONVERT_TYPES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) - count(whole) AS failed_count,
        failed_count = 0 AS converted, if(converted, 'bigint', '{data_type}') AS result_type,
        if(converted, coalesce(sum(whole), 0)::DOUBLE, NULL) AS converted_sum
    FROM (SELECT {name}, try_cast({format_each(_INTEGER_EXPRS[data_type], [name])} AS BIGINT) AS whole FROM raw_transactions)"""
    for name, data_type in SHEET_TRANSACTION_SCHEMA.items()
    if name in INTEGER_CANDIDATE_COLUMNS
)

PARSE_TIMESTAMPS = f"""
    SELECT transaction_id, transaction_start_time AS time_text, {_PARSED_TIMESTAMP} AS utc_time,
        utc_time + INTERVAL 3 HOUR AS local_time
    FROM raw_transactions WHERE utc_time IS NOT NULL"""

STANDARDIZE_CATEGORIES = (
    f"SELECT transaction_id, {_STANDARDIZED_CATEGORY_COLUMNS} FROM raw_transactions"
)

PREPROCESS_JOB = f"""
    SELECT * REPLACE (
        {_STANDARDIZED_CATEGORY_COLUMNS}, {_PARSED_TIMESTAMP} AS transaction_start_time, trunc(country_code)::BIGINT::VARCHAR AS country_code)
    FROM (SELECT DISTINCT * FROM ({_IMPUTED})) WHERE {_PARSED_TIMESTAMP} IS NOT NULL"""

_IS_IMPUTABLE = "{0} IS NULL AND (SELECT count({0}) FROM raw_transactions) > 0"

CLEANING_AUDIT = f"""
    WITH counts AS (
        SELECT (SELECT count(*) FROM raw_transactions) AS loaded,
            (SELECT count(*) FROM raw_transactions WHERE {format_each(_IS_IMPUTABLE, RULES.fills, " OR ")}) AS filled,
            count(*) AS different, count({_PARSED_TIMESTAMP}) AS timed,
            count({_PARSED_TIMESTAMP}) FILTER ({format_each("{0} != " + normalize_category("{0}"), RULES.categories, " OR ")}) AS changed
        FROM (SELECT DISTINCT * FROM ({_IMPUTED})))
    SELECT 1 AS stage_no, 'fill' AS stage_name, loaded AS rows_in, loaded AS rows_out, filled AS rows_affected
    FROM counts
    UNION ALL SELECT 2, 'deduplicate', loaded, different, loaded - different FROM counts
    UNION ALL SELECT 3, 'parse_time', different, timed, different - timed FROM counts
    UNION ALL SELECT 4, 'standardize', timed, timed, changed FROM counts"""
