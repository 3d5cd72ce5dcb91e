"""DuckDB reference SQL for the feature queries."""

from riskloom.queries.shared_sql import (
    box_plot_stats,
    extract_date_parts,
    clip,
    format_each,
    parse_utc_timestamp,
)
from riskloom.schema import AGGREGATE_COLUMNS, RFMS_COLUMNS, ROLES

AMOUNT_AGGREGATES = """
    coalesce(sum(amount), 0) AS total_transaction_amount, avg(amount) AS avg_transaction_amount,
    count(amount) AS transaction_count, coalesce(stddev_samp(amount), 0) AS std_transaction_amount"""

CUSTOMER_AGGREGATES = f"SELECT customer_id, {AMOUNT_AGGREGATES} FROM payments WHERE customer_id IS NOT NULL GROUP BY 1"

PAYMENTS_WITH_AGGREGATES = (
    f"SELECT * FROM payments LEFT JOIN ({CUSTOMER_AGGREGATES}) USING (customer_id)"
)

ATTACH_AGGREGATES = f"""
    SELECT transaction_id, customer_id, amount, {", ".join(AGGREGATE_COLUMNS)} FROM ({PAYMENTS_WITH_AGGREGATES})"""

TEMPORAL_FEATURES = f"""
    SELECT transaction_id, {extract_date_parts("utc_time")}
    FROM (SELECT transaction_id, {parse_utc_timestamp("transaction_start_time")} AS utc_time FROM raw_transactions)"""

_LEVEL = "dense_rank() OVER (ORDER BY {0} NULLS LAST) AS {0}_level"
_ONE_HOT_FLAGS = (
    "[(level = {0}_level)::DOUBLE FOR level IN range(1, {0}_levels + 1)] AS {0}_flags"
)

ONE_HOT_ENCODE = f"""
    SELECT transaction_id, {format_each(_ONE_HOT_FLAGS, ROLES.one_hot)},
        {format_each("'{0}_' || coalesce({0}, 'nan') AS {0}_name", ROLES.one_hot)}
    FROM (
        SELECT *, {format_each("max({0}_level) OVER () AS {0}_levels", ROLES.one_hot)}
        FROM (SELECT *, {format_each(_LEVEL, ROLES.one_hot)} FROM payments))"""

_LABEL_CODE = "(dense_rank() OVER (ORDER BY coalesce({0}, 'nan')) - 1)::INT AS {0}"

LABEL_ENCODE = f"SELECT transaction_id, {format_each(_LABEL_CODE, ROLES.label_coded)} FROM payments"

_WINSORIZED = (
    clip("{0}", *(f"quantile_cont({{0}}::DOUBLE, {q}) OVER ()" for q in (0.01, 0.99)))
    + " AS {0}"
)
_STANDARD = """if(min({0}) OVER () = max({0}) OVER (), 0 * {0},
    ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER ()) AS {0}"""
_MINMAX = """if(min({0}) OVER () = max({0}) OVER (), 0 * {0},
    ({0} - min({0}) OVER ()) / (max({0}) OVER () - min({0}) OVER ())) AS {0}"""

WINSORIZE = (
    f"SELECT transaction_id, {format_each(_WINSORIZED, ROLES.numbers)} FROM payments"
)

STANDARD_SCALE = f"SELECT transaction_id, {format_each(_STANDARD, ROLES.numeric_features)} FROM ({PAYMENTS_WITH_AGGREGATES})"

MINMAX_SCALE = f"SELECT transaction_id, {format_each(_MINMAX, ROLES.numeric_features)} FROM ({PAYMENTS_WITH_AGGREGATES})"

CUSTOMER_RFMS = """
    SELECT customer_id,
        ((SELECT epoch_us(max(transaction_start_time)) FROM payments) - epoch_us(max(transaction_start_time)))
            // 86400000000 AS recency,
        count(*) AS frequency, coalesce(sum(amount), 0) AS monetary, avg(txn_value) AS severity
    FROM payments WHERE customer_id IS NOT NULL GROUP BY 1"""

NORMALIZE_RFMS = f"""
    SELECT customer_id, {format_each(_WINSORIZED, RFMS_COLUMNS)} FROM (
        SELECT customer_id, {format_each(_STANDARD, RFMS_COLUMNS)} FROM (
            SELECT customer_id, {format_each(_WINSORIZED, RFMS_COLUMNS)} FROM ({CUSTOMER_RFMS})))"""

_STAGES = f"""
    UNPIVOT (SELECT 'measured' AS stage, * FROM ({CUSTOMER_RFMS})
        UNION ALL SELECT 'normalized', * FROM ({NORMALIZE_RFMS}))
    ON {", ".join(RFMS_COLUMNS)} INTO NAME measure VALUE v"""

RFMS_BOX_STATISTICS = box_plot_stats(_STAGES, "stage, measure")

ATTACH_RFMS = f"""
    SELECT transaction_id, customer_id, fraud_result, {", ".join(RFMS_COLUMNS)}
    FROM payments LEFT JOIN ({NORMALIZE_RFMS}) USING (customer_id)"""

REFRESH_RFMS = f"""
    SELECT * FROM ({CUSTOMER_RFMS}) JOIN (
        SELECT customer_id,
            CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'untouched' END
                AS change_kind
        FROM (SELECT customer_id, recorded_at > max(recorded_at) OVER () - INTERVAL 168 HOUR AS is_new FROM payments)
        GROUP BY 1) USING (customer_id)"""
