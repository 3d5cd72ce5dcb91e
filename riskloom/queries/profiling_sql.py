"""DuckDB reference SQL for the profiling and reconciliation queries."""

from riskloom.plans.explore import CHARTED_CATEGORIES
from riskloom.queries.files_sql import READ_CSV_FILES
from riskloom.queries.shared_sql import (
    box_plot_stats,
    format_each,
    add_iqr_fences,
    union_selects,
)
from riskloom.schema import ROLES, SHEET_TRANSACTION_SCHEMA

_TEXT = [name for name, dtype in SHEET_TRANSACTION_SCHEMA.items() if dtype == "string"]
_NUMERIC = [name for name in SHEET_TRANSACTION_SCHEMA if name not in _TEXT]

_RAW_NUMBERS = union_selects(
    "SELECT transaction_id, '{0}' AS column_name, {0} AS v FROM raw_transactions WHERE v IS NOT NULL",
    ROLES.numbers,
)
_LEDGER_NUMBERS = union_selects(
    "SELECT transaction_id, product_category, '{0}' AS column_name, {0} AS v FROM payments WHERE v IS NOT NULL",
    ROLES.numbers,
)

_DESCRIBE_TEXT = """
    SELECT '{0}' AS column_name, coalesce(sum(n), 0)::BIGINT AS non_null_count, count(*) AS unique_count,
        first({0} ORDER BY n DESC, {0}) AS top_value, max(n) AS top_count
    FROM (SELECT {0}, count(*) AS n FROM raw_transactions WHERE {0} IS NOT NULL GROUP BY 1)"""
_DESCRIBE_NUMBERS = """
    SELECT '{0}' AS column_name, count(v) AS non_null_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
        min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
        quantile_cont(v, 0.75) AS q75, max(v) AS max_value
    FROM (SELECT {0}::DOUBLE AS v FROM raw_transactions)"""

SUMMARY_STATISTICS = f"""
    SELECT * FROM ({union_selects(_DESCRIBE_TEXT, _TEXT)})
    UNION ALL BY NAME SELECT * FROM ({union_selects(_DESCRIBE_NUMBERS, _NUMERIC)})"""

_COLUMN_COUNTS = union_selects(
    """SELECT '{0}' AS column_name, count({0}) AS non_null_count, count(*) - count({0}) AS null_count,
        count(DISTINCT {0}) AS distinct_count FROM raw_transactions""",
    SHEET_TRANSACTION_SCHEMA,
)

EXPLORE_RAW_JOB = f"""
    SELECT column_name, list_position({list(SHEET_TRANSACTION_SCHEMA)}, column_name) AS column_no,
        list_contains({_NUMERIC}, column_name) AS is_numeric, non_null_count, null_count, distinct_count,
        (count(*) FILTER (null_count > 0) OVER ())::INT AS columns_with_nulls
    FROM ({_COLUMN_COUNTS})"""

MISSING_VALUES = f"""
    SELECT column_name, null_count AS missing_count,
        100 * null_count / (null_count + non_null_count) AS missing_percentage,
        (row_number() OVER (ORDER BY null_count DESC, column_name))::INT AS rank_no
    FROM ({_COLUMN_COUNTS}) WHERE null_count > 0"""

VALUE_COUNTS = union_selects(
    """SELECT '{0}' AS column_name, {0} AS category, count(*) AS row_count,
        (row_number() OVER (ORDER BY count(*) DESC, {0}))::INT AS rank_no
    FROM raw_transactions WHERE {0} IS NOT NULL GROUP BY {0}""",
    CHARTED_CATEGORIES,
)

HISTOGRAM = f"""
    WITH numbers AS ({_RAW_NUMBERS}), ranges AS (
        SELECT column_name, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS lo, max(v) + margin AS hi
        FROM numbers GROUP BY 1
    ), counts AS (
        SELECT column_name, least(floor(30 * (v - lo) / (hi - lo)), 29) AS bin_no, count(*) AS n
        FROM numbers JOIN ranges USING (column_name) GROUP BY ALL)
    SELECT column_name, bin_no::INT AS bin_no, lo + (bin_no * (hi - lo)) / 30 AS lower_edge,
        lo + ((bin_no + 1) * (hi - lo)) / 30 AS upper_edge, coalesce(n, 0) AS row_count
    FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges) LEFT JOIN counts USING (column_name, bin_no)"""

KERNEL_DENSITY = f"""
    WITH numbers AS ({_RAW_NUMBERS}), points AS (
        SELECT column_name, h, point_no::INT AS point_no, lo + (point_no * (hi - lo)) / 199 AS x
        FROM (
            SELECT column_name, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h,
                unnest(range(200)) AS point_no
            FROM numbers GROUP BY 1 HAVING min(v) < max(v)))
    SELECT column_name, point_no, x, if(mean < 1e-30, 0, mean) AS density
    FROM (
        SELECT column_name, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS mean
        FROM points JOIN numbers USING (column_name) GROUP BY ALL)"""

CORRELATION_MATRIX = " UNION ALL ".join(
    f"""SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS pair_count,
        if(min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b}), corr({col_a}, {col_b}), NULL) AS correlation
    FROM raw_transactions WHERE {col_a} IS NOT NULL AND {col_b} IS NOT NULL"""
    for col_a in _NUMERIC
    for col_b in _NUMERIC
)

BOX_STATISTICS = box_plot_stats(_RAW_NUMBERS, "column_name")

GROUPED_BOX_STATISTICS = box_plot_stats(
    _LEDGER_NUMBERS, "product_category, column_name"
)

OUTLIER_ROWS = f"""
    SELECT transaction_id, column_name, if(v < low, 'low', 'high') AS side, v AS outlier_value,
        if(v < low, low, high) AS fence
    FROM ({add_iqr_fences(_RAW_NUMBERS, "column_name")}) WHERE v < low OR v > high"""

PAIRWISE_DENSITY = f"""
    WITH cells AS (
        SELECT *, min(v) OVER whole AS lo, max(v) OVER whole AS hi,
            if(lo = hi, 0, least(floor(20 * (v - lo) / (hi - lo)), 19))::INT AS cell,
            list_position({list(ROLES.numbers)}, column_name) AS place
        FROM ({_LEDGER_NUMBERS}) WINDOW whole AS (PARTITION BY column_name))
    SELECT x.column_name AS column_x, y.column_name AS column_y, product_category,
        x.cell AS cell_x, y.cell AS cell_y, count(*) AS row_count
    FROM cells x JOIN cells y USING (transaction_id, product_category)
    WHERE x.place < y.place GROUP BY ALL"""

_PER_ID = "SELECT transaction_id, count(*) AS n, sum(amount) AS amount, sum(txn_value) AS value"
_DIFFERS = "(s.{0} IS NULL) != (c.{0} IS NULL) OR abs(s.{0} - c.{0}) > 0.005"

RECONCILE_LOADS = f"""
    SELECT transaction_id, CASE
            WHEN c.n IS NULL THEN 'only_sheet' WHEN s.n IS NULL THEN 'only_csv' WHEN s.n != c.n THEN 'count_differs'
            WHEN {format_each(_DIFFERS, ("amount", "value"), " OR ")} THEN 'value_differs' END AS status,
        coalesce(s.n, 0) AS sheet_rows, coalesce(c.n, 0) AS csv_rows,
        s.amount AS sheet_amount, c.amount AS csv_amount, s.value AS sheet_value, c.value AS csv_value
    FROM ({_PER_ID} FROM raw_transactions GROUP BY 1) s
    FULL JOIN ({_PER_ID} FROM ({READ_CSV_FILES}) GROUP BY 1) c USING (transaction_id)
    WHERE transaction_id IS NOT NULL AND status IS NOT NULL"""

_TOTALS = """
    SELECT '{0}' AS column_name, s.n AS sheet_rows, c.n AS csv_rows, s.filled AS sheet_count,
        c.filled AS csv_count, s.total AS sheet_sum, c.total AS csv_sum, s.total - c.total AS sum_difference
    FROM (SELECT count(*) AS n, count({0}) AS filled, coalesce(fsum({0}), 0) AS total FROM raw_transactions) s
    POSITIONAL JOIN (SELECT count(*) AS n, count({0}) AS filled, coalesce(fsum({0}), 0) AS total FROM lines) c"""

RECONCILE_TOTALS = f"WITH lines AS ({READ_CSV_FILES}) {union_selects(_TOTALS, [*ROLES.numbers, ROLES.target])}"

_SPREADS = union_selects(_DESCRIBE_NUMBERS, ROLES.numbers)

RECONCILE_SUMMARIES = f"""
    SELECT column_name, 'sheet' AS load_name, * EXCLUDE (column_name) FROM ({_SPREADS})
    UNION ALL SELECT column_name, 'csv', * EXCLUDE (column_name)
    FROM (WITH raw_transactions AS ({READ_CSV_FILES}) {_SPREADS})"""
