"""DuckDB SQL fragments shared by multiple queries."""

from collections.abc import Iterable

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_ISO_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.replace("{0}", name) for name in names)


def union_selects(template: str, names: Iterable[str]) -> str:
    """Render one SELECT per name and combine them with UNION ALL."""
    return format_each(f"({template})", names, " UNION ALL ")


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def normalize_category(expr: str) -> str:
    return f"upper({strip_whitespace(expr)})"


def parse_utc_timestamp(expr: str) -> str:
    """Build an expression that parses an ISO 8601 string to a UTC timestamp, or null if invalid."""
    stripped = strip_whitespace(expr)
    offset = f"regexp_extract({stripped}, '([+-][0-9]{{2}}):([0-9]{{2}})$', ['hours', 'minutes'])"
    offset_minutes = f"try_cast({offset}.hours AS INT) * 60 + try_cast({offset}.hours[1] || {offset}.minutes AS INT)"
    naive_timestamp = f"try_cast(regexp_replace({stripped}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') AS TIMESTAMP)"
    return f"if(regexp_full_match({stripped}, '{_ISO_TIMESTAMP_PATTERN}'), {naive_timestamp} - to_minutes(coalesce({offset_minutes}, 0)), NULL)"


def to_local_time(utc_timestamp: str) -> str:
    """Build an expression that converts a UTC timestamp to Addis Ababa time (UTC+3, no DST)."""
    return f"({utc_timestamp} + INTERVAL 3 HOUR)"


def extract_date_parts(utc_timestamp: str) -> str:
    return format_each(
        f"{{0}}({to_local_time(utc_timestamp)})::INT AS transaction_{{0}}",
        ("hour", "day", "month", "year"),
    )


def clip(expr: str, lower: str, upper: str) -> str:
    return f"CASE WHEN {expr} < {lower} THEN {lower} WHEN {expr} > {upper} THEN {upper} ELSE {expr} END"


CLASSIFICATION_METRICS = """
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""


def auc(relation: str) -> str:
    """Build a subquery for the ROC AUC (Mann-Whitney) of a relation with ``score`` and ``fraud_result``."""
    return f"""(
        SELECT (sum(mid_rank * fraud_result) - sum(fraud_result) * (sum(fraud_result) + 1) / 2)
            / nullif(sum(fraud_result) * sum(1 - fraud_result), 0)
        FROM (
            SELECT fraud_result, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
            FROM {relation} WHERE score IS NOT NULL AND fraud_result IS NOT NULL))"""


def add_iqr_fences(source_query: str, group_keys: str) -> str:
    """Build a query that adds the per-group quartiles and IQR fences of ``v`` to each row."""
    return f"""
        SELECT * FROM ({source_query}) JOIN (
            SELECT {group_keys}, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
                q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
            FROM ({source_query}) GROUP BY {group_keys}) USING ({group_keys})"""


def box_plot_stats(source_query: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, count(*) AS value_count, q1, q2, q3,
            least(min(v) FILTER (v >= low), q1) AS whisker_low,
            greatest(max(v) FILTER (v <= high), q3) AS whisker_high,
            count(*) FILTER (v < low OR v > high) AS outlier_count
        FROM ({add_iqr_fences(source_query, group_keys)}) GROUP BY {group_keys}, q1, q2, q3"""
