"""DuckDB SQL equivalents of the binning and weight-of-evidence (WoE) queries."""

from collections.abc import Sequence

from riskloom.queries.features_sql import PAYMENTS_WITH_AGGREGATES
from riskloom.queries.shared_sql import format_each, normalize_category, union_selects
from riskloom.schema import ROLES

_CLASS_COUNT_COLUMNS = "count(*) FILTER (fraud_result = 0) AS good, count(*) FILTER (fraud_result = 1) AS bad"


def _class_counts(columns: Sequence[str]) -> str:
    template = f"SELECT '{{0}}' AS feature, {{0}} AS v, {_CLASS_COUNT_COLUMNS} FROM labelled WHERE v IS NOT NULL GROUP BY v"
    return union_selects(template, columns)


def _gini_impurity(good_count: str, bad_count: str) -> str:
    return f"2 * ({good_count}) * ({bad_count}) / ({good_count} + {bad_count})"


def _build_split_cte(step: int) -> str:
    """Build the ``step_<n>`` CTE, which maps each distinct value to its bin after n splits."""
    gain = f"{_gini_impurity('g', 'b')} - {_gini_impurity('lg', 'lb')} - {_gini_impurity('g - lg', 'b - lb')}"
    return f"""step_{step} AS MATERIALIZED (
        SELECT feature, v, good, bad, bin_no + coalesce(v > cut, false)::INT AS bin_no
        FROM step_{step - 1} LEFT JOIN (
            SELECT feature, first(v ORDER BY round({gain}, 9) DESC, v) AS cut
            FROM (
                SELECT feature, v, sum(good) OVER so_far AS lg, sum(bad) OVER so_far AS lb,
                    sum(good) OVER whole AS g, sum(bad) OVER whole AS b
                FROM step_{step - 1}
                WINDOW whole AS (PARTITION BY feature, bin_no), so_far AS (PARTITION BY feature, bin_no ORDER BY v))
            WHERE g > 0 AND b > 0 AND lg + lb < g + b GROUP BY 1) USING (feature))"""


def _build_woe_fit_cte(source_query: str, numeric_features: Sequence[str]) -> str:
    """Build a WITH clause whose last CTE, ``bins``, holds the WoE bins fitted on the labelled source rows."""
    return f"""
        WITH labelled AS MATERIALIZED (SELECT * FROM ({source_query}) WHERE fraud_result IS NOT NULL),
        step_0 AS (SELECT *, 1 AS bin_no FROM ({_class_counts(numeric_features)})),
        {", ".join(map(_build_split_cte, range(1, 5)))},
        counted AS (
            SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY v))::INT AS bin_no, v AS category,
                NULL::DOUBLE AS lower_bound, NULL::DOUBLE AS upper_bound, good, bad
            FROM ({_class_counts(ROLES.categories)})
            UNION ALL
            SELECT feature, bin_no, NULL, (min(v) + lag(max(v)) OVER rising) / 2,
                (max(v) + lead(min(v)) OVER rising) / 2, sum(good)::BIGINT, sum(bad)::BIGINT
            FROM step_4 GROUP BY 1, 2 WINDOW rising AS (PARTITION BY feature ORDER BY bin_no)
        ), bins AS MATERIALIZED (
            SELECT *, ln((g + 1e-9) / (b + 1e-9)) AS woe, (g - b) * woe AS iv
            FROM (
                SELECT *, good / ((SELECT count(*) FROM labelled WHERE fraud_result = 0) + 1e-9) AS g,
                    bad / ((SELECT count(*) FROM labelled WHERE fraud_result = 1) + 1e-9) AS b
                FROM counted))"""


_LEDGER_FIT_CTE = _build_woe_fit_cte(PAYMENTS_WITH_AGGREGATES, ROLES.numeric_features)
_CATEGORY_WOE = (
    "coalesce((SELECT woe FROM bins WHERE feature = '{0}' AND category = p.{0}), 0)"
)
_INTERVAL_WOE = """coalesce((
    SELECT woe FROM bins WHERE feature = '{0}'
        AND p.{0} > coalesce(lower_bound, '-inf') AND p.{0} <= coalesce(upper_bound, 'inf')), 0) AS {0}"""

WOE_IV_TABLE = f"{_LEDGER_FIT_CTE} SELECT feature, category, good, bad, woe, iv FROM bins WHERE category IS NOT NULL"

SUPERVISED_BINS = f"""{_LEDGER_FIT_CTE}
    SELECT feature, bin_no, lower_bound, upper_bound, good, bad FROM bins WHERE category IS NULL"""

WOE_FIT = f"{_LEDGER_FIT_CTE} SELECT * EXCLUDE (g, b, iv) FROM bins"

INFORMATION_VALUE_RANKING = f"""{_LEDGER_FIT_CTE}
    SELECT feature, count(*)::INT AS bin_count, sum(iv) AS information_value,
        (row_number() OVER (ORDER BY round(sum(iv), 9) DESC, feature))::INT AS rank_no
    FROM bins GROUP BY 1"""

WOE_BINNING = f"""{_LEDGER_FIT_CTE}
    SELECT transaction_id, {format_each(_CATEGORY_WOE + " AS {0}", ROLES.categories)},
        {format_each(_INTERVAL_WOE, ROLES.numeric_features)}, fraud_result
    FROM ({PAYMENTS_WITH_AGGREGATES}) p"""

WOE_APPEND = f"""{_LEDGER_FIT_CTE}
    SELECT transaction_id, {", ".join(ROLES.categories)}, {format_each(_CATEGORY_WOE + " AS {0}_woe", ROLES.categories)}
    FROM payments p"""

_OUT_OF_TIME_SPLIT = """
    SELECT *, transaction_start_time < date_trunc('month', max(transaction_start_time) OVER ()) AS in_fit
    FROM payments"""

WOE_OUT_OF_TIME = f"""{_build_woe_fit_cte(f"SELECT * FROM ({_OUT_OF_TIME_SPLIT}) WHERE in_fit", ROLES.numbers)}
    SELECT transaction_id, in_fit, {format_each(_CATEGORY_WOE + " AS {0}", ROLES.categories)},
        {format_each(_INTERVAL_WOE, ROLES.numbers)}
    FROM ({_OUT_OF_TIME_SPLIT}) p"""

_OBSERVED_CATEGORIES = f"""
    SELECT '{{0}}' AS feature, {normalize_category("{0}")} AS category, count(*) AS payment_count,
        min(transaction_start_time) AS first_seen
    FROM payments WHERE {{0}} IS NOT NULL GROUP BY 2"""

UNSEEN_CATEGORIES = f"SELECT * FROM ({union_selects(_OBSERVED_CATEGORIES, ROLES.categories)}) ANTI JOIN model_bins USING (feature, category)"
