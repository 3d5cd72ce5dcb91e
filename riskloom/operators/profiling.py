"""Column-level data profiling. The number of scans does not grow with the number of columns."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from riskloom.functions.frames import (
    aggregate,
    assign,
    unpivot_columns,
    project,
    create_local_dataframe,
)
from riskloom.functions.numbers import clip
from riskloom.functions.sql import ident, idents, literal, rows, struct
from riskloom.operators.ordering import add_row_numbers
from riskloom.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    approx_quantiles_expr,
)
from riskloom.schema import numeric_columns

# 2^14 registers give the HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14
_QUARTILE_COLUMNS = ("q25", "q50", "q75")
_SUMMARY_SCHEMA = (
    "column_name string, non_null_count bigint, unique_count bigint, top_value string, top_count bigint, "
    "mean_value double, std_value double, min_value double, q25 double, q50 double, q75 double, "
    "max_value double"
)
_OVERVIEW_SCHEMA = (
    "column_name string, column_no int, data_type string, is_numeric boolean, non_null_count bigint, "
    "null_count bigint, distinct_count bigint, columns_with_nulls int"
)


def build_table_overview(
    frame: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """Return each column's position, data type, and exact non-null, null and distinct counts.

    Pass the materialized result of :func:`compute_summary_statistics` as ``summary`` to avoid
    recounting the text columns.
    """
    counts = {}
    if summary is not None:
        counts = _collect_by_column(
            summary.select("column_name", "non_null_count", "unique_count").dropna()
        )
    numeric_cols = numeric_columns(frame)
    if remaining_cols := [name for name in frame.columns if name not in counts]:
        # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
        normalized = assign(
            frame, {name: f"{ident(name)} + 0" for name in numeric_cols}
        )
        count_exprs = {"present": "sum(row_count)", "different": "count(*)"}
        counts |= _collect_by_column(
            aggregate(
                _count_values(normalized, remaining_cols), ["column_name"], count_exprs
            )
        )

    row_count, records = frame.count(), []
    for position, (name, dtype) in enumerate(frame.dtypes, 1):
        non_nulls, distinct_count = counts.get(name, (0, 0))
        records.append(
            (
                name,
                position,
                dtype,
                name in numeric_cols,
                non_nulls,
                row_count - non_nulls,
                distinct_count,
            )
        )
    columns_with_nulls = sum(null_count > 0 for *_, null_count, _ in records)
    return create_local_dataframe(
        frame.sparkSession,
        [(*row, columns_with_nulls) for row in records],
        _OVERVIEW_SCHEMA,
    )


def compute_summary_statistics(frame: DataFrame) -> DataFrame:
    """Return one row per column: moments and exact quartiles if numeric, otherwise the most frequent value."""
    numeric_cols = numeric_columns(frame)
    text_cols = [name for name in frame.columns if name not in numeric_cols]
    summary = create_local_dataframe(frame.sparkSession, [], _SUMMARY_SCHEMA)
    for describe, columns in (
        (_describe_text, text_cols),
        (_describe_numbers, numeric_cols),
    ):
        if columns:
            summary = summary.unionByName(
                describe(frame, columns), allowMissingColumns=True
            )
    return summary


def _describe_text(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    placeholder_df = create_local_dataframe(
        frame.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, value string, row_count bigint",
    )
    counts = _count_values(frame, columns).union(placeholder_df)
    return aggregate(
        counts,
        ["column_name"],
        {
            "non_null_count": "sum(row_count)",
            "unique_count": "count(value)",
            "top_value": "min(struct(-row_count, value)).value",
            "top_count": "nullif(max(row_count), 0)",
        },
    )


def _describe_numbers(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    quartiles = exact_quantiles(frame, columns, QUARTILES)

    def build_stat_exprs(name: str) -> dict[str, str]:
        x = f"double({ident(name)})"
        named_quartiles = zip(
            _QUARTILE_COLUMNS, quartiles.get(name, [None] * 3), strict=True
        )
        return {
            "column_name": literal(name),
            "non_null_count": f"count({x})",
            "mean_value": f"avg({x})",
            "std_value": f"stddev_samp({x})",
            "min_value": f"min({x})",
            "max_value": f"max({x})",
        } | {column: f"double({literal(value)})" for column, value in named_quartiles}

    return frame.selectExpr(rows(map(build_stat_exprs, columns)))


def compute_approximate_summary(frame: DataFrame) -> DataFrame:
    """Compute counts, min/max, and approximate distinct counts and quartiles in one scan with bounded memory."""
    numeric_cols = numeric_columns(frame)

    def build_stat_exprs(name: str) -> dict[str, str]:
        x = ident(name)
        sketch = (
            f"hll_sketch_agg(if(isnotnull({x}), xxhash64({x}), NULL), {_SKETCH_BITS})"
        )
        quartiles = approx_quantiles_expr(x, QUARTILES)
        numeric_exprs = {
            "min_value": f"double(min({x}))",
            **{
                column: f"{quartiles}[{i}]"
                for i, column in enumerate(_QUARTILE_COLUMNS)
            },
            "max_value": f"double(max({x}))",
        }
        return {
            "column_name": literal(name),
            "non_null_count": f"count({x})",
            "distinct_estimate": f"least(hll_sketch_estimate({sketch}), count({x}))",
        } | (
            numeric_exprs
            if name in numeric_cols
            else dict.fromkeys(numeric_exprs, "double(NULL)")
        )

    return frame.selectExpr(rows(map(build_stat_exprs, frame.columns)))


def count_missing_values(frame: DataFrame) -> DataFrame:
    """Return the null count and percentage of each column that has nulls, ranked by descending count."""
    entries = ", ".join(
        struct({"lack": f"count({ident(name)}) - count(*)", "name": literal(name)})
        for name in frame.columns
    )
    totals = aggregate(
        frame, [], {"total": "count(*)", "entries": f"sort_array(array({entries}))"}
    )
    ranked = totals.selectExpr("total", "posexplode(entries) AS (place, entry)").filter(
        "entry.lack < 0"
    )
    return ranked.selectExpr(
        "entry.name AS column_name",
        "-entry.lack AS missing_count",
        "-100D * entry.lack / total AS missing_percentage",
        "place + 1 AS rank_no",
    )


def compute_value_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values and rank them by descending frequency, then by ascending value."""
    counts = _count_values(frame, columns)
    with_sort_key = counts.selectExpr(
        "column_name", "value AS category", "row_count", "-row_count AS _rarity"
    )
    return add_row_numbers(
        with_sort_key, ["column_name"], ["_rarity", "category"], "rank_no"
    ).drop("_rarity")


def compute_correlation_matrix(frame: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of numeric columns.

    Each pair uses the rows where both values are present. The correlation is null if either column
    is constant over those rows.
    """
    columns = numeric_columns(frame)
    if not columns:
        raise ValueError("The table has no numeric columns to correlate")
    pairs = list(combinations_with_replacement(columns, 2))
    x_indices, y_indices = (
        literal([columns.index(name) for name in side])
        for side in zip(*pairs, strict=True)
    )
    vectors = project(
        frame, [], {"numbers": f"cast(array({idents(columns)}) AS array<double>)"}
    )
    pair_values = project(
        assign(vectors, {"pair": f"explode(sequence(0, {len(pairs) - 1}))"}),
        ["pair"],
        {"x": f"numbers[{x_indices}[pair]]", "y": f"numbers[{y_indices}[pair]]"},
    ).dropna()
    placeholder_rows = [(i, None, None) for i in range(len(pairs))]
    placeholder_df = create_local_dataframe(
        frame.sparkSession, placeholder_rows, "pair int, x double, y double"
    )
    # Floating-point error can give a constant column a tiny positive variance, so detect constants with min/max.
    pearson = clip(
        "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))", -1.0, 1.0
    )
    coefficients = aggregate(
        pair_values.union(placeholder_df),
        ["pair"],
        {
            "pair_count": "count(x)",
            "correlation": f"if(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL)",
        },
    )
    names = f"{literal(pairs)}[pair]"
    full_matrix = assign(
        coefficients,
        {"names": f"explode(array_distinct(array({names}, reverse({names}))))"},
    )
    return full_matrix.selectExpr(
        "names[0] AS column_a", "names[1] AS column_b", "pair_count", "correlation"
    )


def _count_values(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = unpivot_columns(frame, columns, "string").filter("value IS NOT NULL")
    return aggregate(values, ["column_name", "value"], {"row_count": "count(*)"})


def _collect_by_column(column_stats: DataFrame) -> dict[str, list]:
    return {name: stats for name, *stats in column_stats.collect()}
