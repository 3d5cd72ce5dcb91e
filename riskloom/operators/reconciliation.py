"""Reconcile two loads of the same transactions.

The loads are unioned and aggregated rather than joined. Duplicate keys on both sides therefore
cause no row explosion, and partial aggregation combines them before the single shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate, assign, project
from riskloom.functions.sql import any_of, case, ident, literal, rows
from riskloom.operators.profiling import compute_summary_statistics
from riskloom.storage import materialize

DEFAULT_TOLERANCE = 0.005

_SUMMARY_COLUMNS = (
    "non_null_count",
    "mean_value",
    "std_value",
    "min_value",
    "q25",
    "q50",
    "q75",
    "max_value",
)


def reconcile_rows(
    loads: Mapping[str, DataFrame],
    key: str,
    sum_columns: Mapping[str, str],
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the keys that differ between two named loads, with the mismatch type in ``status``.

    ``sum_columns`` maps an alias to each column to sum and compare. The output contains the sums as
    ``<load>_<alias>`` and the row counts as ``<load>_rows``. Rows with a null key are excluded.
    """
    left, right = loads
    agg_exprs = {
        f"{load}_rows": _load_aggregate_expr(load, "count(*)") for load in loads
    }
    for alias, column in sum_columns.items():
        agg_exprs |= {
            f"{load}_{alias}": _load_aggregate_expr(load, f"sum({ident(column)})")
            for load in loads
        }
    unioned = _union_loads(loads, [key, *sum_columns.values()]).filter(
        f"{ident(key)} IS NOT NULL"
    )

    def get_column_pair(alias: str) -> tuple[str, str]:
        return ident(f"{left}_{alias}"), ident(f"{right}_{alias}")

    left_count, right_count = get_column_pair("rows")
    value_mismatch = any_of(
        f"isnull({a}) != isnull({b}) OR abs({a} - {b}) > {literal(tolerance)}"
        for a, b in map(get_column_pair, sum_columns)
    )
    status = case(
        [
            (f"{right_count} = 0", literal(f"only_{left}")),
            (f"{left_count} = 0", literal(f"only_{right}")),
            (f"{left_count} != {right_count}", "'count_differs'"),
            (value_mismatch, "'value_differs'"),
        ]
    )
    comparison = assign(aggregate(unioned, [key], agg_exprs), {"status": status})
    return project(comparison.filter("status IS NOT NULL"), [key, "status", *agg_exprs])


def reconcile_totals(
    loads: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compare the row counts, non-null counts and sums of two named loads, returning one row per column."""

    def build_total_exprs(name: str) -> dict[str, str]:
        sums = {
            f"{load}_sum": f"coalesce({_load_aggregate_expr(load, f'sum(double({ident(name)}))')}, 0D)"
            for load in loads
        }
        return {
            "column_name": literal(name),
            **{
                f"{load}_rows": _load_aggregate_expr(load, "count(*)") for load in loads
            },
            **{
                f"{load}_count": _load_aggregate_expr(load, f"count({ident(name)})")
                for load in loads
            },
            **sums,
            "sum_difference": " - ".join(sums.values()),
        }

    return _union_loads(loads, columns).selectExpr(
        rows(map(build_total_exprs, columns))
    )


def reconcile_summaries(
    loads: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute the count, moments and exact quartiles of each numeric column in each of two named loads."""
    pairs = [(name, load) for name in columns for load in loads]
    load_exprs = {
        str(i): f"if(_load = {literal(load)}, {ident(name)}, NULL)"
        for i, (name, load) in enumerate(pairs)
    }
    # Exact quartiles take several scans, so materialize to avoid parsing the loads again on each one.
    summary = compute_summary_statistics(
        materialize(project(_union_loads(loads, columns), [], load_exprs))
    )
    pair_expr = f"{literal(pairs)}[int(column_name)]"
    return summary.selectExpr(
        f"{pair_expr}[0] AS column_name",
        f"{pair_expr}[1] AS load_name",
        *_SUMMARY_COLUMNS,
    )


def _union_loads(loads: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    left, right = (
        project(frame, columns, {"_load": literal(name)})
        for name, frame in loads.items()
    )
    return left.union(right)


def _load_aggregate_expr(load_name: str, agg_expr: str) -> str:
    return f"{agg_expr} FILTER (WHERE _load = {literal(load_name)})"
