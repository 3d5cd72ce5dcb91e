"""All-or-nothing type conversion: a column is cast only if every value converts successfully."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.functions.frames import assign, measure, project, create_local_dataframe
from riskloom.functions.numbers import integer_from_text, truncate_to_bigint
from riskloom.functions.sql import ident
from riskloom.functions.times import as_timestamp
from riskloom.schema import numeric_columns

_REPORT_SCHEMA = "column_name string, failed_count bigint, converted boolean, result_type string, converted_sum double"


class ConversionResult(NamedTuple):
    """The converted table with all input rows, and a report with one row per attempted column."""

    table: DataFrame
    report: DataFrame

    @property
    def achieved(self) -> dict[str, str]:
        """The new type of each successfully converted column."""
        return {
            row.column_name: row.result_type
            for row in self.report.collect()
            if row.converted
        }


def convert_types(df: DataFrame, target_types: Mapping[str, str]) -> ConversionResult:
    """Convert columns to the given Spark types, validating them all in one scan.

    Nulls never count as failures, and missing columns are skipped. The report's ``converted_sum`` is a
    control total for columns converted to a numeric type.
    """
    dtypes = dict(df.dtypes)
    cast_exprs = {
        name: _try_cast_expr(ident(name), dtypes[name], target)
        for name, target in target_types.items()
        if name in dtypes
    }
    cast_df = project(
        df, cast_exprs, {f"_new_{name}": expr for name, expr in cast_exprs.items()}
    )
    numeric_cols = numeric_columns(cast_df)

    def cast_stats_expr(name: str) -> str:
        cast_col = ident(f"_new_{name}")
        total = (
            f"coalesce(sum(double({cast_col})), 0D)"
            if f"_new_{name}" in numeric_cols
            else "NULL"
        )
        return f"struct(count_if({ident(name)} IS NOT NULL AND {cast_col} IS NULL), {total})"

    cast_stats = measure(cast_df, {name: cast_stats_expr(name) for name in cast_exprs})
    result_df = assign(
        df,
        {
            name: cast_exprs[name]
            for name, (failures, _) in cast_stats.items()
            if not failures
        },
    )
    result_dtypes = dict(result_df.dtypes)
    report = [
        (name, failures, not failures, result_dtypes[name], None if failures else total)
        for name, (failures, total) in cast_stats.items()
    ]
    return ConversionResult(
        result_df, create_local_dataframe(df.sparkSession, report, _REPORT_SCHEMA)
    )


def apply_types(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns already validated by :func:`convert_types`, without scanning them."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name in target_types}
    return assign(
        df,
        {
            name: _try_cast_expr(ident(name), dtype, target_types[name])
            for name, dtype in dtypes.items()
        },
    )


def _try_cast_expr(expr: str, source_type: str, target_type: str) -> str:
    """Return an expression that casts ``expr`` to ``target_type``, yielding null on failure."""
    if target_type == "timestamp":
        return as_timestamp(expr, source_type)
    if target_type == "bigint" and source_type == "string":
        return integer_from_text(expr)
    if target_type == "bigint" and source_type in ("float", "double"):
        return truncate_to_bigint(expr)
    return f"try_cast({expr} AS {target_type})"
