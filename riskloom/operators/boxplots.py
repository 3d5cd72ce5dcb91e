"""Box plot statistics: quartiles, whiskers and outliers using Tukey's fences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate, assign, unpivot_columns, project
from riskloom.functions.sql import case, literal
from riskloom.operators.joins import join_lookup
from riskloom.operators.ordering import add_running_totals
from riskloom.operators.quantiles import QUARTILES, exact_quantiles
from riskloom.storage import materialize

_QUARTILE_COLUMNS = ("q1", "q2", "q3")
_LOW_FENCE = "(q1 - 1.5D * (q3 - q1))"
_HIGH_FENCE = "(q3 + 1.5D * (q3 - q1))"
_IS_OUTLIER = f"(value < {_LOW_FENCE} OR value > {_HIGH_FENCE})"


def compute_box_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot statistics for each column with at least one non-missing value."""
    return _aggregate_box_statistics(
        assign(_unpivot_with_quartiles(df, columns), {"copies": "1L"}), ["column_name"]
    )


def compute_grouped_box_statistics(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Compute box plot statistics for each column within each non-null group.

    Scales to any number and size of groups: rows are counted per distinct value, and the quartiles are
    derived from distributed running totals of those counts.
    """
    keys = [group_col, "column_name"]
    values = unpivot_columns(df, columns, "double", [group_col]).dropna()
    counts = aggregate(values, [*keys, "value"], {"copies": "count(*)"})
    ranked = add_running_totals(counts, keys, ["value"], ["copies"])

    def quartile_expr(probability: float) -> str:
        position = f"{literal(probability)} * (total_copies - 1)"
        lower = f"min(if(running_copies > floor({position}), value, NULL))"
        upper = f"min(if(running_copies > ceil({position}), value, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({position} % 1)"

    aggs = dict(zip(_QUARTILE_COLUMNS, map(quartile_expr, QUARTILES), strict=True))
    quartiles = materialize(aggregate(ranked, keys, aggs | {"different": "count(*)"}))
    return _aggregate_box_statistics(
        join_lookup(
            project(ranked, counts.columns), quartiles, keys, fact_count="different"
        ),
        keys,
    )


def find_outliers(df: DataFrame, columns: Sequence[str], key_col: str) -> DataFrame:
    """Return one row per outlier value, with its side (low or high) and the fence it crossed."""
    return project(
        _unpivot_with_quartiles(df, columns, [key_col]).filter(_IS_OUTLIER),
        [key_col, "column_name"],
        {
            "side": "if(value < q1, 'low', 'high')",
            "outlier_value": "value",
            "fence": f"if(value < q1, {_LOW_FENCE}, {_HIGH_FENCE})",
        },
    )


def _unpivot_with_quartiles(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    quartiles = exact_quantiles(df, columns, QUARTILES)

    def quartile_expr(index: int) -> str:
        branches = (
            (f"column_name = {literal(name)}", literal(stats[index]))
            for name, stats in quartiles.items()
        )
        return case(branches, "double(NULL)")

    values = unpivot_columns(df, columns, "double", keep).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
    return assign(
        values,
        {name: quartile_expr(index) for index, name in enumerate(_QUARTILE_COLUMNS)},
    )


def _aggregate_box_statistics(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(
        values,
        keys,
        {
            "value_count": "sum(copies)",
            **{name: f"max({name})" for name in _QUARTILE_COLUMNS},
            "whisker_low": f"min(if(value >= {_LOW_FENCE}, least(value, q1), q1))",
            "whisker_high": f"max(if(value <= {_HIGH_FENCE}, greatest(value, q3), q3))",
            "outlier_count": f"sum(if({_IS_OUTLIER}, copies, 0))",
        },
    )
