"""Aggregations for histograms, density curves and scatter plots.

Charts are drawn from counts on a grid, so they scale to billions of rows and include every row
without sampling.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from riskloom.functions.frames import (
    aggregate,
    assign,
    unpivot_columns,
    measure,
    project,
    create_local_dataframe,
)
from riskloom.functions.numbers import equal_width_bin
from riskloom.functions.sql import case, ident, literal, rows

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
GRID_CELLS = 20
MIN_DENSITY = 1e-30
# Kernel terms below this threshold cannot change a double that is at least MIN_DENSITY.
_NEGLIGIBLE_TERM = MIN_DENSITY * 2.0**-60


def compute_histogram(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count rows in equal-width bins between each column's min and max, including empty bins."""
    ranges = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (low, high) in _compute_ranges(df, columns).items()
        if low is not None
    }
    bin_exprs = {
        name: equal_width_bin(ident(name), *ranges.get(name, (None, None)), bins)
        for name in columns
    }
    binned_df = unpivot_columns(
        project(df, [], bin_exprs), columns, "int", names=("column_name", "bin_no")
    )
    observed_df = binned_df.filter("bin_no IS NOT NULL").selectExpr(
        "*", "1L AS row_count"
    )
    all_bins = create_local_dataframe(
        df.sparkSession,
        [(name, bin_no, 0) for name in ranges for bin_no in range(bins)],
        "column_name string, bin_no int, row_count bigint",
    )
    counts = aggregate(
        observed_df.union(all_bins),
        ["column_name", "bin_no"],
        {"row_count": "sum(row_count)"},
    )
    low = _column_lookup_expr({name: low for name, (low, _) in ranges.items()})
    width = _column_lookup_expr(
        {name: high - low for name, (low, high) in ranges.items()}
    )
    return counts.selectExpr(
        "column_name",
        "bin_no",
        f"{low} + (bin_no * {width}) / {bins} AS lower_edge",
        f"{low} + ((bin_no + 1) * {width}) / {bins} AS upper_edge",
        "row_count",
    )


def estimate_kernel_density(
    df: DataFrame, columns: Sequence[str], points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth for each non-constant column.

    Rows are first counted per distinct value. Each kernel is then evaluated only at the grid points
    close enough for it to affect the result.
    """
    column_stats = measure(
        df,
        {
            name: "array(min({0}), max({0}), stddev_samp({0}), count({0}))".format(
                ident(name)
            )
            for name in columns
        },
    )
    kde_params = {
        name: _compute_kde_params(*stats)
        for name, stats in column_stats.items()
        if stats[0] != stats[1]
    }
    low, width, bandwidth, height, radius = (
        _column_lookup_expr({name: params[key] for name, params in kde_params.items()})
        for key in ("low", "width", "bandwidth", "height", "reach")
    )
    last_index = points - 1
    x = f"{low} + (point_no * {width}) / {last_index}"

    values = unpivot_columns(df, columns, "double").filter(
        f"value IS NOT NULL AND {low} IS NOT NULL"
    )
    kernel_ranges = assign(
        aggregate(values, ["column_name", "value"], {"copies": "count(*)"}),
        {
            "first": f"int(greatest(ceil((value - {radius} - {low}) / {width} * {last_index}), 0))",
            "last": f"int(least(floor((value + {radius} - {low}) / {width} * {last_index}), {last_index}))",
        },
    ).filter("first <= last")
    terms = project(
        assign(kernel_ranges, {"point_no": "explode(sequence(first, last))"}),
        ["column_name", "point_no"],
        {"term": f"copies * {height} * exp(-pow(({x} - value) / {bandwidth}, 2) / 2)"},
    )
    all_points = create_local_dataframe(
        df.sparkSession,
        [(name, point_no, 0.0) for name in kde_params for point_no in range(points)],
        "column_name string, point_no int, term double",
    )
    sums = aggregate(
        terms.union(all_points), ["column_name", "point_no"], {"density": "sum(term)"}
    )
    density = f"if(density < {literal(MIN_DENSITY)}, 0D, density)"
    return project(sums, ["column_name", "point_no"], {"x": x, "density": density})


def _compute_kde_params(
    low: float, high: float, stddev: float, count: float
) -> dict[str, float]:
    bandwidth = stddev * count**-0.2
    peak = 1 / (bandwidth * math.sqrt(2 * math.pi))
    return {
        "low": low,
        "width": high - low,
        "bandwidth": bandwidth,
        "height": peak / count,
        "reach": bandwidth * math.sqrt(2 * max(math.log(peak / _NEGLIGIBLE_TERM), 0)),
    }


def add_grid_cells(
    df: DataFrame, columns: Sequence[str], cells: int = GRID_CELLS, slack: float = 0.0
) -> DataFrame:
    """Add ``<column>_cell``: the value's index on an equal-width grid between the column's min and max."""
    ranges = _compute_ranges(df, columns)
    return assign(
        df,
        {
            f"{name}_cell": equal_width_bin(ident(name), *ranges[name], cells, slack)
            for name in columns
        },
    )


def compute_pairwise_density(
    df: DataFrame, columns: Sequence[str], hue: str, cells: int = GRID_CELLS
) -> DataFrame:
    """Count rows per grid cell for every column pair and ``hue`` value in one shuffle."""
    pairs_df = add_grid_cells(df, columns, cells).selectExpr(
        ident(hue),
        rows(
            {
                "column_x": literal(x),
                "column_y": literal(y),
                "cell_x": ident(f"{x}_cell"),
                "cell_y": ident(f"{y}_cell"),
            }
            for x, y in combinations(columns, 2)
        ),
    )
    keys = ["column_x", "column_y", hue, "cell_x", "cell_y"]
    valid_df = pairs_df.filter(
        f"{ident(hue)} IS NOT NULL AND cell_x IS NOT NULL AND cell_y IS NOT NULL"
    )
    return aggregate(valid_df, keys, {"row_count": "count(*)"})


def _compute_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float | None]]:
    return measure(
        df,
        {
            name: "array(double(min({0})), double(max({0})))".format(ident(name))
            for name in columns
        },
    )


def _column_lookup_expr(values: Mapping[str, float]) -> str:
    """Return a CASE expression that maps a long-format row's ``column_name`` to its value, or null if absent."""
    branches = (
        (f"column_name = {literal(name)}", literal(value))
        for name, value in values.items()
    )
    return case(branches, "double(NULL)")
