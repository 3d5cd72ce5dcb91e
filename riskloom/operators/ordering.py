"""Running totals and ranks over groups that are too large for one task.

A standard window function processes an entire group in a single task. This module range-partitions
the rows first, evaluates the window within each partition, and then applies an offset to account
for the group's rows in other partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.frames import aggregate, assign, project, create_local_dataframe
from riskloom.functions.sql import ident, idents
from riskloom.schema import to_ddl
from riskloom.storage import materialize

# Python function and null-safe SQL template for merging two partial aggregates.
_MERGES = {
    "sum": (sum, "coalesce({0} + {1}, {0}, {1})"),
    "min": (min, "least({}, {})"),
    "max": (max, "greatest({}, {})"),
}


def add_running_totals(
    frame: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    peek: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<column>`` and the group total ``total_<column>``.

    ``columns`` must contain counts. Rows are accumulated in ascending order of the ``order`` columns,
    which must uniquely identify rows within a group. For each column in ``peek``, ``next_<column>``
    holds the next row's value, or null at the end of a group or partition.
    """
    range_partitioned = frame.repartitionByRange(*map(ident, [*groups, *order]))
    # Range boundaries come from a random sample, so materialize the partitions before reading them twice.
    partitioned = materialize(
        assign(range_partitioned, {"_slice": "spark_partition_id()"})
    )
    num_partitions = partitioned.rdd.getNumPartitions()

    partition_by = idents(["_slice", *groups])
    window_spec = f"PARTITION BY {partition_by} ORDER BY {idents(order)}"
    lead_exprs = {
        f"next_{name}": f"lead({ident(name)}) OVER ({window_spec})" for name in peek
    }
    sum_exprs = {}
    for name in columns:
        sum_prefix = (
            f"sum({ident(name)}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING"
        )
        sum_exprs[f"running_{name}"] = f"{sum_prefix} AND CURRENT ROW)"
        sum_exprs[f"total_{name}"] = f"{sum_prefix} AND UNBOUNDED FOLLOWING)"
    if num_partitions <= 1:
        return project(partitioned, frame.columns, lead_exprs | sum_exprs)

    # Repartition by ID, since hash partitioning would give some tasks several ranges and others none.
    windowed = assign(
        partitioned.repartitionById(num_partitions, "_slice"), lead_exprs | sum_exprs
    )
    # A struct join key matches even when a group column is null.
    join_key = {"_part": f"struct({partition_by})"}
    offsets = project(
        _compute_partition_offsets(partitioned, groups, columns),
        [f"_{name}" for name in sum_exprs],
        join_key,
    )
    joined = assign(windowed, join_key).join(broadcast(offsets), "_part", "left")
    adjusted_exprs = {
        name: f"{ident(name)} + coalesce({ident('_' + name)}, 0)" for name in sum_exprs
    }
    return project(joined, [*frame.columns, *lead_exprs], adjusted_exprs)


def _compute_partition_offsets(
    partitioned: DataFrame, groups: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each partition, compute its groups' sums over preceding partitions and over all other partitions.

    Only the first and last group in a partition can cross its boundaries, so at most two rows per
    partition are collected.
    """
    subtotals = aggregate(
        partitioned,
        ["_slice", *groups],
        {name: f"sum({ident(name)})" for name in columns},
    )
    entry = f"struct({idents([*groups, *columns])})"
    boundaries = aggregate(
        subtotals,
        ["_slice"],
        {"ends": f"array_distinct(array(min({entry}), max({entry})))"},
    )
    subtotals_by_group = {}
    for row in sorted(
        boundaries.selectExpr("_slice", "inline(ends)").collect(),
        key=itemgetter("_slice"),
    ):
        subtotals_by_group.setdefault(tuple(row[name] for name in groups), []).append(
            row
        )

    offset_rows = []
    for group, group_rows in subtotals_by_group.items():
        counts = np.array([[row[name] for name in columns] for row in group_rows])
        offsets = np.hstack(
            [counts.cumsum(axis=0) - counts, counts.sum(axis=0) - counts]
        ).tolist()
        offset_rows += [
            (row["_slice"], *group, *offset)
            for row, offset in zip(group_rows, offsets, strict=True)
        ]
    schema = dict(subtotals.dtypes[: 1 + len(groups)])
    schema |= {
        f"_{prefix}_{name}": "bigint"
        for prefix in ("running", "total")
        for name in columns
    }
    return create_local_dataframe(partitioned.sparkSession, offset_rows, to_ddl(schema))


def running_aggregates(
    frame: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    functions: Mapping[str, str],
) -> DataFrame:
    """Replace numeric columns with their cumulative ``sum``, ``min`` or ``max``, including the current row.

    The ``order`` columns must uniquely identify rows within a group, and the group columns must not
    contain nulls. Null values are skipped. Each partition receives one row of state accumulated from
    the preceding partitions.
    """
    range_partitioned = frame.repartitionByRange(*map(ident, [*groups, *order]))
    partitioned = materialize(
        assign(range_partitioned, {"_slice": "spark_partition_id()"})
    )
    keys = ["_slice", *groups]
    agg_exprs = {name: f"{func}({ident(name)})" for name, func in functions.items()}
    subtotals = aggregate(partitioned, keys, agg_exprs)
    tails = aggregate(
        subtotals, ["_slice"], {"tail": f"max(struct({idents([*keys, *functions])}))"}
    ).select("tail.*")

    carry_rows, state = [], {}
    for tail, next_tail in pairwise(sorted(tails.collect(), key=itemgetter("_slice"))):
        previous_state = (
            state if all(state.get(name) == tail[name] for name in groups) else {}
        )
        state = tail.asDict() | {"_slice": next_tail["_slice"]}
        for name, func in functions.items():
            non_null_values = [
                value
                for value in (previous_state.get(name), tail[name])
                if value is not None
            ]
            state[name] = _MERGES[func][0](non_null_values) if non_null_values else None
        carry_rows.append(tuple(state.values()))
    carry_df = create_local_dataframe(
        frame.sparkSession, carry_rows, to_ddl(dict(subtotals.dtypes))
    )
    carry_df = broadcast(
        project(carry_df, keys, {"_carry": f"struct({idents(functions)})"})
    )

    over_clause = f"OVER (PARTITION BY {idents(keys)} ORDER BY {idents(order)} ROWS UNBOUNDED PRECEDING)"
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "_slice"
    )
    windowed = assign(
        repartitioned,
        {name: f"{expr} {over_clause}" for name, expr in agg_exprs.items()},
    )
    merge_exprs = {
        name: _MERGES[func][1].format(ident(name), f"_carry.{ident(name)}")
        for name, func in functions.items()
    }
    return project(
        assign(windowed.join(carry_df, keys, "left"), merge_exprs), frame.columns
    )


def add_row_numbers(
    frame: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    output_column: str,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, in ascending order of the ``order`` columns."""
    numbered = add_running_totals(assign(frame, {"_row": "1"}), groups, order, ["_row"])
    return project(
        numbered, frame.columns, {output_column: f"int(running__row + {start - 1})"}
    )
