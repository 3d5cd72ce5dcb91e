"""Low-dimensional weighted points and their bounded-size grid summaries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate, assign, project
from riskloom.functions.sql import all_of, ident, literal
from riskloom.storage import materialize


class Cells(NamedTuple):
    """Per-cell statistics: weighted centroid, total weight, variance about the centroid, and label."""

    centroids: np.ndarray
    weights: np.ndarray
    variances: np.ndarray
    labels: np.ndarray


def nearest_centre_expr(
    columns: Sequence[str], centres: Mapping[int, Sequence[float]]
) -> str:
    """Build a SQL expression for the ID of the nearest centre, choosing the lowest ID on ties."""
    centre_ids = sorted(centres)
    distances = [
        " + ".join(
            f"pow({ident(name)} - {literal(x)}, 2)"
            for name, x in zip(columns, centres[centre_id], strict=True)
        )
        for centre_id in centre_ids
    ]
    distance_array = f"array({', '.join(distances)})"
    return f"int({literal(centre_ids)}[int(array_position({distance_array}, array_min({distance_array}))) - 1])"


@dataclass(frozen=True)
class Points:
    """Weighted points backed by the DataFrame rows with non-null coordinates and a positive weight."""

    frame: DataFrame
    columns: Sequence[str]
    weight: str

    @cached_property
    def complete(self) -> DataFrame:
        """The rows with non-null coordinates and a positive weight."""
        has_coordinates = all_of(f"{ident(name)} IS NOT NULL" for name in self.columns)
        return self.frame.filter(f"{has_coordinates} AND {ident(self.weight)} > 0")

    def materialized(self) -> "Points":
        """Return a copy with only the coordinate and weight columns, materialized for repeated scans."""
        return replace(
            self,
            frame=materialize(project(self.complete, [*self.columns, self.weight])),
        )

    def count_different(self, up_to: int) -> int:
        """Count distinct points, capped at ``up_to``."""
        return project(self.complete, self.columns).distinct().limit(up_to).count()

    def summarize(
        self, max_splits: int, labels_expr: str = "array(0)", depth: int = 8
    ) -> Cells:
        """Summarize each label's points on an adaptive grid that is finer where weight is concentrated.

        ``labels_expr`` is a SQL expression for a short array of each point's small integer labels.
        Spark aggregates each label's points on ``depth`` nested grids and picks the ``max_splits``
        cells where splitting reduces distortion the most, so each label gets at most
        ``max_splits * 2^dimensions`` cells.
        """
        parents = assign(
            self._parents(labels_expr, depth), {"priority": "-weight * pow(4, level)"}
        )
        ranked = assign(
            parents,
            {"rank": "row_number() OVER (PARTITION BY label ORDER BY priority, place)"},
        )

        leaves = {}
        for parent in sorted(
            ranked.filter(f"rank <= {max_splits}").collect(),
            key=lambda row: row.priority,
        ):
            label, level, cell_index = parent.label, parent.level, parent.place
            # Single-child cells were skipped, so the leaf replaced by this split may be a coarser ancestor.
            for shift in range(depth - level):
                leaves.pop(
                    (
                        label,
                        level + shift,
                        tuple(index >> shift for index in cell_index),
                    ),
                    None,
                )
            leaves |= {
                (label, level - 1, tuple(child_index)): sums
                for child_index, sums in parent.children
            }

        sums = np.array([leaves[key] for key in sorted(leaves)]).reshape(
            -1, len(self.columns) + 2
        )
        weights = sums[:, 0]
        centroids = sums[:, 2:] / sums[:, :1]
        variances = np.maximum(sums[:, 1] / weights - (centroids**2).sum(axis=1), 0)
        return Cells(
            centroids,
            weights,
            variances,
            np.array([key[0] for key in sorted(leaves)], int),
        )

    def _parents(self, labels_expr: str, depth: int) -> DataFrame:
        """Return every splittable grid cell with the weighted sums of its non-empty children."""
        coordinates = [ident(name) for name in self.columns]
        weight = f"double({ident(self.weight)})"
        labelled = assign(self.complete, {"label": f"explode({labels_expr})"})
        origin = ", ".join(f"double(min({x}))" for x in coordinates)
        extent = f"array_max(array({', '.join(f'max({x}) - min({x})' for x in coordinates)}))"
        bboxes = dict(
            aggregate(
                labelled,
                ["label"],
                {"box": f"array({origin}, nvl(nullif({extent}, 0), 1))"},
            ).collect()
        )
        bbox = (
            f"{literal([bboxes.get(label) for label in range(max(bboxes) + 1)])}[label]"
        )
        index_exprs = {
            f"at_{axis}": f"int(({x} - {bbox}[{axis}]) / {bbox}[{len(coordinates)}] * {2**depth - 1})"
            for axis, x in enumerate(coordinates)
        }
        moment_exprs = {
            "weight": weight,
            "squares": f"{weight} * ({' + '.join(f'{x} * {x}' for x in coordinates)})",
        }
        moment_exprs |= {
            f"sum_{axis}": f"{weight} * {x}" for axis, x in enumerate(coordinates)
        }
        sum_exprs = {name: f"sum({name})" for name in moment_exprs}

        binned = project(labelled, ["label"], index_exprs | moment_exprs)
        finest = assign(
            aggregate(binned, ["label", *index_exprs], sum_exprs),
            {"level": f"explode(sequence(0, {depth - 1}))"},
        )
        coarsened = assign(
            finest, {name: f"shiftright({name}, level)" for name in index_exprs}
        )
        children = project(
            aggregate(coarsened, ["label", "level", *index_exprs], sum_exprs),
            ["label", "weight"],
            {
                "level": "level + 1",
                "place": f"array({', '.join(f'shiftright({name}, 1)' for name in index_exprs)})",
                "child": f"struct(array({', '.join(index_exprs)}), array({', '.join(moment_exprs)}))",
            },
        )
        parents = aggregate(
            children,
            ["label", "level", "place"],
            {"weight": "sum(weight)", "children": "collect_list(child)"},
        )
        return parents.filter(f"size(children) > 1 OR level = {depth}")
