"""Category-to-value lookups for columns of any cardinality."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate, assign, unpivot_columns, project
from riskloom.functions.sql import ident, literal
from riskloom.operators.joins import join_lookup
from riskloom.storage import materialize

INLINE_ENTRIES = 500


@dataclass(frozen=True)
class CategoryLookup:
    """A lookup table with one row per ``feature`` and ``category``, and the name of its value column.

    Up to :data:`INLINE_ENTRIES` entries are inlined as literals in the query plan. A larger table stays
    distributed and is joined.
    """

    table: DataFrame
    value: str

    @property
    def _entries(self) -> DataFrame:
        return project(self.table, ["feature", "category", self.value]).filter(
            "category IS NOT NULL"
        )

    @cached_property
    def _inline(self) -> dict[str, dict] | None:
        entries = self._entries.take(INLINE_ENTRIES + 1)
        if len(entries) > INLINE_ENTRIES:
            return None
        by_feature = {}
        for feature, category, value in entries:
            by_feature.setdefault(feature, {})[category] = value
        return by_feature

    def look_up(self, df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
        """Add a lookup column for each ``{output: feature column}`` pair. Null or unknown categories yield null."""
        if not outputs or self._inline is not None:
            return assign(
                df,
                {
                    output_col: self._constant(feature)
                    for output_col, feature in outputs.items()
                },
            )
        # Count the categories of all features in one scan to find the hot keys and the entries actually used.
        values = unpivot_columns(
            df, sorted(set(outputs.values())), "string", names=("feature", "category")
        )
        category_counts = aggregate(
            values, ["feature", "category"], {"_rows": "count(*)"}
        )
        used_entries = materialize(
            category_counts.join(self._entries, ["feature", "category"], "left")
        )
        for output_col, feature in outputs.items():
            feature_entries = used_entries.filter(f"feature = {literal(feature)}")
            keyed_df = assign(df, {"_category": f"string({ident(feature)})"})
            lookup_df = project(
                feature_entries,
                ["_rows"],
                {"_category": "category", output_col: ident(self.value)},
            )
            df = join_lookup(
                keyed_df, lookup_df, ["_category"], fact_count="_rows"
            ).drop("_category")
        return df

    def _constant(self, feature: str) -> str:
        entries = self._inline.get(feature)
        lookup_expr = (
            f"try_element_at({literal(entries)}, string({ident(feature)}))"
            if entries
            else "NULL"
        )
        return f"cast({lookup_expr} AS {dict(self.table.dtypes)[self.value]})"
