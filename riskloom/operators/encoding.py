"""Label encoding and one-hot encoding for categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskloom import storage
from riskloom.functions.frames import (
    aggregate,
    assign,
    collect_bounded,
    unpivot_columns,
    create_local_dataframe,
)
from riskloom.functions.sql import ident, literal
from riskloom.operators.dictionary import CategoryLookup
from riskloom.operators.ordering import add_row_numbers
from riskloom.sources.sinks import read_table, write_table

NULL_CATEGORY = "nan"
MAX_INDICATOR_COLUMNS = 2000
_LEVELS_SCHEMA = "feature string, category string, code int"


@dataclass(frozen=True)
class _LevelEncoder:
    """Base encoder whose ``levels`` table maps each ``feature``'s categories to a zero-based ``code``."""

    columns: Sequence[str]
    levels: DataFrame

    def save(self, directory: str) -> None:
        write_table(self.levels, storage.join(directory, "levels.parquet"))
        storage.save_json(
            self.levels.sparkSession,
            storage.join(directory, "columns.json"),
            list(self.columns),
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        levels = read_table(
            spark, storage.join(directory, "levels.parquet"), _LEVELS_SCHEMA
        )
        return cls(
            storage.load_json(spark, storage.join(directory, "columns.json")), levels
        )

    @property
    def _code_columns(self) -> dict[str, str]:
        return {f"_code_{name}": name for name in self.columns}

    def _with_codes(self, frame: DataFrame) -> DataFrame:
        return CategoryLookup(self.levels, "code").look_up(frame, self._code_columns)


class LabelEncoder(_LevelEncoder):
    """Encodes categories as their index in code point order. Nulls are treated as the string 'nan'."""

    @classmethod
    def fit(cls, frame: DataFrame, columns: Sequence[str]) -> Self:
        return cls(
            columns, _find_levels(_fill_null_categories(frame, columns), columns)
        )

    def transform(self, frame: DataFrame) -> DataFrame:
        """Replace the fitted columns with their codes. Unseen categories become null."""
        encoded = self._with_codes(_fill_null_categories(frame, self.columns))
        return assign(
            encoded, {name: ident(code) for code, name in self._code_columns.items()}
        ).drop(*self._code_columns)


class OneHotEncoder(_LevelEncoder):
    """Encodes categories as 0/1 indicators. The null level sorts last; unseen values encode as all zeros."""

    @classmethod
    def fit(cls, frame: DataFrame, columns: Sequence[str]) -> Self:
        return cls(columns, _find_levels(frame, columns))

    def add_flags(self, frame: DataFrame) -> DataFrame:
        """Add the one-hot array ``<column>_flags`` and the active indicator's name, ``<column>_name``."""
        stat_exprs = {
            "levels": "count(*)",
            "null_code": "max(if(category IS NULL, code, NULL))",
        }
        level_stats = {
            feature: stats
            for feature, *stats in aggregate(
                self.levels, ["feature"], stat_exprs
            ).collect()
        }
        flag_exprs, name_exprs = {}, {}
        for code_column, name in self._code_columns.items():
            num_levels, null_code = level_stats.get(name, (0, None))
            code = f"int(if({ident(name)} IS NULL, {literal(null_code)}, {ident(code_column)}))"
            one_hot_expr = f"concat(array_repeat(0D, {code}), array(1D), array_repeat(0D, {num_levels - 1} - {code}))"
            flag_exprs[f"{name}_flags"] = (
                f"coalesce({one_hot_expr}, array_repeat(0D, {num_levels}))"
            )
            name_exprs[f"{name}_name"] = (
                f"if({code} IS NULL, NULL, concat({literal(name + '_')}, {_category_expr(name)}))"
            )
        return assign(self._with_codes(frame), flag_exprs | name_exprs).drop(
            *self._code_columns
        )

    def transform(self, frame: DataFrame) -> DataFrame:
        """Replace each fitted column with one ``<column>_<value>`` column per level, for flat-file output."""
        levels = collect_bounded(
            self.levels, MAX_INDICATOR_COLUMNS, "indicator columns; use add_flags"
        )
        indicators = {}
        for feature, category, _ in sorted(
            levels, key=lambda level: (level.feature, level.code)
        ):
            name = f"{feature}_{NULL_CATEGORY if category is None else category}"
            # Avoid name collisions: Spark column names are case-insensitive, but 'tv' and 'TV' are distinct levels.
            while name.lower() in indicators:
                name += "_"
            indicators[name.lower()] = (
                name,
                f"double(string({ident(feature)}) <=> {literal(category)})",
            )
        return assign(frame, dict(indicators.values())).drop(*self.columns)


def fit_category_encoders(
    frame: DataFrame, label_coded: Sequence[str], one_hot: Sequence[str]
) -> tuple[LabelEncoder, OneHotEncoder]:
    """Fit a label encoder and a one-hot encoder on disjoint sets of columns in a single scan."""
    levels = _find_levels(
        _fill_null_categories(frame, label_coded), [*label_coded, *one_hot]
    )
    is_label_coded = levels["feature"].isin(list(label_coded))
    return LabelEncoder(label_coded, levels.filter(is_label_coded)), OneHotEncoder(
        one_hot, levels.filter(~is_label_coded)
    )


def _category_expr(column: str) -> str:
    return f"coalesce(string({ident(column)}), {literal(NULL_CATEGORY)})"


def _fill_null_categories(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    return assign(frame, {name: _category_expr(name) for name in columns})


def _find_levels(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not columns:
        return create_local_dataframe(frame.sparkSession, [], _LEVELS_SCHEMA)
    categories = unpivot_columns(
        frame, columns, "string", names=("feature", "category")
    ).distinct()
    with_sort_key = assign(categories, {"_last": "category IS NULL"})
    return storage.materialize(
        add_row_numbers(
            with_sort_key, ["feature"], ["_last", "category"], "code", 0
        ).drop("_last")
    )
