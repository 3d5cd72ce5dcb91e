"""Weight of evidence (WoE) and information value (IV) of categories and numeric intervals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom import storage
from riskloom.functions.frames import (
    aggregate,
    assign,
    collect_bounded,
    unpivot_columns,
    project,
    create_local_dataframe,
)
from riskloom.functions.sql import all_of, case, ident, literal
from riskloom.operators.binning import (
    BINS_SCHEMA,
    MAX_BINS,
    count_classes,
    fit_supervised_bins,
    add_class_indicators,
)
from riskloom.operators.dictionary import CategoryLookup
from riskloom.operators.ordering import add_row_numbers
from riskloom.operators.scaling import Scaler
from riskloom.schema import numeric_columns
from riskloom.sources.sinks import write_table

# The only smoothing applied. It gives single-class bins a large but finite WoE.
EPSILON = 1e-9
UNSEEN_MODES = ("default", "error")
BIN_COLUMNS = (
    "feature",
    "bin_no",
    "category",
    "lower_bound",
    "upper_bound",
    "good",
    "bad",
    "woe",
)

_MAX_INTERVALS = 10_000
_UNSEEN_IN_MESSAGE = 20


def add_woe(bins_df: DataFrame, population_df: DataFrame) -> DataFrame:
    """Add ``woe`` and ``iv``, based on each bin's share of the population's ``good`` and ``bad`` counts."""
    epsilon = literal(EPSILON)
    totals = population_df.selectExpr(
        "struct(sum(good) AS good, sum(bad) AS bad)"
    ).scalar()
    good_share = f"good / (_totals.good + {epsilon})"
    bad_share = f"bad / (_totals.bad + {epsilon})"
    woe = f"ln(({good_share} + {epsilon}) / ({bad_share} + {epsilon}))"
    woe_df = assign(
        bins_df.withColumn("_totals", totals),
        {"woe": woe, "iv": f"({good_share} - {bad_share}) * {woe}"},
    )
    return woe_df.drop("_totals")


def compute_woe_iv(frame: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute WoE and IV for every category. Rows with a null category count only towards the totals."""
    indicators_df = add_class_indicators(frame, target)
    return add_woe(_count_classes_by_category([indicators_df], columns), indicators_df)


def rank_by_information_value(bins_df: DataFrame) -> DataFrame:
    """Rank features by descending total IV, compared at nine decimal places, breaking ties by name."""
    features_df = aggregate(
        bins_df,
        ["feature"],
        {"bin_count": "int(count(*))", "information_value": "sum(iv)"},
    )
    entry_expr = "struct(-round(information_value, 9) AS weakness, feature, bin_count, information_value)"
    ranked_df = features_df.selectExpr(
        f"posexplode(sort_array(collect_list({entry_expr}))) AS (place, entry)"
    )
    return ranked_df.selectExpr(
        "entry.feature",
        "entry.bin_count",
        "entry.information_value",
        "place + 1 AS rank_no",
    )


@dataclass(frozen=True)
class WoeEncoder:
    """Encodes features as their weight of evidence, using supervised binning for numeric features.

    Nulls encode as 0, as do categories unseen during fitting unless ``on_unseen`` is
    ``'error'``. Fitting returns a copy that holds the ``bins`` table.
    """

    categorical: Sequence[str] = ()
    numeric: Sequence[str] = ()
    max_bins: int = MAX_BINS
    on_unseen: str = "default"
    bins: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.on_unseen not in UNSEEN_MODES:
            raise ValueError(
                f"Unknown mode {self.on_unseen!r} for unseen categories; use one of {UNSEEN_MODES}"
            )

    @classmethod
    def for_columns(
        cls, frame: DataFrame, columns: Sequence[str], **settings
    ) -> "WoeEncoder":
        """Create an unfitted encoder, classifying columns as numeric or categorical from the schema."""
        numeric = [name for name in columns if name in numeric_columns(frame)]
        return cls(
            [name for name in columns if name not in numeric], numeric, **settings
        )

    def fit(self, frame: DataFrame, target: str) -> "WoeEncoder":
        """Fit on the labelled rows of a DataFrame."""
        return self.fit_counted([add_class_indicators(frame, target)])

    def fit_counted(self, tables: Sequence[DataFrame]) -> "WoeEncoder":
        """Fit on tables with ``good`` and ``bad`` counts. The first table must cover the whole population."""
        bins_df = create_local_dataframe(
            tables[0].sparkSession, [], f"{BINS_SCHEMA}, category string"
        )
        if self.categorical:
            bins_df = bins_df.unionByName(
                _count_classes_by_category(tables, self.categorical),
                allowMissingColumns=True,
            )
        if self.numeric:
            bins_df = bins_df.unionByName(
                fit_supervised_bins(tables, self.numeric, self.max_bins),
                allowMissingColumns=True,
            )
        return replace(self, bins=storage.materialize(add_woe(bins_df, tables[0])))

    def transform(self, frame: DataFrame, suffix: str = "") -> DataFrame:
        """Encode the fitted columns present in ``frame``, overwriting them unless ``suffix`` is given."""
        if self.on_unseen == "error":
            self._refuse_unseen(frame)
        lookup_columns = {
            f"_woe_{name}": name for name in self.categorical if name in frame.columns
        }
        woe_exprs = {
            name: f"coalesce({ident(output)}, 0D)"
            for output, name in lookup_columns.items()
        }
        woe_exprs |= {
            name: self._interval_woe(name)
            for name in self.numeric
            if name in frame.columns
        }
        woe_df = self._categories.look_up(frame, lookup_columns)
        return assign(
            woe_df, {name + suffix: woe for name, woe in woe_exprs.items()}
        ).drop(*lookup_columns)

    def unseen(
        self,
        frame: DataFrame,
        aggregations: Mapping[str, str] | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the categories that have no fitted bin, with ``aggregations`` over the ``keep`` columns."""
        present_columns = [name for name in self.categorical if name in frame.columns]
        long_df = unpivot_columns(
            frame, present_columns, "string", keep, ("feature", "category")
        ).filter("category IS NOT NULL")
        categories_df = aggregate(
            long_df, ["feature", "category"], aggregations or {"row_count": "count(*)"}
        )
        return categories_df.join(
            self._fitted_bins, ["feature", "category"], "left_anti"
        )

    def describe(self) -> DataFrame:
        """Return the fitted bins, with each feature's categories numbered in code point order."""
        categories_df = self._fitted_bins.filter("category IS NOT NULL").drop("bin_no")
        numbered_df = add_row_numbers(
            categories_df, ["feature"], ["category"], "bin_no"
        )
        return project(
            numbered_df.unionByName(self._fitted_bins.filter("category IS NULL")),
            BIN_COLUMNS,
        )

    def numbering(self) -> "WoeEncoder":
        """Return an encoder that outputs each value's 1-based bin number instead of its WoE."""
        numbered_df = add_row_numbers(
            self._fitted_bins, ["feature"], ["bin_no", "category"], "_number"
        )
        return replace(
            self, bins=assign(numbered_df, {"woe": "double(_number)"}).drop("_number")
        )

    def after_scaling(self, scaler: Scaler) -> "WoeEncoder":
        """Return a copy with rescaled bin bounds, for input already transformed by ``scaler``."""

        def scale_bound(bound: str) -> str:
            return case(
                (f"feature = {literal(name)}", scaler[name].expression(bound))
                for name in self.numeric
            )

        bound_exprs = {
            bound: f"double({scale_bound(bound)})"
            for bound in ("lower_bound", "upper_bound")
        }
        return replace(self, bins=assign(self._fitted_bins, bound_exprs))

    def save(self, folder: str) -> None:
        write_table(self._fitted_bins, storage.join(folder, "bins.parquet"))
        settings = {
            name: getattr(self, name)
            for name in ("categorical", "numeric", "max_bins", "on_unseen")
        }
        storage.save_json(
            self.bins.sparkSession, storage.join(folder, "settings.json"), settings
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WoeEncoder":
        settings = storage.load_json(spark, storage.join(folder, "settings.json"))
        return cls(
            **settings, bins=spark.read.parquet(storage.join(folder, "bins.parquet"))
        )

    @property
    def _fitted_bins(self) -> DataFrame:
        if self.bins is None:
            raise ValueError("The encoder must be fitted or loaded before it is used")
        return self.bins

    @cached_property
    def _categories(self) -> CategoryLookup:
        return CategoryLookup(self._fitted_bins, "woe")

    @cached_property
    def _intervals(self) -> list[Row]:
        numeric_bins_df = self._fitted_bins.filter(
            f"array_contains({literal(list(self.numeric))}, feature)"
        )
        return sorted(
            collect_bounded(numeric_bins_df, _MAX_INTERVALS, "numeric bins"),
            key=lambda row: row.bin_no,
        )

    def _interval_woe(self, feature: str) -> str:
        def build_predicate(interval: Row) -> str:
            bounds = ((">", interval.lower_bound), ("<=", interval.upper_bound))
            conditions = [
                f"{ident(feature)} {op} {literal(bound)}"
                for op, bound in bounds
                if bound is not None
            ]
            return all_of(conditions or [f"{ident(feature)} IS NOT NULL"])

        feature_intervals = [
            interval for interval in self._intervals if interval.feature == feature
        ]
        return case(
            (
                (build_predicate(interval), literal(interval.woe))
                for interval in feature_intervals
            ),
            "0D",
        )

    def _refuse_unseen(self, frame: DataFrame) -> None:
        if not set(self.categorical) & set(frame.columns):
            return
        unseen_by_feature = {}
        for row in (
            self.unseen(frame).orderBy("feature", "category").take(_UNSEEN_IN_MESSAGE)
        ):
            unseen_by_feature.setdefault(row.feature, []).append(row.category)
        if unseen_by_feature:
            raise ValueError(
                f"Unseen categories (at most {_UNSEEN_IN_MESSAGE} are shown): {unseen_by_feature}"
            )


def _count_classes_by_category(
    tables: Sequence[DataFrame], columns: Sequence[str]
) -> DataFrame:
    return count_classes(tables, columns, "string").withColumnRenamed(
        "value", "category"
    )
