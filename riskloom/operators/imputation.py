"""Missing value imputation: fit fill values on one DataFrame and apply them to any other."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom import storage
from riskloom.concurrency import run_concurrently
from riskloom.functions.frames import assign, measure
from riskloom.functions.sql import any_of, ident, literal
from riskloom.operators.quantiles import exact_quantiles
from riskloom.schema import numeric_columns

# Fill values for the constant strategy.
MISSING_NUMBER = 0
MISSING_TEXT = "missing_value"


@dataclass(frozen=True)
class Imputer:
    """Replaces nulls with a per-column fill value."""

    values: Mapping[str, object]

    def transform(self, frame: DataFrame) -> DataFrame:
        """Fill nulls in the fitted columns present in ``frame``. Empty strings are not treated as missing."""
        fill_values = {
            name: value for name, value in self.values.items() if name in frame.columns
        }
        return assign(
            frame,
            {
                name: f"coalesce({ident(name)}, {literal(value)})"
                for name, value in fill_values.items()
            },
        )

    def fills_row(self) -> str:
        """Return a SQL predicate matching the rows that :meth:`transform` would change."""
        return any_of(f"{ident(name)} IS NULL" for name in self.values)

    def save(self, spark: SparkSession, path: str) -> None:
        storage.save_json(spark, path, dict(self.values))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Imputer":
        return cls(storage.load_json(spark, path))


def medians(
    frame: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, float]:
    """Compute the exact median of each column, omitting columns with no values."""
    return {
        name: quantiles[0]
        for name, quantiles in exact_quantiles(frame, columns, [0.5], weight).items()
    }


def _compute_means(frame: DataFrame, columns: Sequence[str]) -> dict:
    return measure(frame, {name: f"avg(double({ident(name)}))" for name in columns})


def _compute_modes(frame: DataFrame, columns: Sequence[str]) -> dict:
    """Compute the mode of each column, choosing the smallest value on ties.

    Unlike Spark's ``mode``, this does not require a single task to hold all of a column's values.
    """
    identifiers = list(map(ident, columns))
    counts = frame.groupingSets([[name] for name in identifiers], *identifiers).agg(
        expr("count(*) AS _rows")
    )
    mode_exprs = {
        column: f"(min(struct(-_rows, {name} AS value)) FILTER (WHERE {name} IS NOT NULL)).value"
        for column, name in zip(columns, identifiers, strict=True)
    }
    return measure(counts, mode_exprs)


def _get_constant_fills(frame: DataFrame, columns: Sequence[str]) -> dict:
    numeric_cols = numeric_columns(frame)
    return {
        name: MISSING_NUMBER if name in numeric_cols else MISSING_TEXT
        for name in columns
    }


STRATEGIES = {
    "mean": _compute_means,
    "median": medians,
    "most_frequent": _compute_modes,
    "constant": _get_constant_fills,
}
_NUMERIC_STRATEGIES = ("mean", "median")


def fit_imputer(frame: DataFrame, strategies: Mapping[str, str]) -> Imputer:
    """Compute each column's fill value using one of the :data:`STRATEGIES`.

    Columns with the same strategy are scanned together. A column is skipped if it is absent, has
    no values to fit on, or is non-numeric when the strategy requires numeric input.
    """
    numeric_cols = numeric_columns(frame)
    columns_by_strategy = {}
    for name, strategy in strategies.items():
        if strategy not in STRATEGIES:
            raise ValueError(
                f"Unknown fill strategy {strategy!r}; use one of {tuple(STRATEGIES)}"
            )
        if name in (numeric_cols if strategy in _NUMERIC_STRATEGIES else frame.columns):
            columns_by_strategy.setdefault(strategy, []).append(name)
    fit_jobs = [
        partial(STRATEGIES[strategy], frame, columns)
        for strategy, columns in columns_by_strategy.items()
    ]
    results = run_concurrently(frame.sparkSession, fit_jobs)
    return Imputer(
        {
            name: value
            for values in results
            for name, value in values.items()
            if value is not None
        }
    )
