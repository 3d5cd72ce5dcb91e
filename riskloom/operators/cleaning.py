"""Cleaning steps that turn a manually maintained transaction spreadsheet into a typed table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate, assign
from riskloom.functions.numbers import format_integer_part
from riskloom.functions.sql import all_of, any_of, ident, literal, evaluate_once, rows
from riskloom.functions.text import normalize_category
from riskloom.functions.times import as_timestamp, calendar_parts, to_local_timestamp
from riskloom.operators.conversion import apply_types, convert_types
from riskloom.operators.imputation import Imputer, fit_imputer
from riskloom.schema import (
    LOCAL_TIME_ZONE,
    UNNAMED_COLUMNS,
    numeric_columns,
    require_columns,
)

DEFAULT_IMPUTE_STRATEGIES = {
    "account_id": "most_frequent",
    "country_code": "most_frequent",
    "provider_id": "most_frequent",
    "txn_value": "mean",
    "pricing_strategy": "median",
}


@dataclass(frozen=True)
class CleaningRules:
    """Per-column cleaning configuration. Only the ``time`` column is required in the input.

    Use ``time=None`` for a table without a timestamp. ``conversions`` maps columns to Spark types; a
    column is left unchanged if any of its values fails to convert.
    """

    junk: Sequence[str] = UNNAMED_COLUMNS
    fills: Mapping[str, str] = field(default_factory=DEFAULT_IMPUTE_STRATEGIES.copy)
    time: str | None = "transaction_start_time"
    codes: Sequence[str] = ("country_code",)
    categories: Sequence[str] = (
        "currency_code",
        "provider_id",
        "product_id",
        "product_category",
        "channel_id",
    )
    conversions: Mapping[str, str] = field(default_factory=dict)

    @property
    def times(self) -> list[str]:
        """The timestamp column as a list, empty if there is none."""
        return [] if self.time is None else [self.time]


RULES = CleaningRules()


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, so missing values have a single representation."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return assign(
        df,
        {name: f"if(isnan({ident(name)}), NULL, {ident(name)})" for name in float_cols},
    )


def drop_incomplete(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. The filter supports predicate pushdown."""
    require_columns(df, *required_cols)
    return df.filter(all_of(f"{ident(name)} IS NOT NULL" for name in required_cols))


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count occurrences in ``copies``. Duplicates are combined map-side before the shuffle."""
    return aggregate(df, df.columns, {"copies": "count(*)"})


def timestamp_expr(df: DataFrame, column: str) -> str:
    """Return an expression that parses a string or datetime column as a timestamp, or null if invalid."""
    require_columns(df, column)
    return as_timestamp(ident(column), dict(df.dtypes)[column])


def parse_timestamp_column(
    df: DataFrame, column: str, output_col: str | None = None
) -> DataFrame:
    """Parse a column as timestamps, in place or into ``output_col``, and drop rows without a valid one."""
    output_col = output_col or column
    return drop_incomplete(_with_parsed_timestamp(df, column, output_col), [output_col])


def add_date_parts(
    df: DataFrame, column: str, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Add the local hour, day, month and year. Rows with an invalid timestamp are kept and get nulls."""
    localized_df = assign(
        df, {"_local_time": to_local_timestamp(timestamp_expr(df, column), time_zone)}
    )
    return assign(localized_df, calendar_parts("_local_time")).drop("_local_time")


def cast_codes_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast codes that were loaded as numbers to strings: ``904.0`` becomes ``'904'``."""
    numeric_cols = [name for name in numeric_columns(df) if name in columns]
    return assign(
        df,
        {name: format_integer_part(f"double({ident(name)})") for name in numeric_cols},
    )


def standardize_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and upper-case the given columns, skipping any that are not in the DataFrame."""
    existing_cols = [name for name in columns if name in df.columns]
    return assign(df, {name: normalize_category(ident(name)) for name in existing_cols})


@dataclass(frozen=True)
class Cleaner:
    """Cleaning rules with a fitted imputer and validated type conversions.

    The order is :meth:`fill`, deduplication, :meth:`finish`. Duplicates therefore count toward the
    imputed values, and rows that differ only in formatting are both kept. Deduplication is left to
    the caller because it differs between batch and streaming.
    """

    rules: CleaningRules
    imputer: Imputer
    types: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def fit(cls, raw_df: DataFrame, rules: CleaningRules = RULES) -> "Cleaner":
        require_columns(raw_df, *rules.times)
        return cls(
            rules, fit_imputer(_drop_junk_columns(raw_df, rules), rules.fills)
        ).checked_on(raw_df)

    def checked_on(self, raw_df: DataFrame) -> "Cleaner":
        """Return a cleaner with only the configured conversions that succeed on every row left after cleaning."""
        if not self.rules.conversions:
            return self
        unconverted_df = replace(self, types={}).finish(self.fill(raw_df))
        return replace(
            self, types=convert_types(unconverted_df, self.rules.conversions).achieved
        )

    def fill(self, raw_df: DataFrame) -> DataFrame:
        """Drop the junk columns and impute missing values."""
        return self.imputer.transform(_drop_junk_columns(raw_df, self.rules))

    def convert(self, deduped_df: DataFrame) -> DataFrame:
        """Parse timestamps (null if invalid), convert types, and standardize codes and categories."""
        for time_col in self.rules.times:
            deduped_df = _with_parsed_timestamp(deduped_df, time_col, time_col)
        typed_df = apply_types(
            cast_codes_to_string(deduped_df, self.rules.codes), self.types
        )
        return standardize_categories(typed_df, self.rules.categories)

    def finish(self, deduped_df: DataFrame) -> DataFrame:
        """Apply :meth:`convert` and drop rows without a valid timestamp."""
        return drop_incomplete(self.convert(deduped_df), self.rules.times)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Run all cleaning steps on a batch DataFrame."""
        return self.finish(self.fill(raw_df).distinct())

    def audit(self, raw_df: DataFrame) -> DataFrame:
        """Count the input, output and affected rows of each stage in a single scan."""
        pruned_df = _drop_junk_columns(raw_df, self.rules)
        imputed_df = self.imputer.transform(
            assign(pruned_df, {"_filled": self.imputer.fills_row()})
        )
        deduped_df = aggregate(
            imputed_df,
            pruned_df.columns,
            {"_copies": "count(*)", "_fills": "count_if(_filled)"},
        )
        category_cols = [
            ident(name) for name in self.rules.categories if name in pruned_df.columns
        ]
        flags = {
            "_timed": all_of(
                f"isnotnull({timestamp_expr(pruned_df, time_col)})"
                for time_col in self.rules.times
            ),
            "_respelled": any_of(
                f"{name} != {normalize_category(name)}" for name in category_cols
            ),
        }
        counts = {
            "loaded": "coalesce(sum(_copies), 0)",
            "filled": "coalesce(sum(_fills), 0)",
            "different": "count(*)",
            "timed": "count_if(_timed)",
            "respelled": "count_if(_timed AND _respelled)",
        }
        stages = [
            ("fill", "loaded", "loaded", "filled"),
            ("deduplicate", "loaded", "different", "loaded - different"),
            ("parse_time", "different", "timed", "different - timed"),
            ("standardize", "timed", "timed", "respelled"),
        ]
        return aggregate(assign(deduped_df, flags), [], counts).selectExpr(
            rows(
                {
                    "stage_no": str(stage_no),
                    "stage_name": literal(name),
                    "rows_in": rows_in,
                    "rows_out": rows_out,
                    "rows_affected": rows_affected,
                }
                for stage_no, (name, rows_in, rows_out, rows_affected) in enumerate(
                    stages, 1
                )
            )
        )


def _with_parsed_timestamp(df: DataFrame, column: str, output_col: str) -> DataFrame:
    return assign(df, {output_col: evaluate_once(timestamp_expr(df, column))})


def _drop_junk_columns(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    return nan_to_null(raw_df.drop(*rules.junk))
