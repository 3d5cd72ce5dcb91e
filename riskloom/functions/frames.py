"""DataFrame helpers that accept expressions as ``{output column: SQL expression}`` mappings."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.sql import ident


def _aliased(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {ident(name)}" for name, expr in expressions.items()]


def project(
    df: DataFrame, keep: Iterable[str], expressions: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the ``keep`` columns, followed by the aliased expressions."""
    return df.selectExpr(*map(ident, keep), *_aliased(expressions or {}))


def assign(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add a column per expression, replacing any existing column of that name at the same position."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate(
    df: DataFrame, keys: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and aggregate. With no keys, return a single row of global aggregates."""
    return df.groupBy(*map(ident, keys)).agg(*map(F.expr, _aliased(expressions)))


def measure(df: DataFrame, expressions: Mapping[str, str]) -> dict:
    """Compute global aggregates in a single pass and return them as a dict."""
    return aggregate(df, [], expressions).collect()[0].asDict() if expressions else {}


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    keep: Sequence[str] = (),
    names: tuple[str, str] = ("column_name", "value"),
) -> DataFrame:
    """Unpivot ``columns`` to long format so that they can all be processed in a single shuffle."""
    id_aliases = {f"_kept_{i}": name for i, name in enumerate(keep)}
    cast_exprs = {name: f"cast({ident(name)} AS {data_type})" for name in columns}
    wide_df = project(
        df, [], {alias: ident(name) for alias, name in id_aliases.items()} | cast_exprs
    )
    return wide_df.unpivot(list(id_aliases), None, *names).toDF(*keep, *names)


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted parameters or report rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows
