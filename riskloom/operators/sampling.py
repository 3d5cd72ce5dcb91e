"""Deterministic, size-limited sampling for model fitting."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.sql import ident

_SEED = 7919
# Number of standard deviations to oversample by before applying the row limit.
_OVERSAMPLING_MARGIN = 6


def sample_by_hash(
    df: DataFrame, key: str, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest key hashes, regardless of partitioning.

    Pass ``row_count``, if known, to avoid counting the input. Rows are pre-filtered on the hash,
    so the sort stays small for any input size.
    """
    row_count = df.count() if row_count is None else row_count
    if row_count <= max_rows:
        return df
    hash_expr = f"shiftrightunsigned(xxhash64({ident(key)}, {_SEED}), 2)"
    fraction = min(
        (
            max_rows
            + _OVERSAMPLING_MARGIN * math.sqrt(max_rows)
            + _OVERSAMPLING_MARGIN**2
        )
        / row_count,
        1,
    )
    return (
        df.filter(f"{hash_expr} < {int(fraction * 2**62)}")
        .orderBy(expr(hash_expr))
        .limit(max_rows)
    )
