"""Many-to-one lookup join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.frames import aggregate, assign, measure, project
from riskloom.functions.sql import any_of, ident, idents
from riskloom.storage import materialize

BROADCAST_BYTES = 64 << 20
_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32
_SALT_BUCKETS_PER_TASK = 4


def join_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    fact_count: str | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Left join ``facts`` to ``dimension``, which must have one row per join key.

    Unmatched fact rows, including those with null keys, get nulls. ``dimension`` is read more than
    once and should be materialized. It is broadcast only if its size, estimated from the data, is
    within :data:`BROADCAST_BYTES`; otherwise both sides are shuffled and hot keys are salted.

    ``fact_count`` names a ``dimension`` column with precomputed fact row counts per key, which
    avoids an aggregation. It is excluded from the output. ``salt_by`` names the columns to hash for
    the salt, which should distinguish fact rows that share a key; it defaults to all fact columns.
    """
    value_columns = [
        name for name in dimension.columns if name not in (*join_keys, fact_count)
    ]
    lookup = project(dimension, [*join_keys, *value_columns])
    if _estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        joined = facts.join(broadcast(lookup), list(join_keys), "left")
    else:
        if fact_count:
            key_counts = project(dimension, join_keys, {"_facts": ident(fact_count)})
        else:
            key_counts = materialize(
                aggregate(facts, join_keys, {"_facts": "count(*)"})
            )
        joined = _salted_join(
            facts, lookup, list(join_keys), key_counts, salt_by or facts.columns
        )
    return project(joined, [*facts.columns, *value_columns])


def _estimate_size_bytes(frame: DataFrame) -> int:
    fixed_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(frame.columns)
    length_exprs = [
        f"coalesce(octet_length(string({ident(name)})), 0)"
        for name, dtype in frame.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    return (
        measure(
            frame, {"size": f"sum({' + '.join([f'{fixed_bytes}L', *length_exprs])})"}
        )["size"]
        or 0
    )


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    key_counts: DataFrame,
    salt_by: Sequence[str],
) -> DataFrame:
    """Left join with salting, splitting keys that exceed the target bucket size across buckets.

    Only the lookup rows of hot keys are replicated. At most ``num_buckets`` keys can exceed the
    target size, which bounds the broadcast. The salt is a deterministic hash of the row, so a task
    retry sends the row to the same partition.
    """
    num_buckets = _SALT_BUCKETS_PER_TASK * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_bucket = (
        measure(key_counts, {"facts": "sum(_facts)"})["facts"] or 0
    ) // num_buckets + 1
    hot_keys = key_counts.filter(f"_facts > {rows_per_bucket}")
    salt_counts = broadcast(
        project(hot_keys, join_keys, {"_salts": f"ceil(_facts / {rows_per_bucket})"})
    )

    has_null_key = any_of(f"{ident(key)} IS NULL" for key in join_keys)
    salt_expr = f"pmod(xxhash64({idents(salt_by)}), if({has_null_key}, {num_buckets}, coalesce(_salts, 1)))"
    left = assign(facts.join(salt_counts, join_keys, "left"), {"_salt": salt_expr})
    right = assign(
        lookup.join(salt_counts, join_keys, "left"),
        {"_salt": "explode(sequence(0L, coalesce(_salts, 1) - 1))"},
    )
    return left.drop("_salts").join(
        right.drop("_salts").hint("merge"), [*join_keys, "_salt"], "left"
    )
