"""Spark transformations shared by all document operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.frames import aggregate, project
from riskloom.functions.sql import ident
from riskloom.llm.arrays import lengths_to_offsets, run_starts, iter_partial_counts
from riskloom.operators.partitioning import spread
from riskloom.shipping import ship_package
from riskloom.storage import materialize

CHUNK_BYTES = 1 << 20
BROADCAST_KEYS = 1_000_000

# Composite key that distinguishes rows even when an id is null or duplicated.
IDENTITY_COLUMNS = ("doc_id", "text_hash")

_ROW_BYTES = 64
# Maximum number of 64-bit rows in a bitmap of hashed ids.
_BITMAP_ROWS = 1 << 19
_DERIVED_COLUMNS = {
    "doc_id": "bigint(doc_id)",
    "text_hash": "xxhash64(string(text))",
    "text": "make_valid_utf8(coalesce(string(text), ''))",
}

type Columns = Mapping[str, object]


def select_texts(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Select the ``keep`` columns and ``text``, coerced to valid UTF-8 with nulls replaced by empty strings."""
    return project(
        documents,
        [],
        {name: _DERIVED_COLUMNS.get(name, ident(name)) for name in (*keep, "text")},
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that exceed ``max_bytes`` of text by at most their last document."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )[:-1]
        for start, end in pairwise([*run_starts(offsets // max_bytes), len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield mappings of column name to values."""
    ship_package(df.sparkSession)
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        # Workers are reused across tasks, and NumPy cannot use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    documents: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
    keep: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Run :func:`map_batches` on :func:`select_texts`, using :func:`chunk_batches` to bound task memory."""
    texts = spread(select_texts(documents, keep), source=documents)
    return map_batches(
        texts, lambda batches: func(chunk_batches(batches, chunk_bytes)), schema
    )


def annotate(
    documents: DataFrame,
    compute_columns: Callable[[pa.Array], Columns],
    added_schema: str,
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """For each input row, return the ``keep`` columns and those that ``compute_columns`` derives from the text."""

    def annotate_chunks(chunks):
        for chunk in chunks:
            yield {name: chunk[name] for name in keep} | dict(
                compute_columns(chunk["text"])
            )

    schema = StructType(
        [
            *select_texts(documents, keep).drop("text").schema,
            *StructType.fromDDL(added_schema),
        ]
    )
    return map_texts(documents, annotate_chunks, schema, keep, chunk_bytes)


def count_keys(
    documents: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count each 64-bit key across all texts and return ``(key, n)``. Tasks pre-aggregate before the shuffle."""

    def count_partition(chunks):
        for keys, counts in iter_partial_counts(
            extract_keys(chunk["text"]) for chunk in chunks
        ):
            yield {"key": keys, "n": counts}

    partial_counts = map_texts(documents, count_partition, "key bigint, n bigint")
    # Repartition first to avoid a redundant map-side aggregation of the pre-aggregated counts.
    return aggregate(partial_counts.repartition("key"), ["key"], {"n": "sum(n)"})


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` appears in ``ids``.

    If there are too many ids to broadcast, a bitmap pre-filter drops nearly all other documents before the shuffle.
    """
    join_keys = ids.selectExpr("doc_id AS wanted")
    if join_keys.count() <= BROADCAST_KEYS:
        join_keys = broadcast(join_keys)
    elif documents.select("doc_id").dtypes == ids.select("doc_id").dtypes:
        documents = _filter_by_id_bitmap(documents, ids)
    return documents.join(
        join_keys, documents["doc_id"] == join_keys["wanted"], "left_semi"
    )


def anti_join_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return all columns of the documents with no match in ``rejected`` on :data:`IDENTITY_COLUMNS`."""
    return _join_on_identity(documents, rejected, "left_anti")


def semi_join_documents(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return all columns of the documents with a match in ``selected`` on :data:`IDENTITY_COLUMNS`."""
    return _join_on_identity(documents, selected, "left_semi")


def _filter_by_id_bitmap(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Pre-filter documents with a bitmap of hashed ``ids``. The id types must match, or their hashes will differ."""
    row_expr = f"pmod(xxhash64(doc_id) >> 6, {_BITMAP_ROWS})"
    bit_expr = "shiftleft(1L, int(xxhash64(doc_id) & 63))"
    bits = project(ids, [], {"_bitmap_row": row_expr, "bit": bit_expr})
    bitmap = materialize(
        aggregate(bits, ["_bitmap_row"], {"_bitmap_bits": "bit_or(bit)"})
    )
    is_set = expr(f"{row_expr} = _bitmap_row AND (_bitmap_bits & {bit_expr}) != 0")
    return documents.join(broadcast(bitmap), is_set, "left_semi")


def _join_on_identity(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = _broadcast_if_small(
        materialize(keys.select(*IDENTITY_COLUMNS)).toDF("other_id", "other_hash")
    )
    same_id = documents["doc_id"].cast("bigint").eqNullSafe(keys["other_id"])
    return documents.join(
        keys,
        same_id & (xxhash64(documents["text"].cast("string")) == keys["other_hash"]),
        how,
    )


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys`` (one or two integer columns) is small, to avoid shuffling document text."""
    return broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
