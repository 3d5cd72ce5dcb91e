"""Join document tokens with a count table that is too large to broadcast.

One row per token would shuffle many times the size of the corpus and cause skew on frequent words.
Instead, tasks pack documents into blocks of compressed tokens. Each block requests a key only once,
which also limits join skew, and is then cogrouped with its lookup results. A fixed number of the
most frequent entries, which every block would request, are broadcast instead.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from riskloom.functions.frames import aggregate, assign
from riskloom.llm.arrays import factorize
from riskloom.llm.corpus import Columns, map_batches, map_texts, select_texts
from riskloom.storage import materialize

BLOCK_TOKENS = 3_000_000
COMMON_ENTRIES = 250_000

_BLOCK_SCHEMA = "lengths array<int>, vocabulary array<bigint>, tokens binary"

type Tokenizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class TokenScorer(Protocol):
    """Interface for models that tokenize texts and score them against a lookup table."""

    def tokenize(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated integer tokens of all texts and the token count of each text."""

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return the distinct lookup keys for the tokens."""

    def measure(
        self, tokens: np.ndarray, lengths: np.ndarray, entries: pa.Table
    ) -> Columns:
        """Return one value per text in each column. ``entries`` includes every lookup row that matches the keys."""


def join_tokens(
    documents: DataFrame,
    lookup_df: DataFrame,
    scorer: TokenScorer,
    score_schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each input row, returning the ``keep`` columns followed by the ``score_schema`` columns.

    ``lookup_df`` must be materialized, with one row per ``key`` holding its frequency (``uses``) and the
    scorer's input columns. Blocks are materialized before use so their ids are stable across task retries.
    """
    passthrough_schema = select_texts(documents, keep).drop("text").schema.toNullable()
    schema = StructType([*passthrough_schema, *StructType.fromDDL(score_schema)])
    arrow_schema = to_arrow_schema(schema)
    is_frequent = most_frequent_filter(lookup_df, COMMON_ENTRIES)
    broadcast_entries = documents.sparkSession.sparkContext.broadcast(
        lookup_df.where(is_frequent).drop("uses").toArrow()
    )

    def build_requests(batches):
        for block in iter_single_row_batches(batches):
            keys = pa.array(scorer.keys(unpack_block(block)[0]))
            keys = keys.filter(
                pc.invert(pc.is_in(keys, broadcast_entries.value["key"]))
            )
            yield {"block": np.full(len(keys), block["block"][0].as_py()), "key": keys}

    def score_block(block, responses):
        rows = block["rows"][0].values
        entries = pa.concat_tables(
            [broadcast_entries.value, responses.drop_columns("block")],
            promote_options="default",
        )
        columns = {name: rows.field(name) for name in keep} | dict(
            scorer.measure(*unpack_block(block), entries)
        )
        return pa.Table.from_pydict(columns, arrow_schema)

    blocks = materialize(token_blocks(documents, scorer.tokenize, keep, BLOCK_TOKENS))
    requests = map_batches(
        blocks.drop("rows"), build_requests, "block bigint, key bigint"
    )
    responses = requests.join(
        lookup_df.where(f"NOT ({is_frequent})").drop("uses"), "key"
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def token_blocks(
    documents: DataFrame, tokenize: Tokenizer, keep: Sequence[str], block_tokens: int
) -> DataFrame:
    """Pack documents into rows of about ``block_tokens`` tokens, with a ``block`` id and the ``keep`` columns in ``rows``."""
    passthrough_schema = select_texts(documents, keep).drop("text").schema.toNullable()
    schema = (
        StructType.fromDDL(_BLOCK_SCHEMA).add("rows", ArrayType(passthrough_schema))
        if keep
        else _BLOCK_SCHEMA
    )
    blocks = map_texts(
        documents,
        lambda batches: _pack_blocks(batches, tokenize, block_tokens),
        schema,
        keep,
    )
    return assign(blocks, {"block": "monotonically_increasing_id()"})


def most_frequent_filter(df: DataFrame, limit: int) -> str:
    """Return a SQL predicate matching at most ``limit`` rows with the highest ``uses``, from a log-scale histogram."""
    bin_expr = "floor(8 * log2(uses))"
    histogram = aggregate(
        assign(df, {"level": bin_expr}), ["level"], {"entries": "count(*)"}
    ).collect()
    cumulative_count = 0
    for row in sorted(histogram, reverse=True):
        if (cumulative_count := cumulative_count + row.entries) > limit:
            return f"{bin_expr} > {row.level}"
    return "true"


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], tokenize: Tokenizer, block_tokens: int
) -> Iterator[Columns]:
    buffer, num_tokens = [], 0
    for batch in batches:
        tokens, lengths = tokenize(batch["text"])
        # take() copies the passthrough columns so the source batch and its texts can be freed.
        passthrough = batch.drop_columns("text").to_struct_array()
        buffer.append((passthrough.take(np.arange(len(passthrough))), tokens, lengths))
        num_tokens += len(tokens)
        if num_tokens >= block_tokens:
            yield _build_block(*zip(*buffer, strict=True))
            buffer, num_tokens = [], 0
    if buffer:
        yield _build_block(*zip(*buffer, strict=True))


def _build_block(
    rows: Sequence[pa.StructArray],
    tokens: Sequence[np.ndarray],
    lengths: Sequence[np.ndarray],
) -> Columns:
    vocabulary, codes = factorize(np.concatenate(tokens))
    # Byte-shuffle the codes, since their high-order bytes compress to almost nothing.
    compressed = pa.compress(
        codes.view(np.uint8).reshape(-1, 4).T.copy(), "zstd", asbytes=True
    )
    arrays = {
        "rows": pa.concat_arrays(rows),
        "lengths": np.concatenate(lengths),
        "vocabulary": vocabulary,
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return columns | {"tokens": [compressed]}


def unpack_block(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode a single block into its concatenated tokens and the token count of each text."""
    lengths, vocabulary = (
        block[name][0].values.to_numpy() for name in ("lengths", "vocabulary")
    )
    byte_planes = pa.decompress(
        block["tokens"][0].as_buffer(), 4 * int(lengths.sum()), "zstd"
    )
    codes = (
        np.stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1)
        .view(np.int32)
        .ravel()
    )
    return vocabulary[codes], lengths


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row as a single-row batch."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
