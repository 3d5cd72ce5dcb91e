"""Byte-level BPE encoding and decoding that matches the output of the tiktoken library.

Each task encodes every distinct piece in a chunk once. A segment tree over a piece's byte positions
tracks the leftmost lowest-rank pair, so a merge costs three O(log n) updates and no piece takes
quadratic time. Pieces of similar length are merged in vectorized batches. No shuffle is required.
"""

import base64
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.arrays import KeyMap, distinct, concat_ranges
from riskloom.llm.corpus import annotate, map_batches
from riskloom.llm.pieces import pretokenize
from riskloom.llm.words import text_bytes

_CHUNK_BYTES = 4 << 20
_NO_TOKEN = 2**30
_POSITION_MASK = 2**32 - 1
_MERGE_BATCH_SIZE = 1 << 16
# Below this many pieces, per-step NumPy overhead outweighs the gain from vectorizing.
_VECTORIZE_THRESHOLD = 16


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE vocabulary in which each token's id is also its merge rank."""

    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    merges: KeyMap

    @classmethod
    def load(cls, path: str) -> "BytePairEncoding":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "BytePairEncoding":
        """Build an encoding from token ranks, which must include all 256 single-byte tokens.

        Two tokens can merge if their concatenation is also a token.
        """
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        return cls(
            pa.array(
                map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)),
                pa.large_binary(),
            ),
            np.array([ranks[bytes([value])] for value in range(256)]),
            KeyMap(
                np.array(list(merges), np.int64),
                np.array(list(merges.values()), np.int64),
                _NO_TOKEN,
            ),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special-token strings are treated as ordinary text."""
        pieces, offsets = pretokenize(texts)
        pieces = pieces.dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of token ids to bytes, or to null if it is null or has a null or unknown id."""
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self.tokens))
        )
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self.tokens.take(pc.if_else(in_range, ids.values, None))
        )
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())),
            None,
        )

    def _encode_pieces(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        data, offsets = text_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Store each token id at the position of its first byte. Pieces already in the vocabulary skip merging.
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        ids[starts] = pc.index_in(pieces, self.tokens).fill_null(_NO_TOKEN).to_numpy()
        unmatched = np.flatnonzero(ids[starts] == _NO_TOKEN)
        widths = 1 << np.frexp(lengths[unmatched])[1].astype(np.int64)
        for width in distinct(widths).tolist():
            bucket = unmatched[widths == width]
            batch_size = max(_MERGE_BATCH_SIZE // width, 1)
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                positions = concat_ranges(starts[batch], lengths[batch])
                data_mask = np.arange(width) < lengths[batch, None]
                rows = np.full(data_mask.shape, _NO_TOKEN)
                rows[data_mask] = self.byte_ids[data[positions]]
                if len(rows) >= _VECTORIZE_THRESHOLD:
                    ids[positions] = _merge_rows(rows, self.merges)[data_mask]
                else:
                    ids[positions] = np.array(
                        [_merge_row(row, self.merges) for row in rows]
                    )[data_mask]
        token_starts = np.flatnonzero(ids != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets).astype(np.int32), ids[token_starts]
        )


def encode(documents: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Return ``(doc_id, token_ids)`` for every input row, including duplicates. Null or empty text yields no ids."""
    encoding_bc = documents.sparkSession.sparkContext.broadcast(encoding)

    def encode_texts(texts):
        return {"token_ids": encoding_bc.value.encode(texts)}

    return annotate(
        documents, encode_texts, "token_ids array<int>", chunk_bytes=_CHUNK_BYTES
    )


def decode(encoded: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Decode ``token_ids`` to bytes and return ``(doc_id, decoded)``. ``decoded`` is null if any id is invalid."""
    encoding_bc = encoded.sparkSession.sparkContext.broadcast(encoding)

    def decode_batches(batches):
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "decoded": encoding_bc.value.decode(batch["token_ids"]),
            }

    ids = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(token_ids AS array<int>) AS token_ids"
    )
    return map_batches(ids, decode_batches, "doc_id bigint, decoded binary")


def round_trip(documents: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Apply :func:`encode` then :func:`decode` in one pass, returning ``(doc_id, token_ids, decoded)``."""
    encoding_bc = documents.sparkSession.sparkContext.broadcast(encoding)

    def encode_and_decode(texts):
        ids = encoding_bc.value.encode(texts)
        return {"token_ids": ids, "decoded": encoding_bc.value.decode(ids)}

    return annotate(
        documents,
        encode_and_decode,
        "token_ids array<int>, decoded binary",
        chunk_bytes=_CHUNK_BYTES,
    )


class _SegmentTrees:
    """One min segment tree per row. Leaves store ``rank << 32 | position``, so ties resolve to the leftmost."""

    def __init__(self, ranks: np.ndarray):
        num_rows, self._width = ranks.shape
        nodes = np.empty((num_rows, 2 * self._width), np.int64)
        nodes[:, self._width :] = ranks << 32 | np.arange(self._width)
        level_size = self._width
        while level_size := level_size // 2:
            children = nodes[:, 2 * level_size : 4 * level_size]
            nodes[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.nodes = nodes.ravel()
        self._levels = np.arange(self._width.bit_length())[:, None]

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank in each row and its leftmost position."""
        roots = self.nodes[rows * (2 * self._width) + 1]
        return roots >> 32, roots & _POSITION_MASK

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per row and recompute its ancestors as the running minimum of the leaf and path siblings."""
        paths = rows * (2 * self._width) + ((positions + self._width) >> self._levels)
        candidates = np.empty_like(paths)
        candidates[0] = ranks << 32 | positions
        candidates[1:] = self.nodes.take(paths[:-1] ^ 1)
        self.nodes[paths] = np.minimum.accumulate(candidates)


def _merge_rows(ids: np.ndarray, merges: KeyMap) -> np.ndarray:
    """Apply BPE merges to each row until no mergeable pair remains.

    Each row is treated as a circular linked list, so it must end in padding.
    """
    num_rows, width = ids.shape
    ids = ids.ravel()
    next_pos = np.tile((np.arange(width) + 1) % width, num_rows)
    prev_pos = np.tile((np.arange(width) - 1) % width, num_rows)
    trees = _SegmentTrees(merges[ids << 32 | np.roll(ids, -1)].reshape(num_rows, width))
    rows = np.arange(num_rows)
    while (rows := rows[trees.lowest(rows)[0] != _NO_TOKEN]).size:
        merged_ids, merge_pos = trees.lowest(rows)
        base = rows * width
        left_pos = prev_pos[base + merge_pos]
        removed_pos = next_pos[base + merge_pos]
        right_pos = next_pos[base + removed_pos]
        ids[base + merge_pos], ids[base + removed_pos] = merged_ids, _NO_TOKEN
        next_pos[base + merge_pos], prev_pos[base + right_pos] = right_pos, merge_pos
        trees.update(rows, removed_pos, _NO_TOKEN)
        trees.update(rows, merge_pos, merges[merged_ids << 32 | ids[base + right_pos]])
        trees.update(rows, left_pos, merges[ids[base + left_pos] << 32 | merged_ids])
    return ids.reshape(num_rows, width)


def _merge_row(row: np.ndarray, merges: KeyMap) -> list[int]:
    """Like :func:`_merge_rows`, but use Python lists for a single row, such as one very long piece."""
    width = len(row)
    ids = row.tolist()
    get_rank = cache(merges.get)
    next_pos = [*range(1, width), 0]
    prev_pos = [width - 1, *range(width - 1)]
    tree = _SegmentTrees(merges[row << 32 | np.roll(row, -1)][None]).nodes.tolist()
    while (merged_id := tree[1] >> 32) != _NO_TOKEN:
        merge_pos = tree[1] & _POSITION_MASK
        removed_pos = next_pos[merge_pos]
        ids[merge_pos], ids[removed_pos] = merged_id, _NO_TOKEN
        next_pos[merge_pos], prev_pos[next_pos[removed_pos]] = (
            next_pos[removed_pos],
            merge_pos,
        )
        for pos in (removed_pos, prev_pos[merge_pos], merge_pos):
            node = width + pos
            min_value = get_rank(ids[pos] << 32 | ids[next_pos[pos]]) << 32 | pos
            while node and tree[node] != min_value:
                tree[node] = min_value
                if tree[node ^ 1] < min_value:
                    min_value = tree[node ^ 1]
                node >>= 1
    return ids
