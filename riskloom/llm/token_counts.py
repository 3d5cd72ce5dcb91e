"""Exact token counts from a byte-level BPE tokenizer compiled to finite-state transducers.

One transducer pre-tokenizes texts into pieces (:mod:`riskloom.llm.pieces`). A second reads the bytes
of those pieces; its state is the pending bytes not yet assigned to a token, and each transition
outputs the number of tokens it finalizes. Both process all chunks at once, combined by a prefix
scan (:mod:`riskloom.llm.transducers`). No token ids are produced, and no shuffle is needed.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.functions.frames import assign
from riskloom.llm.arrays import KeyTable, group_sums
from riskloom.llm.corpus import annotate
from riskloom.llm.pieces import pretokenize
from riskloom.llm.transducers import START, transduce
from riskloom.llm.words import text_bytes

_CHUNK_BYTES = 4 << 20
_KEPT_TRANSITIONS = 1 << 20
_ENCODING_CACHE_SIZE = 1 << 18
_END_OF_PIECE = 256
_NO_MERGE_RANK = 2**31

# Bytes stored unescaped in a tokenizer file. All others are mapped to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass
class TokenCounter:
    """Counts tokens using a tokenizer's merge ranks and added tokens."""

    ranks: dict[tuple[bytes, bytes], int]
    added_tokens: list[str]

    @classmethod
    def load(cls, path: str) -> "TokenCounter":
        """Read a file of the tokenizers library. Anything but plain byte-level BPE is refused."""
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        byte_decoder = dict(enumerate(non_printable, 256))
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            tuple(token.translate(byte_decoder).encode("latin-1") for token in pair)
            for pair in pairs
        ]
        added_tokens = [token["content"] for token in config["added_tokens"]]
        return cls({pair: rank for rank, pair in enumerate(merges)}, added_tokens)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. An added token counts as one and splits the surrounding text."""
        added_pattern = "|".join(
            map(re.escape, sorted(self.added_tokens, key=len, reverse=True))
        )
        if (
            not added_pattern
            or not pc.any(pc.match_substring_regex(texts, added_pattern)).as_py()
        ):
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, added_pattern)
        return (
            group_sums(
                self._count_ordinary(segments.values) + 1,
                segments.offsets.to_numpy(),
                np.int64,
            )
            - 1
        )

    @cached_property
    def _machine(self) -> "_CountingTransducer":
        return _CountingTransducer(self.ranks)

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pieces, text_offsets = pretokenize(texts)
        pieces = pieces.dictionary_encode()
        data, piece_offsets = text_bytes(pieces.dictionary)
        symbols = data.astype(np.uint16)
        symbols[piece_offsets[1:] - 1] |= _END_OF_PIECE
        self._machine.forget_if_large()
        tokens_per_piece = group_sums(
            transduce(self._machine, symbols), piece_offsets, np.int64
        )
        return group_sums(
            tokens_per_piece.take(pieces.indices.to_numpy()), text_offsets, np.int64
        )


def count_tokens(
    documents: DataFrame, counter: TokenCounter, limit: int = 512
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, over_limit)`` for every input row, including duplicates.

    No BOS or EOS token is added and nothing is truncated. Null or empty texts have a count of 0.
    """
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(
        TokenCounter(counter.ranks, counter.added_tokens)
    )

    def compute_counts(texts):
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": broadcast_counter.value.count(texts),
        }

    counts_df = annotate(
        documents,
        compute_counts,
        "n_bytes bigint, n_tokens bigint",
        chunk_bytes=_CHUNK_BYTES,
    )
    return assign(counts_df, {"over_limit": f"n_tokens > {int(limit)}"})


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


class _CountingTransducer:
    """A deterministic BPE transducer with lazily compiled transitions.

    Any span of an encoding between token boundaries is also the encoding of that span's bytes alone.
    Whatever input follows, a token must start at one of the positions from which the pending bytes
    form a token prefix. Boundaries shared by the encodings up to all such positions are therefore
    final: their tokens are emitted, and the remaining bytes become the next state.
    """

    def __init__(self, ranks: dict[tuple[bytes, bytes], int]):
        self._ranks = ranks
        tokens = map(b"".join, ranks)
        self._unfinished = {
            token[:length] for token in tokens for length in range(1, len(token))
        }
        self._forget()

    def forget_if_large(self) -> None:
        """Clear oversized caches to limit memory use in long-lived workers. Call only between runs."""
        if self._compiled > _KEPT_TRANSITIONS:
            self._forget()
        if len(self._encodings) > _ENCODING_CACHE_SIZE:
            self._encodings.clear()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if 2 * (self._compiled + len(states)) > self._table.size:
            self._grow(self._compiled + len(states))
        slots, new_slots = self._table.add(states << 9 | symbols)
        if new_slots.size:
            self._moves[new_slots] = [
                self._compile(key >> 9, key & 511)
                for key in self._table.keys[new_slots].tolist()
            ]
            self._compiled += new_slots.size
        transitions = self._moves.take(slots)
        return transitions >> 16, transitions & 0xFFFF

    def _forget(self) -> None:
        self._pending, self._states, self._encodings = [b""], {b"": START}, {}
        self._table, self._compiled = KeyTable(1), 0
        self._moves = np.full(self._table.size, -1)

    def _grow(self, capacity: int) -> None:
        used_slots = np.flatnonzero(self._moves >= 0)
        keys = self._table.keys[used_slots]
        transitions = self._moves[used_slots]
        self._table = KeyTable(capacity)
        self._moves = np.full(self._table.size, -1)
        self._moves[self._table.add(keys)[0]] = transitions

    def _compile(self, state: int, symbol: int) -> int:
        """Compile one transition, packed as ``next_state << 16 | emitted_token_count``."""
        text = self._pending[state] + (symbol & 255).to_bytes()
        final_ends = self._token_ends(text)
        if not symbol & _END_OF_PIECE:
            for pos in range(len(text)):
                if final_ends and text[pos:] in self._unfinished:
                    final_ends &= self._token_ends(text[:pos])
        remaining = text[final_ends.bit_length() :]
        next_state = self._states.setdefault(remaining, len(self._pending))
        if next_state == len(self._pending):
            self._pending.append(remaining)
        return next_state << 16 | final_ends.bit_count()

    def _token_ends(self, text: bytes) -> int:
        """BPE-encode a short byte string and return a bitmask marking the last byte of each token."""
        if (end_mask := self._encodings.get(text)) is not None:
            return end_mask
        get_rank = self._ranks.get
        tokens = [text[pos : pos + 1] for pos in range(len(text))]
        ranks = [get_rank(pair, _NO_MERGE_RANK) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE_RANK:
            pos = ranks.index(min_rank)
            tokens[pos] = merged = tokens[pos] + tokens.pop(pos + 1)
            del ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged), _NO_MERGE_RANK)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged, tokens[pos + 1]), _NO_MERGE_RANK)
        end_mask = 0
        for token in reversed(tokens):
            end_mask = (end_mask << 1 | 1) << len(token) - 1
        self._encodings[text] = end_mask
        return end_mask
