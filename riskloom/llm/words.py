"""Tokenize, hash and decode Arrow text columns without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import lengths_to_offsets, mix64, concat_ranges

CODE_POINTS = 0x110000

# The mask at index n selects the n lowest bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64).view(
    np.int64
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_BLANK = byte_class(rb"[^\x20\x09-\x0D]")
# Every byte of a non-ASCII character is treated as a letter.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> np.ndarray:
    """Return the concatenated Unicode code points of all texts."""
    return np.frombuffer(
        str(text_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )


def all_characters() -> str:
    """Return every code point in order, with surrogates replaced by NUL, for building lookup tables."""
    points = np.arange(CODE_POINTS, dtype=np.uint32)
    points[0xD800:0xE000] = 0
    return str(points, "utf-32-le")


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``data`` as a zero-copy Arrow binary array with values delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each byte offset as a little-endian integer."""
    return np.ndarray(len(data), "<i8", data.tobytes() + bytes(8), strides=1)


def find_runs(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of equal nonzero values, splitting runs at ``offsets``."""
    is_boundary = np.empty(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(values[boundaries[:-1]] != 0)
    starts = boundaries[run_indices]
    return starts, boundaries[run_indices + 1] - starts


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Text ``i`` spans the word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NOT_BLANK, lower_case: bool = True
    ) -> "Words":
        """Split texts into maximal runs of ``word_bytes``, lowercasing ASCII letters by default."""
        data, offsets = text_bytes(texts)
        content = data.tobytes().lower() if lower_case else data.tobytes()
        in_word = np.frombuffer(content.translate(word_bytes), bool)
        starts, lengths = find_runs(in_word, offsets)
        return cls(
            np.frombuffer(content, np.uint8),
            in_word,
            starts,
            lengths,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def values(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        return binary_array(self.data[self.in_word], lengths_to_offsets(self.lengths))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        blocks = windows(self.data)
        hashes = (
            mix64(blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)])
            + self.lengths
        )
        long_words = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, tail_block_counts)
        offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = (
            blocks[self.starts[word_indices] + offsets]
            & LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(tail_blocks) + offsets),
            lengths_to_offsets(tail_block_counts)[:-1],
        )
        return hashes
