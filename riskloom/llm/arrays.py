"""NumPy utilities for ragged arrays and 64-bit keys."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer, and 2^64 divided by the golden ratio.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_COUNT_BUFFER_KEYS = 750_000
_LOOKUP_BATCH_SIZE = 1 << 18


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    bits = keys.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * _HASH_MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _HASH_MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert group lengths to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort hashes in ascending order and return them with their original indices.

    Sorting values is much faster than ``argsort``, so each index is packed into the low bits of its hash.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] >= sorted_hashes[:-1]).all():
        return sorted_hashes, order
    full_hash_order = np.argsort(sorted_hashes, kind="stable")
    return sorted_hashes[full_hash_order], order[full_hash_order]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values as ``(uniques, codes)``, with uniques in order of first appearance."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def group_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each group delimited by ``offsets`` along the first axis. Empty groups sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def iter_partial_counts(
    batches: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial ``(keys, counts)`` across batches, flushing whenever a fixed-size buffer fills."""
    buffer = []
    for batch in batches:
        sorted_keys = np.sort(batch)
        starts = run_starts(sorted_keys)
        buffer.append((sorted_keys[starts], np.diff(starts, append=len(sorted_keys))))
        if sum(len(keys) for keys, _ in buffer) >= 2 * _COUNT_BUFFER_KEYS:
            buffer = [_merge_partial_counts(buffer)]
            if len(buffer[0][0]) >= _COUNT_BUFFER_KEYS:
                yield buffer.pop()
    if buffer:
        yield _merge_partial_counts(buffer)


def _merge_partial_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


class KeyTable:
    """A hash table that maps 64-bit keys to slots using vectorized linear probing.

    Callers store values in their own arrays of length :attr:`size` and must add at most ``capacity`` keys.
    """

    _FREE = np.iinfo(np.int64).min

    def __init__(self, capacity: int):
        self._bits = max(2 * capacity - 1, 1).bit_length()
        self.size = 1 << self._bits
        self.keys = np.full(self.size, self._FREE)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or an empty slot if the key is not in the table."""
        slots = self._home(keys)
        stored_keys = self.keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != self._FREE))
        while pending.size:
            slots[pending] = next_slots = (slots[pending] + 1) & (self.size - 1)
            stored_keys = self.keys[next_slots]
            pending = pending[
                (stored_keys != keys[pending]) & (stored_keys != self._FREE)
            ]
        return slots

    def add(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Insert keys and return each key's slot along with the newly occupied slots."""
        slots = self._home(keys)
        new_slots = [slots[:0]]
        pending = np.flatnonzero(self.keys[slots] != keys)
        while pending.size:
            to_insert = pending[self.keys[slots[pending]] == self._FREE]
            self.keys[slots[to_insert]] = keys[to_insert]
            new_slots.append(slots[to_insert])
            pending = pending[self.keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) & (self.size - 1)
        return slots, distinct(np.concatenate(new_slots))

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _GOLDEN_GAMMA) >> (64 - self._bits)).view(
            np.int64
        )


class KeyMap:
    """A read-only map from 64-bit keys to values, with vectorized lookups and a default for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        self._table = KeyTable(len(keys) + 32_768)
        self._values = np.full(self._table.size, default, values.dtype)
        self._values[self._table.add(keys)[0]] = values

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        values = np.empty(len(keys), self._values.dtype)
        for start in range(0, len(keys), _LOOKUP_BATCH_SIZE):
            batch = slice(start, start + _LOOKUP_BATCH_SIZE)
            values[batch] = self._values.take(self._table.find(keys[batch]))
        return values

    def get(self, key: int) -> float:
        """Return the value for a single key as a Python scalar."""
        return self[np.array([key])].item()
