"""Run a deterministic transducer over all chunks of an input in parallel.

A transducer is sequential: a chunk's entry state depends on all preceding input. Each chunk is
therefore first summarized as a map from its possible entry states to the resulting exit states.
Map composition is associative, so a prefix scan finds the actual entry state of every chunk in
a logarithmic number of steps. The chunks can then be processed in parallel.
"""

from typing import Protocol

import numpy as np

from riskloom.llm.arrays import concat_ranges

START = 0

_CHUNK_SYMBOLS = 96
_UNKNOWN = -1


class Transducer(Protocol):
    """A state machine with integer states and the initial state :data:`START`."""

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and the small integer output of each transition."""


def transduce(transducer: Transducer, symbols: np.ndarray) -> np.ndarray:
    """Run the transducer over the symbols and return the output of each transition."""
    padded = np.pad(symbols, (0, _CHUNK_SYMBOLS - len(symbols) % _CHUNK_SYMBOLS))
    symbols_by_step = np.ascontiguousarray(padded.reshape(-1, _CHUNK_SYMBOLS).T)
    entry_states, exit_states = _state_maps(transducer, symbols_by_step)
    states = entry_states[
        np.arange(len(entry_states)), _prefix_scan(entry_states, exit_states)
    ]
    outputs = np.empty(symbols_by_step.shape, np.uint16)
    for step, step_symbols in enumerate(symbols_by_step):
        states, outputs[step] = transducer.step(states, step_symbols)
    return outputs.T.ravel()[: len(symbols)]


def _state_maps(
    transducer: Transducer, symbols_by_step: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build each chunk's state map as a row of entry states and a row of corresponding exit states.

    A transducer may have millions of states, so each map covers only the start state and the exit
    states of the previous chunk. Tokenizers usually converge quickly from any state, leaving about
    two entries per map. On repetitive input they do not, so unseen states are speculatively
    evaluated on later chunks, doubling the lookahead each iteration.
    """
    chunks = np.arange(symbols_by_step.shape[1])
    entry_states, exit_states = np.full((2, len(chunks), 2), _UNKNOWN)
    map_sizes = np.zeros(len(chunks), np.int64)
    states, iteration = np.full(len(chunks), START), 0

    def filter_unseen(
        chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_new = (
            entry_states.take(chunks, axis=0, mode="clip") != states[:, None]
        ).all(axis=1) & (chunks < len(map_sizes))
        return chunks[is_new], states[is_new]

    while chunks.size:
        if map_sizes[chunks].max() == entry_states.shape[1]:
            entry_states, exit_states = (
                np.hstack([table, np.full_like(table, _UNKNOWN)])
                for table in (entry_states, exit_states)
            )
        entry_states[chunks, map_sizes[chunks]] = states
        for step_symbols in symbols_by_step.take(chunks, axis=1):
            states, _ = transducer.step(states, step_symbols)
        exit_states[chunks, map_sizes[chunks]] = states
        map_sizes[chunks] += 1

        chunks, states = filter_unseen(chunks + 1, states)
        lookahead = np.minimum(
            np.diff(chunks, append=len(map_sizes)),
            min(2**iteration // 4 + 1, len(map_sizes)),
        )
        chunks, states = filter_unseen(
            concat_ranges(chunks, lookahead), np.repeat(states, lookahead)
        )
        iteration += 1
    return entry_states, exit_states


def _prefix_scan(entry_states: np.ndarray, exit_states: np.ndarray) -> np.ndarray:
    """Return the index of each chunk's actual entry state, using a Hillis-Steele scan."""
    maps = (exit_states[:-1, :, None] == entry_states[1:, None, :]).argmax(axis=2)
    stride = 1
    while stride < len(maps):
        maps[stride:] = np.take_along_axis(maps[stride:], maps[:-stride], axis=1)
        stride *= 2
    return np.concatenate([[0], maps[:, 0]])
