"""Pre-tokenize texts into the pieces that byte-level BPE encodes independently.

Piece boundaries match :data:`SPLIT_PATTERN`. The pattern needs at most one character of lookahead,
so it compiles to a finite-state transducer with nine states over ten character classes.
"""

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.transducers import transduce
from riskloom.llm.words import all_characters, binary_array, code_points, text_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters used in contractions have their own classes. BLANK is any whitespace other than a space.
_CharClass = IntEnum(
    "_Class", "SYMBOL QUOTE NUMBER SPACE BLANK LETTER STMD RV E L", start=0
)
# The contents of the current piece so far. For a whitespace run, the state reflects its last character.
_State = IntEnum(
    "_State",
    "EMPTY LETTERS NUMBERS SYMBOLS SPACE BLANK QUOTE QUOTE_RV QUOTE_L",
    start=0,
)

_CUT_HERE, _CUT_BEFORE_PREVIOUS = 1, 2
_NEW_TEXT = 16
_SYMBOLS = 2 * _NEW_TEXT


def pretokenize(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the pieces of all texts in order, and each text's offsets into that array."""
    data, text_offsets = text_bytes(texts)
    split_mask = _cuts(texts)
    start_mask = _char_start_mask(data)
    # A per-byte mask uses an eighth of the memory of per-character offsets.
    start_mask[start_mask.copy()] = split_mask
    piece_offsets = np.flatnonzero(start_mask)
    return binary_array(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


def _cuts(texts: pa.Array) -> np.ndarray:
    """Return a mask of piece boundaries, with an entry before each character of all texts and one at the end."""
    symbols = np.append(
        _char_class_table()[code_points(texts)], np.uint8(_CharClass.SYMBOL)
    )
    symbols[lengths_to_offsets(pc.utf8_length(texts).to_numpy())] |= _NEW_TEXT
    split_flags = transduce(_splitter(), symbols)
    split_mask = (split_flags & _CUT_HERE).astype(bool)
    split_mask[:-1] |= split_flags[1:] >= _CUT_BEFORE_PREVIOUS
    return split_mask


def _char_start_mask(data: np.ndarray) -> np.ndarray:
    return np.append((data & 0xC0) != 0x80, True)


@cache
def _char_class_table() -> np.ndarray:
    data = np.frombuffer(all_characters().encode(), np.uint8)
    characters = binary_array(data, np.flatnonzero(_char_start_mask(data))).cast(
        pa.large_string()
    )
    classes = np.full(len(characters), _CharClass.SYMBOL, np.uint8)
    predicates = {
        _CharClass.LETTER: pc.utf8_is_alpha,
        _CharClass.NUMBER: pc.utf8_is_numeric,
        _CharClass.BLANK: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    # Arrow treats the four ASCII separators as whitespace; the Unicode property used by the pattern does not.
    overrides = {
        "\x1c\x1d\x1e\x1f": _CharClass.SYMBOL,
        "'": _CharClass.QUOTE,
        " ": _CharClass.SPACE,
    }
    overrides |= {
        "stmd": _CharClass.STMD,
        "rv": _CharClass.RV,
        "e": _CharClass.E,
        "l": _CharClass.L,
    }
    for members, char_class in overrides.items():
        classes[list(members.encode())] = char_class
    return classes


def _run_state(char_class: _CharClass) -> _State:
    run_states = {
        _CharClass.NUMBER: _State.NUMBERS,
        _CharClass.SPACE: _State.SPACE,
        _CharClass.BLANK: _State.BLANK,
    }
    return (
        _State.LETTERS
        if char_class >= _CharClass.LETTER
        else run_states.get(char_class, _State.SYMBOLS)
    )


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, int]:
    run_state = _run_state(char_class)
    new_piece_state = _State.QUOTE if char_class == _CharClass.QUOTE else run_state
    match state, char_class:
        case (
            (_State.QUOTE, _CharClass.STMD)
            | (_State.QUOTE_RV, _CharClass.E)
            | (_State.QUOTE_L, _CharClass.L)
        ):
            return _State.EMPTY, 0
        case _State.QUOTE, _CharClass.RV:
            return _State.QUOTE_RV, 0
        case _State.QUOTE, _CharClass.L:
            return _State.QUOTE_L, 0
        case _State.QUOTE, _:
            return _transition(_State.SYMBOLS, char_class)
        case _State.QUOTE_RV | _State.QUOTE_L, _:
            state, split_flags = _transition(_State.LETTERS, char_class)
            return state, split_flags | _CUT_BEFORE_PREVIOUS
        case _State.SPACE | _State.BLANK, _CharClass.SPACE | _CharClass.BLANK:
            return run_state, 0
        case _State.SPACE, _:
            return run_state, _CUT_BEFORE_PREVIOUS
        case _State.BLANK, _:
            return new_piece_state, _CUT_BEFORE_PREVIOUS | _CUT_HERE
    return (run_state, 0) if run_state == state else (new_piece_state, _CUT_HERE)


class _Splitter:
    """Table-driven transducer. States are stored as row offsets into the transition tables."""

    def __init__(self):
        self._next = np.zeros(len(_State) * _SYMBOLS, np.int64)
        self._cuts = np.zeros(len(_State) * _SYMBOLS, np.uint8)
        for state in _State:
            end_of_text_flags = (
                _CUT_BEFORE_PREVIOUS
                if state in (_State.QUOTE_RV, _State.QUOTE_L)
                else 0
            )
            for char_class in _CharClass:
                for symbol, source_state, pending_flags in (
                    (char_class, state, 0),
                    (char_class | _NEW_TEXT, _State.EMPTY, end_of_text_flags),
                ):
                    next_state, split_flags = _transition(source_state, char_class)
                    self._next[state * _SYMBOLS + symbol] = next_state * _SYMBOLS
                    self._cuts[state * _SYMBOLS + symbol] = split_flags | pending_flags

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transitions = states + symbols
        return self._next.take(transitions), self._cuts.take(transitions)


_splitter = cache(_Splitter)
