r"""Regex-free pre-tokenization: splits texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A lookup table maps each code point to a character class, and each class is a transition function of a small finite
automaton. Function composition is associative, so a parallel prefix scan computes the state after each code point
of a whole batch in a logarithmic number of vectorized steps. Piece boundaries are then determined from the
previous, current and next state at each code point.
"""

from collections.abc import Iterator
from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.texts import build_binary_array

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# Letters used in contractions have their own classes. BLANK is any whitespace other than U+0020.
CharClass = IntEnum(
    "Class", "SYMBOL APOSTROPHE NUMBER SPACE BLANK LETTER S_T_M_D R_V E L", start=0
)
# QUOTE is the state after an apostrophe that begins a piece, QUOTE_R after 'r or 'v, and QUOTE_L after 'l.
State = IntEnum(
    "State", "BLANK SPACE NUMBER SYMBOL QUOTE WORD QUOTE_R QUOTE_L CONTRACTED", start=0
)

_CONTRACTIONS = {
    (State.QUOTE, CharClass.S_T_M_D): State.CONTRACTED,
    (State.QUOTE, CharClass.R_V): State.QUOTE_R,
    (State.QUOTE, CharClass.L): State.QUOTE_L,
    (State.QUOTE_R, CharClass.E): State.CONTRACTED,
    (State.QUOTE_L, CharClass.L): State.CONTRACTED,
}
_RUN_TYPE_BY_STATE = {
    State.SPACE: State.BLANK,
    State.QUOTE: State.SYMBOL,
    State.QUOTE_R: State.WORD,
    State.QUOTE_L: State.WORD,
}


def _next_state(state: State, char_class: CharClass) -> State:
    if char_class >= CharClass.LETTER:
        return _CONTRACTIONS.get((state, char_class), State.WORD)
    if char_class == CharClass.APOSTROPHE:
        return (
            State.SYMBOL
            if state in (State.SPACE, State.SYMBOL, State.QUOTE)
            else State.QUOTE
        )
    return State[char_class.name]


def _begins_piece(prev_state: State, curr_state: State, next_state: State) -> bool:
    prev_run, curr_run, next_run = (
        _RUN_TYPE_BY_STATE.get(state, state)
        for state in (prev_state, curr_state, next_state)
    )
    if curr_run == State.BLANK:
        return prev_run != State.BLANK or next_run != State.BLANK
    in_contraction = curr_state == State.CONTRACTED or (
        next_state == State.CONTRACTED and curr_state != State.QUOTE
    )
    return not in_contraction and prev_state != State.SPACE and prev_run != curr_run


def _plane_classes(plane: int) -> np.ndarray:
    """Classify each code point of a Unicode plane as a letter, number or symbol. Surrogates count as symbols."""
    code_points = np.arange(plane << 16, plane + 1 << 16, dtype="<u4")
    data = np.frombuffer(
        code_points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8
    )
    characters = build_binary_array(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ).cast(pa.large_string())
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_numeric, pc.utf8_is_alpha)
    ]
    return np.select(
        masks, [CharClass.NUMBER, CharClass.LETTER], CharClass.SYMBOL
    ).astype(np.uint8)


@cache
def _class_table() -> np.ndarray:
    table = np.concatenate([_plane_classes(plane) for plane in range(17)])
    table[_WHITE_SPACE] = CharClass.BLANK
    overrides = {
        b" ": CharClass.SPACE,
        b"'": CharClass.APOSTROPHE,
        b"stmd": CharClass.S_T_M_D,
        b"rv": CharClass.R_V,
        b"e": CharClass.E,
        b"l": CharClass.L,
    }
    for chars, char_class in overrides.items():
        table[list(chars)] = char_class
    return table


class _Automaton:
    """Assigns an id to every transition function that a text can produce, and precomputes their composition table."""

    def __init__(self):
        transitions = [
            tuple(_next_state(state, char_class) for state in State)
            for char_class in CharClass
        ]
        start_transitions = [
            (_next_state(State.BLANK, char_class),) * len(State)
            for char_class in CharClass
        ]
        functions = set(transitions + start_transitions)
        while (
            new_functions := {
                self._compose(*pair) for pair in product(functions, repeat=2)
            }
            - functions
        ):
            functions |= new_functions
        function_ids = {
            function: index for index, function in enumerate(sorted(functions))
        }
        self.inside = np.array(
            [function_ids[function] for function in transitions], np.uint16
        )
        self.opening = np.array(
            [function_ids[function] for function in start_transitions], np.uint16
        )
        self.outcome = np.array(
            [function[State.BLANK] for function in function_ids], np.uint16
        )
        self.begins = np.array(
            [_begins_piece(*states) for states in product(State, repeat=3)]
        )
        self._composed = np.array(
            [
                function_ids[self._compose(*pair)]
                for pair in product(function_ids, repeat=2)
            ],
            np.uint16,
        )

    @staticmethod
    def _compose(
        first: tuple[State, ...], second: tuple[State, ...]
    ) -> tuple[State, ...]:
        return tuple(second[state] for state in first)

    def scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan: compose adjacent pairs, recurse, then fill in the even positions."""
        if len(functions) < 2:
            return functions
        table_width = len(self.outcome)
        prefixes = functions.copy()
        prefixes[1::2] = self.scan(
            self._composed.take(functions[:-1:2] * table_width + functions[1::2])
        )
        prefixes[2::2] = self._composed.take(
            prefixes[1:-1:2] * table_width + functions[2::2]
        )
        return prefixes


_automaton = cache(_Automaton)


def piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each piece of the concatenated UTF-8 texts in `data`, followed by `len(data)`."""
    automaton = _automaton()
    classes = _class_table().take(
        np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    )
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    text_bounds = np.unique(np.searchsorted(byte_offsets, text_offsets))
    first_indices = text_bounds[:-1]
    last_indices = text_bounds[1:] - 1

    functions = automaton.inside.take(classes)
    functions[first_indices] = automaton.opening[classes[first_indices]]
    states = automaton.outcome.take(automaton.scan(functions))
    prev_states = np.roll(states, 1)
    next_states = np.roll(states, -1)
    # Sentinel states at text boundaries: CONTRACTED forces a new piece, and BLANK keeps trailing whitespace unsplit.
    prev_states[first_indices], next_states[last_indices] = (
        State.CONTRACTED,
        State.BLANK,
    )
    is_piece_start = automaton.begins.take(
        (prev_states * len(State) + states) * len(State) + next_states
    )
    return np.append(byte_offsets[np.flatnonzero(is_piece_start)], len(data))


def iter_piece_offsets(
    data: np.ndarray, text_offsets: np.ndarray, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield `piece_offsets` for about `chunk_size` bytes at a time. Each array starts at the previous one's last offset.

    The pattern has no lookbehind, and truncating a text affects at most its last two pieces. Each chunk therefore
    defers those to the next chunk, and doubles in size if that would leave it empty.
    """
    start, current_size = 0, chunk_size
    while start < len(data):
        stop = min(start + current_size, len(data))
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop += 1
        offsets = start + piece_offsets(
            data[start:stop], np.clip(text_offsets, start, stop) - start
        )
        stable_offsets = offsets if stop == len(data) else offsets[:-2]
        if len(stable_offsets) > 1:
            yield stable_offsets
            start = int(stable_offsets[-1])
            current_size = chunk_size
        else:
            current_size *= 2
