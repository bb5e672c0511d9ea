r"""Vectorized pre-tokenization for GPT-2 style byte-level BPE, equivalent to this regular expression:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, and each class defines a transition function of a small finite automaton.
Function composition is associative, so a parallel prefix scan (Hillis and Steele, 1986) computes the state after
every code point at once. The previous, current and next states then determine whether a piece starts there.
"""

import sys
from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.blocks import TextBlock, to_code_points

# A contraction is completed by a single ``SUFFIX`` letter, by ``RV`` then ``E``, or by ``L`` then ``L``.
Class = IntEnum("Class", "OTHER LETTER NUMBER SPACE BLANK QUOTE SUFFIX RV E L", start=0)
# The kind of sequence the last code point belongs to. ``EDGE`` is a sentinel before and after each text.
State = IntEnum(
    "State",
    "EDGE OTHERS LETTERS NUMBERS SPACE BLANK QUOTE QUOTE_RV QUOTE_L CONTRACTION",
    start=0,
)

# The code points with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITESPACE_CODE_POINTS += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_EXPLICIT_CHAR_CLASSES = {
    " ": Class.SPACE,
    "'": Class.QUOTE,
    "stmd": Class.SUFFIX,
    "rv": Class.RV,
    "e": Class.E,
    "l": Class.L,
}
_CONTRACTION_TRANSITIONS = {
    (State.QUOTE, Class.SUFFIX): State.CONTRACTION,
    (State.QUOTE, Class.RV): State.QUOTE_RV,
    (State.QUOTE, Class.L): State.QUOTE_L,
    (State.QUOTE_RV, Class.E): State.CONTRACTION,
    (State.QUOTE_L, Class.L): State.CONTRACTION,
}
_RUN_STATE_BY_CLASS = {
    Class.OTHER: State.OTHERS,
    Class.NUMBER: State.NUMBERS,
    Class.SPACE: State.SPACE,
    Class.BLANK: State.BLANK,
}
_CONTINUATION_STATES = {
    State.LETTERS: (State.LETTERS, State.QUOTE_RV, State.QUOTE_L),
    State.NUMBERS: (State.NUMBERS,),
    State.OTHERS: (State.OTHERS, State.QUOTE),
}


def find_piece_starts(block: TextBlock) -> np.ndarray:
    """Return the starting byte offset of each piece. ``block`` must contain valid UTF-8."""
    code_points = to_code_points(block.data.tobytes().decode())
    text_offsets = np.unique(block.character_offsets())
    states = _compute_states(
        _build_char_class_table().take(code_points), text_offsets[:-1]
    ).astype(np.uint16)
    prev_states = np.roll(states, 1)
    next_states = np.roll(states, -1)
    prev_states[text_offsets[:-1]] = next_states[text_offsets[1:] - 1] = State.EDGE
    is_start = _build_start_table().take(
        (prev_states * len(State) + states) * len(State) + next_states
    )
    return np.flatnonzero(block.starts_character()).compress(is_start)


def _compute_states(char_classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    transitions, composition_table = _build_transition_functions()
    transition_ids = char_classes + np.uint16(len(State))
    transition_ids[text_starts] = transitions[transition_ids[text_starts], State.EDGE]
    # Ids below len(State) are constant functions, i.e. resolved states. A state depends only on the last few code
    # points, so the scan converges after a few doublings.
    stride = 1
    while transition_ids.max(initial=0) >= len(State):
        transition_ids[stride:] = composition_table.take(
            transition_ids[:-stride] * len(transitions) + transition_ids[stride:]
        )
        stride *= 2
    return transition_ids


def _next_state(state: State, char_class: Class) -> State:
    if char_class == Class.QUOTE:
        return (
            State.OTHERS
            if state in (State.SPACE, State.OTHERS, State.QUOTE)
            else State.QUOTE
        )
    return _CONTRACTION_TRANSITIONS.get((state, char_class)) or _RUN_STATE_BY_CLASS.get(
        char_class, State.LETTERS
    )


def _is_piece_start(prev_state: State, state: State, next_state: State) -> bool:
    whitespace_states = State.SPACE, State.BLANK
    if state in whitespace_states:
        return prev_state not in whitespace_states or next_state not in (
            *whitespace_states,
            State.EDGE,
        )
    if state in (State.QUOTE_RV, State.QUOTE_L):
        return next_state != State.CONTRACTION
    if state in _CONTINUATION_STATES:
        return prev_state not in (State.SPACE, *_CONTINUATION_STATES[state])
    return state == State.QUOTE


@cache
def _build_transition_functions() -> tuple[np.ndarray, np.ndarray]:
    """Return all reachable transition functions and their composition table.

    Constant functions come first, then one function per character class, then the remaining compositions.
    """
    transitions = [(state,) * len(State) for state in State]
    transitions += [
        tuple(_next_state(state, char_class) for state in State) for char_class in Class
    ]
    for transition in transitions:
        candidates = (
            tuple(_next_state(state, char_class) for state in transition)
            for char_class in Class
        )
        transitions += [
            candidate
            for candidate in dict.fromkeys(candidates)
            if candidate not in transitions
        ]
    composition_table = [
        transitions.index(tuple(second[state] for state in first))
        for first, second in product(transitions, repeat=2)
    ]
    return np.array(transitions, np.uint16), np.array(composition_table, np.uint16)


@cache
def _build_start_table() -> np.ndarray:
    return np.array([_is_piece_start(*states) for states in product(State, repeat=3)])


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses Arrow's Unicode tables because, like those of the tokenizers, they are newer than Python's.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    block = TextBlock.of([code_points.tobytes().decode("utf-32-le")])
    offsets = np.append(np.flatnonzero(block.starts_character()), len(block.data))
    characters = TextBlock(block.data, offsets).to_arrow().view(pa.large_string())
    char_classes = np.full(sys.maxunicode + 1, Class.OTHER, np.uint8)
    char_classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = Class.LETTER
    char_classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = Class.NUMBER
    char_classes[_WHITESPACE_CODE_POINTS] = Class.BLANK
    for charset, char_class in _EXPLICIT_CHAR_CLASSES.items():
        char_classes[to_code_points(charset)] = char_class
    return char_classes
