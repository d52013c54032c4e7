r"""Pre-tokenize texts into pieces for byte-level BPE, without a regular expression.

The pieces are the successive matches of the standard GPT-2 split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Code points are mapped to a few character classes that also encode the pattern's lookahead. Each
class defines a transition function of a small finite-state machine. Function composition is
associative, so a vectorised prefix scan gives the state at every position without a per-character
loop.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareweather.llm import arrays

# Contraction suffixes that form a separate piece together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _CharClass(IntEnum):
    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3  # whitespace followed by more whitespace or the end of the text
    LAST_BLANK = 4  # whitespace followed by non-whitespace
    LAST_SPACE = 5  # U+0020 followed by non-whitespace; becomes part of the next piece
    SHORT_CONTRACTION = 6  # apostrophe before a one-letter suffix, as in 's
    LONG_CONTRACTION = 7  # apostrophe before a two-letter suffix, as in 'll


class _State(IntEnum):
    BETWEEN = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    BLANKS = 4
    AFTER_SPACE = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


_START_STATE_BY_CLASS = {
    _CharClass.OTHER: _State.OTHERS,
    _CharClass.LETTER: _State.LETTERS,
    _CharClass.NUMBER: _State.NUMBERS,
    _CharClass.BLANK: _State.BLANKS,
    _CharClass.LAST_BLANK: _State.BETWEEN,
    _CharClass.LAST_SPACE: _State.AFTER_SPACE,
    _CharClass.SHORT_CONTRACTION: _State.ONE_TO_GO,
    _CharClass.LONG_CONTRACTION: _State.TWO_TO_GO,
}


def find_piece_starts(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each piece. The packed texts must be valid UTF-8."""
    code_points = np.frombuffer(content.tobytes().decode().encode("utf-32-le"), "<u4")
    positions = _code_point_starts(content)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(positions, offsets)] = True
    classes = _classify_code_points(code_points, is_text_start)
    prev_states = _scan_preceding_states(classes, is_text_start)
    return positions[
        _build_piece_start_table().take(prev_states * len(_CharClass) + classes)
    ]


def _step(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state == _State.TWO_TO_GO and char_class == _CharClass.LETTER:
        return _State.ONE_TO_GO, False
    if state == _State.ONE_TO_GO and char_class == _CharClass.LETTER:
        return _State.BETWEEN, False
    if (
        state in (_State.OTHERS, _State.AFTER_SPACE)
        and char_class >= _CharClass.SHORT_CONTRACTION
    ):
        return _State.OTHERS, False
    extends_run = (
        char_class <= _CharClass.BLANK and state == _START_STATE_BY_CLASS[char_class]
    )
    has_leading_space = char_class <= _CharClass.NUMBER and state == _State.AFTER_SPACE
    return _START_STATE_BY_CLASS[char_class], not (extends_run or has_leading_space)


@cache
def _build_piece_start_table() -> np.ndarray:
    return np.array(
        [_step(state, char_class)[1] for state in _State for char_class in _CharClass]
    )


@cache
def _build_composition_table() -> tuple[np.ndarray, np.ndarray]:
    """Assign an id to every composition of the character classes' transition functions.

    A constant function's id is the state it returns. Returns the transition id of each class and a
    table whose entry (f, g) is the id of applying f, then g.
    """
    class_transitions = [
        tuple(_step(state, char_class)[0] for state in _State)
        for char_class in _CharClass
    ]
    transitions = list(
        dict.fromkeys(
            [*((state,) * len(_State) for state in _State), *class_transitions]
        )
    )

    def compose(
        first: tuple[_State, ...], second: tuple[_State, ...]
    ) -> tuple[_State, ...]:
        return tuple(second[state] for state in first)

    for first in transitions:
        transitions.extend(
            sorted(
                {compose(first, second) for second in class_transitions}
                - {*transitions}
            )
        )
    table = [
        [transitions.index(compose(first, second)) for second in transitions]
        for first in transitions
    ]
    return np.array([*map(transitions.index, class_transitions)], np.uint8), np.array(
        table, np.uint8
    )


def _scan_preceding_states(
    classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Compute the state before each character with a Hillis-Steele prefix scan.

    The scan stops once the composed transition at every position is constant.
    """
    transition_ids, composition_table = _build_composition_table()
    prefix = np.empty(len(classes) + 1, np.uint8)
    prefix[1:] = transition_ids.take(classes)
    prefix[is_text_start] = _State.BETWEEN
    stride = 1
    while prefix.max() >= len(_State):
        prefix[stride:] = composition_table.take(
            prefix[:-stride] * np.uint16(len(composition_table)) + prefix[stride:]
        )
        stride *= 2
    return prefix[:-1]


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    classes = _build_class_table().take(code_points)
    is_whitespace = classes == _CharClass.BLANK
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), _CharClass.LAST_SPACE, _CharClass.LAST_BLANK
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = _CharClass.SHORT_CONTRACTION + len(suffix) - 1
    return classes


@cache
def _build_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class using Arrow's Unicode data."""
    code_points = np.concatenate(
        (np.arange(0xD800), np.arange(0xE000, 0x110000))
    ).astype("<u4")
    content = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    offsets = np.append(_code_point_starts(content), len(content))
    characters = arrays.unpacked(content, offsets).cast(pa.large_string())
    table = np.full(0x110000, _CharClass.OTHER, np.uint8)
    for char_class, predicate in (
        (_CharClass.LETTER, pc.utf8_is_alpha),
        (_CharClass.NUMBER, pc.utf8_is_numeric),
        (_CharClass.BLANK, pc.utf8_is_space),
    ):
        table[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    # Arrow treats the four information separators as whitespace; Unicode's White_Space does not.
    table[0x1C:0x20] = _CharClass.OTHER
    return table


def _code_point_starts(content: np.ndarray) -> np.ndarray:
    return np.flatnonzero(content & 0xC0 != 0x80)
