r"""Pre-tokenize texts according to the GPT-2 split pattern, without a regex engine.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

With its lookahead encoded in the character classes, the pattern is a small finite automaton.
Each code point maps to a state transition function. Function composition is associative, so a
prefix scan computes the state at every position in a few vectorized operations.
"""

from __future__ import annotations

import numpy as np

from themeloom.llm.ragged import Ragged
from themeloom.llm.words import (
    LETTER,
    NUMBER,
    SPACE,
    SYMBOL,
    byte_classes,
    is_code_point_start,
)

# Lookahead classes: an apostrophe before a one- or two-letter contraction suffix, and a space or
# other whitespace character immediately before non-whitespace.
APOSTROPHE_1, APOSTROPHE_2, LAST_BLANK, LAST_SPACE = range(4, 8)
CONTRACTION_SUFFIXES = {
    APOSTROPHE_1: [b"s", b"t", b"m", b"d"],
    APOSTROPHE_2: [b"re", b"ve", b"ll"],
}
# States 0 to 3 are runs of the base classes. The others follow a completed piece or a leading
# space, or count the remaining letters of a contraction suffix.
BETWEEN, AFTER_BLANK, ONE_TO_GO, TWO_TO_GO = range(4, 8)
N_CLASSES = N_STATES = 8


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of this class starts a new piece."""
    if state in (ONE_TO_GO, TWO_TO_GO) and char_class == LETTER:
        return (BETWEEN if state == ONE_TO_GO else ONE_TO_GO), False
    if char_class in (LAST_BLANK, LAST_SPACE):
        return (AFTER_BLANK if char_class == LAST_BLANK else BETWEEN), True
    if char_class in (LETTER, NUMBER, SYMBOL):
        return char_class, state not in (char_class, AFTER_BLANK)
    if char_class == SPACE:
        return SPACE, state != SPACE
    if state in (SYMBOL, AFTER_BLANK):
        return SYMBOL, False
    return (ONE_TO_GO if char_class == APOSTROPHE_1 else TWO_TO_GO), True


def _build_transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Enumerate all reachable transition functions and build their lookup tables.

    Function `c` is the transition for class `c`, and function `N_CLASSES + c` is its variant at
    the start of a text. Both tables are indexed by `function + 256 * x`. The first gives the
    result of applying the function and then function x; the second gives whether class x starts
    a new piece after the function.
    """
    states = range(N_STATES)
    classes = range(N_CLASSES)
    functions = [tuple(_transition(state, c)[0] for state in states) for c in classes]
    functions += [(_transition(BETWEEN, c)[0],) * N_STATES for c in classes]
    for function in functions:
        for next_function in functions[:N_CLASSES]:
            if (
                composition := tuple(next_function[state] for state in function)
            ) not in functions:
                functions.append(composition)

    composed = np.zeros((256, 256), np.uint8)
    begins_piece = np.zeros((256, 256), bool)
    for index, function in enumerate(functions):
        begins_piece[:N_CLASSES, index] = [
            _transition(function[BETWEEN], c)[1] for c in classes
        ]
        composed[: len(functions), index] = [
            functions.index(tuple(next_function[state] for state in function))
            for next_function in functions
        ]
    return composed.ravel(), begins_piece.ravel()


COMPOSED, BEGINS_PIECE = _build_transition_tables()


def _pack_function_pairs(
    functions: np.ndarray, next_functions: np.ndarray
) -> np.ndarray:
    return next_functions.astype(np.uint16) << 8 | functions


def _scan(functions: np.ndarray) -> np.ndarray:
    """Compose functions in an inclusive prefix scan. Recursive halving keeps the work linear."""
    if len(functions) < 2:
        return functions
    evens, odds = functions[0::2], functions[1::2]
    scanned = functions.copy()
    scanned[1::2] = pair_scan = _scan(
        COMPOSED.take(_pack_function_pairs(evens[: len(odds)], odds))
    )
    scanned[2::2] = COMPOSED.take(
        _pack_function_pairs(pair_scan[: len(evens) - 1], evens[1:])
    )
    return scanned


def _classes_with_lookahead(chars: Ragged, classes: np.ndarray) -> np.ndarray:
    """Refine character classes using lookahead. `chars` holds each code point's first byte."""
    is_last_space = (classes == SPACE) & (np.roll(classes, -1) != SPACE)
    is_last_space[chars.firsts - 1] = False
    refined = classes.copy()
    spaces = np.flatnonzero(is_last_space)
    refined[spaces] = np.where(chars.values[spaces] == ord(" "), LAST_BLANK, LAST_SPACE)

    apostrophes = np.flatnonzero(chars.values == ord("'"))
    text_ends = chars.offsets[np.searchsorted(chars.offsets, apostrophes, side="right")]
    for char_class, suffixes in CONTRACTION_SUFFIXES.items():
        for suffix in suffixes:
            matches = apostrophes[apostrophes + len(suffix) < text_ends]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[chars.values[matches + offset] == letter]
            refined[matches] = char_class
    return refined


def find_piece_starts(texts: Ragged) -> Ragged:
    """Return the start of each piece in each UTF-8 text, as byte offsets into the batch."""
    is_first_byte = is_code_point_start(texts.values)
    chars = texts.where(is_first_byte)
    classes = _classes_with_lookahead(chars, byte_classes(texts.values)[is_first_byte])
    functions = classes.copy()
    functions[chars.firsts] += N_CLASSES
    begins_piece = BEGINS_PIECE.take(
        _pack_function_pairs(np.roll(_scan(functions), 1), classes)
    )
    begins_piece[chars.firsts] = True

    is_start = np.zeros(len(texts.values), bool)
    is_start[is_first_byte] = begins_piece
    starts = np.flatnonzero(is_start)
    return Ragged(starts, np.searchsorted(starts, texts.offsets))
