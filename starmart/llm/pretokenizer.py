r"""Pre-tokenize texts for byte-level BPE using vectorized array operations instead of a regex.

The resulting pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is classified with a lookahead of two, and each class defines a transition function
of a small finite automaton. Function composition is associative, so a parallel prefix scan yields
the state before every code point at once. The state and class determine whether a piece starts.
"""

from __future__ import annotations

import sys
from functools import cache
from itertools import product

import numpy as np
import tiktoken

# Code point classes. The last four depend on lookahead.
MARK, LETTER, DIGIT, BLANK, LAST_SPACE, LAST_BLANK, QUOTE_OF_1, QUOTE_OF_2 = CLASSES = (
    range(8)
)
# Automaton states: the type of the current piece, or the number of letters left in a contraction.
CLOSED, MARKS, LETTERS, DIGITS, BLANKS, SPACE, TAKES_1, TAKES_2 = STATES = range(8)

CONTRACTIONS = {QUOTE_OF_1: ("s", "t", "m", "d"), QUOTE_OF_2: ("re", "ve", "ll")}


def _transition(state: int, kind: int) -> tuple[int, bool]:
    """Return the next state and whether the code point starts a new piece."""
    if kind == LETTER and state in (TAKES_1, TAKES_2):
        return (TAKES_1 if state == TAKES_2 else CLOSED), False
    if kind in CONTRACTIONS and state not in (MARKS, SPACE):
        return (TAKES_1 if kind == QUOTE_OF_1 else TAKES_2), True
    if kind in (LAST_SPACE, LAST_BLANK):
        return (SPACE if kind == LAST_SPACE else CLOSED), True
    if kind == BLANK:
        return BLANKS, state != BLANKS
    next_state = {LETTER: LETTERS, DIGIT: DIGITS}.get(kind, MARKS)
    return next_state, state not in (next_state, SPACE)


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build all composed transition functions, their composition table and the piece-start table.

    Function i is the transition function of class i. The composition table is indexed by
    256 * first + second, in order of application.
    """
    transitions = [[_transition(state, kind) for state in STATES] for kind in CLASSES]
    functions = [tuple(state for state, _ in row) for row in transitions]
    for func in functions:
        composites = {
            tuple(functions[kind][state] for state in func) for kind in CLASSES
        }
        functions += sorted(composites.difference(functions))
    composed = np.zeros((256, 256), np.uint8)
    for (row, first), (column, second) in product(enumerate(functions), repeat=2):
        composed[row, column] = functions.index(tuple(second[state] for state in first))
    starts = np.array([[is_start for _, is_start in row] for row in transitions])
    return np.array(functions, np.uint8), composed.ravel(), starts.ravel()


@cache
def class_table() -> np.ndarray:
    """Return a lookup table from code point to class.

    Token ids must match tiktoken's, and Python's Unicode tables lag behind that library's, so
    class membership is read from tiktoken once.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    ranks = {bytes([byte]): byte for byte in range(256)}
    table = np.full(sys.maxunicode + 1, MARK, np.uint8)
    for kind, regex in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (BLANK, r"\s")):
        encoding = tiktoken.Encoding(
            regex, pat_str=regex, mergeable_ranks=ranks, special_tokens={}
        )
        matched_chars = encoding.decode(encoding.encode_ordinary(all_chars))
        table[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = kind
    return table


def find_piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each piece in `data`, whose UTF-8 texts `offsets` delimit."""
    if not len(data):
        return np.empty(0, np.int64)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    is_last = np.zeros(len(code_points), bool)
    is_last[np.searchsorted(char_starts, offsets[1:]) - 1] = True
    kinds = _classify_code_points(code_points, is_last)

    functions, composed, starts = _build_automaton()
    is_constant = (functions == functions[:, :1]).all(axis=1)
    # Treat each text's last code point as LAST_BLANK, which ends the piece from any state.
    prefix = np.roll(np.where(is_last, np.uint8(LAST_BLANK), kinds), 1)
    stride = 1
    # A constant function does not depend on earlier input, so the scan can stop early.
    while not is_constant.take(prefix).all():
        prefix[stride:] = composed.take(
            prefix[:-stride].astype(np.uint16) << 8 | prefix[stride:]
        )
        stride *= 2
    return char_starts[
        starts.take(kinds * np.uint8(len(STATES)) + functions[:, 0].take(prefix))
    ]


def _classify_code_points(code_points: np.ndarray, is_last: np.ndarray) -> np.ndarray:
    kinds = class_table().take(code_points)
    last_blanks = np.flatnonzero(
        (kinds[:-1] == BLANK) & (kinds[1:] != BLANK) & ~is_last[:-1]
    )
    kinds[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "), LAST_SPACE, LAST_BLANK
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for kind, suffixes in CONTRACTIONS.items():
        for suffix in suffixes:
            matches = apostrophes
            for offset, letter in enumerate(suffix):
                matches = matches[~is_last[matches + offset]]
                matches = matches[code_points[matches + offset + 1] == ord(letter)]
            kinds[matches] = kind
    return kinds
