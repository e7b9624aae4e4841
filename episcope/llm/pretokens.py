"""Splitting text into pre-tokens with a state machine run as an associative scan.

The split is that of the byte-level BPE pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every character belongs to a class, and every class is a function from the
state before the character to the state after it. Functions compose
associatively, so the states of all characters come from a blocked prefix scan
over whole arrays instead of a loop over characters. Long texts are scanned in
stretches, cut where a token starts whatever surrounds the place.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

# Character classes. Letters that can follow an apostrophe have their own.
(END, LETTER, ONE_LETTER_SUFFIX, BEFORE_E, LETTER_E, LETTER_L, DIGIT, SPACE, BLANK, QUOTE,
 SYMBOL) = range(11)

# States: what the token that holds the last character is so far.
START, WORD, NUMBER, SYMBOLS, AFTER_SPACE, AFTER_BLANK, QUOTED, NEEDS_E, NEEDS_L, SUFFIX = range(10)

WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BLOCK = 256
STRETCH = 1 << 18


def _next_state(state: int, kind: int) -> int:
    if kind == QUOTE:
        return SYMBOLS if state in (AFTER_SPACE, SYMBOLS, QUOTED) else QUOTED
    if kind == ONE_LETTER_SUFFIX and state == QUOTED:
        return SUFFIX
    if kind == BEFORE_E and state == QUOTED:
        return NEEDS_E
    if kind == LETTER_L and state == QUOTED:
        return NEEDS_L
    if (kind, state) in ((LETTER_E, NEEDS_E), (LETTER_L, NEEDS_L)):
        return SUFFIX
    return {END: START, DIGIT: NUMBER, SPACE: AFTER_SPACE, BLANK: AFTER_BLANK,
            SYMBOL: SYMBOLS}.get(kind, WORD)


def _starts_token(before: int, after: int) -> bool:
    """Whether a character other than white space starts a token."""
    joined = {
        WORD: (WORD, AFTER_SPACE, NEEDS_E, NEEDS_L),
        SUFFIX: (QUOTED, NEEDS_E, NEEDS_L), NEEDS_E: (QUOTED,), NEEDS_L: (QUOTED,),
        NUMBER: (NUMBER, AFTER_SPACE), SYMBOLS: (SYMBOLS, AFTER_SPACE, QUOTED),
        AFTER_SPACE: (AFTER_SPACE, AFTER_BLANK), AFTER_BLANK: (AFTER_SPACE, AFTER_BLANK),
    }
    return before not in joined.get(after, ())


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    by_category = {"L": LETTER, "N": DIGIT}
    classes = np.array([by_category.get(unicodedata.category(chr(c))[0], SYMBOL)
                        for c in range(0x110000)], dtype=np.uint8)
    classes[WHITE_SPACE] = BLANK
    for characters, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", ONE_LETTER_SUFFIX),
                             ("rv", BEFORE_E), ("e", LETTER_E), ("l", LETTER_L)):
        classes[[ord(c) for c in characters]] = kind
    return classes


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions the classes can compose to: each class's, compositions, and values by state."""
    single = [tuple(_next_state(s, kind) for s in range(10)) for kind in range(11)]
    known = list(dict.fromkeys(single))
    for f in known:  # grows while it is read
        known += [h for g in single if (h := tuple(g[s] for s in f)) not in known]
    number = {f: i for i, f in enumerate(known)}
    compose = np.array([[number[tuple(g[s] for s in f)] for g in known] for f in known], dtype=np.uint8)
    return (np.array([number[f] for f in single], dtype=np.uint8), compose.ravel(),
            np.array(known, dtype=np.uint8).ravel())


def _scan(functions: np.ndarray) -> np.ndarray:
    """Composition of all functions up to each position."""
    _, compose, values = _functions()
    n, many = len(functions), len(values) // 10
    if n <= 1:
        return functions.copy()
    rows = -(-n // BLOCK)
    grid = np.zeros(rows * BLOCK, dtype=np.uint8)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, BLOCK).T)
    for i in range(1, BLOCK):
        grid[i] = compose[grid[i - 1].astype(np.intp) * many + grid[i]]
    if rows > 1:
        before = _scan(grid[-1])[:-1].astype(np.intp) * many
        for i in range(BLOCK):
            grid[i, 1:] = compose[before + grid[i, 1:]]
    return grid.T.ravel()[:n]


def token_bounds(classes: np.ndarray) -> np.ndarray:
    """Positions where a token starts or a text ends, for texts that each close with ``END``."""
    single, _, values = _functions()
    after = values[_scan(single[classes]).astype(np.intp) * 10 + START]
    before = np.concatenate([[np.uint8(START)], after[:-1]])
    table = np.array([[_starts_token(b, a) for a in range(10)] for b in range(10)]).ravel()
    starts = table[before.astype(np.intp) * 10 + after]
    # An apostrophe, r or v and no e: the letter was the start of a word.
    unfinished = ((before == NEEDS_E) | (before == NEEDS_L)) & (after != SUFFIX)
    starts[np.flatnonzero(unfinished) - 1] = True
    # The last of several white-space characters belongs to what follows it.
    white = (after == AFTER_SPACE) | (after == AFTER_BLANK)
    starts[:-1] |= white[:-1] & ~white[1:] & (classes[1:] != END)
    starts[classes == END] = True
    return np.flatnonzero(starts)


def stretches(text: str, limit: int = STRETCH) -> Iterator[str]:
    """Parts of a text with at most ``limit`` characters that can be split into tokens on their own.

    A part is longer only where it holds no sure start of a token, as in one endless word.
    """
    start, size = 0, limit
    while len(text) - start > size:
        classes = character_classes()[np.frombuffer(text[start:start + size].encode("utf-32-le"), dtype="<u4")]
        white, digit = (classes == SPACE) | (classes == BLANK), classes == DIGIT
        letter = ~white & ~digit & (classes != QUOTE) & (classes != SYMBOL)
        after_word = (letter[:-1] & ~letter[1:]) | (digit[:-1] & ~digit[1:])
        sure = np.flatnonzero(after_word | (white[1:] & ~white[:-1]))
        if len(sure):
            end = start + int(sure[-1]) + 1
            yield text[start:end]
            start, size = end, limit
        else:
            size *= 2
    yield text[start:]
