"""Splitting whole texts into words with one pass over their bytes."""

from __future__ import annotations

from collections.abc import Iterable
from zlib import crc32

import numpy as np

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_ALPHANUMERIC = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_LOWER = bytes(range(256)).lower()


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().translate(_ALPHANUMERIC).split()


def spaced_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words between ASCII white space."""
    data = (text or "").encode()
    return (data.translate(_LOWER) if lower else data).split()


def word_slots(words: Iterable[bytes], bits: int) -> np.ndarray:
    """The low bits of each word's CRC-32, as Spark's ``crc32`` computes it too."""
    return np.fromiter(map(crc32, words), dtype=np.uint32) & np.uint32((1 << bits) - 1)
