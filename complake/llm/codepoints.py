"""Texts as arrays of code points, for steps that look at every character."""

from collections.abc import Iterator
from functools import cache

import numpy as np

#: Code points handled at once: bounds the memory of a step, whatever the batch.
SLICE = 1 << 21


@cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


@cache
def lower_table() -> np.ndarray:
    """The lower case of each code point, where that is a single one."""
    lowered = ((i, chr(i).lower()) for i in range(0x110000))
    return np.fromiter((ord(x) if len(x) == 1 else i for i, x in lowered), dtype=np.uint32, count=0x110000)


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about SLICE characters together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts, each followed by a line feed, as one array, and where each begins."""
    ends = np.cumsum([0] + [len(t) + 1 for t in texts])
    return codes("\n".join(texts) + "\n"), ends


def trigram_hash(before: np.ndarray, here: np.ndarray, after: np.ndarray, bits: int) -> np.ndarray:
    """A hash of ``bits`` bits of three neighbouring code points (unsigned, 32 bits wide)."""
    mixed = before * np.uint32(0x9E3779B1) ^ here * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - bits)
