"""Lower-cased words of UTF-8 texts, read in slices so that a very long text needs little memory.

A word is a run of ASCII letters, ASCII digits and characters outside ASCII; only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

_KEPT = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_CLEANED = bytes(b if b in _KEPT else 0x20 for b in bytes(range(256)).lower())
SLICE_BYTES = 1 << 20


def word_slices(text: bytes | None, size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists that cover about ``size`` bytes each."""
    cleaned = (text or b"").translate(_CLEANED)
    start = 0
    while start < len(cleaned):
        end = cleaned.find(b" ", start + size)
        end = len(cleaned) if end < 0 else end
        yield cleaned[start:end].split()
        start = end
