"""The printable sign that byte-level vocabularies write for each byte."""

from __future__ import annotations


def _signs() -> list[str]:
    """Printable Latin-1 signs stand for themselves; the other bytes take the signs from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


#: The sign of each byte.
BYTE_SYMBOLS = _signs()

