"""How byte-level vocabularies write bytes: printable ones as themselves, all others as characters from U+0100 on."""

from __future__ import annotations

_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = (byte for byte in range(256) if byte not in _SHOWN)
CHARACTERS = {byte: chr(byte) for byte in _SHOWN} | {byte: chr(0x100 + i) for i, byte in enumerate(_HIDDEN)}
