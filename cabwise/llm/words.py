"""Words of a text and 64-bit hashes of them and of their windows, for code that runs inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multiplier of the window hash (the 64-bit golden ratio).
MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 2**64)
#: Bytes hashed at once: the tables of powers have this length.
BLOCK = 1 << 16
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def ascii_lower(text: str) -> bytes:
    """The text as UTF-8 with A-Z lower-cased and every other character as it is."""
    return text.encode("utf-8", "surrogatepass").lower()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


#: A 64-bit number for each byte; its lowest eight bits are the byte itself.
BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER)) >> np.uint64(8) << np.uint64(8)
BYTES |= np.arange(256, dtype=np.uint64)
_POWERS = np.cumprod(np.full(BLOCK, MULTIPLIER, np.uint64))
_INVERSES = np.cumprod(np.full(BLOCK, _INVERSE, np.uint64))
_IN_WORD = np.ones(256, bool)
_IN_WORD[np.frombuffer(WHITE_SPACE, np.uint8)] = False


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word; words are the runs between ASCII white space (space, tab to carriage return).

    A word's hash is the sum of its bytes' numbers times powers of the multiplier, so all words of a block come from
    one running sum.
    """
    if len(text) <= BLOCK:
        return _block_hashes(text)
    found, start = [], 0
    while start < len(text):
        end = start + BLOCK
        if end < len(text):
            end = max(text.rfind(space, start, end + 1) for space in WHITE_SPACE)
        if end < start:  # one word is longer than a block
            rest = text[start:].split(None, 1)
            found.append(np.array([xxhash.xxh3_64_intdigest(rest[0])], np.uint64))
            text, start = rest[1] if len(rest) > 1 else b"", 0
        else:
            found.append(_block_hashes(text[start:end]))
            start = end + 1
    return np.concatenate(found)


def _block_hashes(text: bytes) -> np.ndarray:
    own = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(own) + 2, bool)
    inside[1:-1] = _IN_WORD[own]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(own) + 1, np.uint64)
    np.cumsum(BYTES[own] * _POWERS[: len(own)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _INVERSES[starts])


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive values; none if there are fewer values."""
    count = len(values) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = values[:count].copy()
    for i in range(1, size):
        total *= np.uint64(MULTIPLIER)
        total += values[i : i + count]
    return mixed(total)
