"""Word hashes of texts, computed for all words of a text at once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def text_blocks(data: bytes) -> Iterator[bytes]:
    """Pieces of about a megabyte, cut at white space, so memory does not grow with a text."""
    start = 0
    while start < len(data):
        space = _SPACE.search(data, start + _BLOCK)
        end = space.start() if space else len(data)
        yield data[start:end]
        start = end


def word_hashes(text: str | None, *beginnings: int) -> np.ndarray:
    """A 64-bit hash of each word: a run of ASCII letters and digits, in lower case, and of other characters beyond ASCII.

    With ``beginnings``, each word has a row of hashes: its own, and one of its
    first bytes for each length given.
    """
    blocks = text_blocks((text or "").lower().encode("utf-8", "replace"))
    hashes = [_hashes(np.frombuffer(block, np.uint8), beginnings) for block in blocks]
    hashes = np.concatenate(hashes) if hashes else np.zeros((0, 1 + len(beginnings)), np.uint64)
    return hashes if beginnings else hashes[:, 0]


def _hashes(data: np.ndarray, beginnings: tuple[int, ...]) -> np.ndarray:
    """Each word's characters as a polynomial in ``_BASE``, modulo 2^64, then mixed."""
    values, (powers, inverses) = _values()[data], _powers(1 << max(12, (len(data)).bit_length()))
    edges = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    values *= powers[:len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    ends = np.stack([ends, *(np.minimum(ends, starts + n) for n in beginnings)], axis=1)
    hashes = (sums[ends] - sums[starts, None]) * inverses[starts, None]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


@cache
def _values() -> np.ndarray:
    """A number for every byte of a word, 0 for the bytes between words."""
    return np.array([i + 1 if i > 127 or chr(i).isalnum() else 0 for i in range(256)], np.uint64)


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``_BASE`` and of its inverse, modulo 2^64."""
    return tuple(
        np.append(np.uint64(1), np.multiply.accumulate(np.full(length - 1, base, np.uint64)))
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )
