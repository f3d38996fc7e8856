"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A column's UTF-8 bytes lie in one buffer, so words are found and hashed for
many texts at once. Texts are taken in row groups of at most
:data:`GROUP_BYTES`; a longer text is cut between words, so memory follows
that limit and not the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _byte_codes() -> np.ndarray:
    """A fixed 64-bit code per byte; A-Z share the codes of a-z."""
    fold = np.arange(256)
    fold[65:91] += 32
    return mix((fold + 1).astype(_U) * _U(_BASE))


def _powers(base: int) -> np.ndarray:
    steps = np.full(GROUP_BYTES + 1, base, _U)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_CODES = _byte_codes()
_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64))


def utf8_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the ``len + 1`` offsets of its rows; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``data``, whose rows start and end at ``bounds``, and the words per row."""
    if not len(data):
        return np.empty(0, _U), np.zeros(len(bounds) - 1, np.int64)
    space = _SPACE[data]
    first = np.empty(len(data), bool)
    last = np.empty(len(data), bool)
    first[0] = last[-1] = True
    first[1:], last[:-1] = space[:-1], space[1:]
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    starts = np.flatnonzero(first & ~space)
    ends = np.flatnonzero(last & ~space) + 1
    sums = np.empty(len(data) + 1, _U)
    sums[0] = 0
    np.cumsum(_CODES[data] * _POWERS[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _INVERSES[starts] + (ends - starts).astype(_U))
    return hashes, np.diff(np.searchsorted(starts, bounds))


def _long_text_words(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text of over :data:`GROUP_BYTES`, cut between words."""
    parts, at = [], 0
    while at < len(data):
        window = data[at:at + GROUP_BYTES]
        spaces = np.flatnonzero(_SPACE[window])
        if len(spaces) or len(window) == len(data) - at:
            end = at + (spaces[-1] + 1 if len(spaces) and at + len(window) < len(data) else len(window))
            parts.append(_hash_words(data[at:end], np.array([0, end - at]))[0])
        else:  # one word as long as the window or longer
            end = at + len(window)
            while end < len(data) and not _SPACE[data[end]]:
                rest = np.flatnonzero(_SPACE[data[end:end + GROUP_BYTES]])
                end = end + rest[0] if len(rest) else min(len(data), end + GROUP_BYTES)
            if end - at == GROUP_BYTES:
                parts.append(_hash_words(data[at:end], np.array([0, end - at]))[0])
                at = end
                continue
            digest = hashlib.blake2b(data[at:end].tobytes().lower(), digest_size=8).digest()
            parts.append(np.frombuffer(digest, _U))
        at = end
    return np.concatenate(parts)


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, word hashes, words per row)`` for consecutive groups of rows.

    A word is a run of bytes other than space and the controls 9 to 13;
    A-Z count as a-z.
    """
    data, offsets = utf8_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1
        if end > row:
            hashes, counts = _hash_words(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        else:
            end = row + 1
            hashes = _long_text_words(data[offsets[row]:offsets[end]])
            counts = np.array([len(hashes)])
        yield row, hashes, counts
        row = end


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` of every text.

    A shingle is ``size`` consecutive words; a text of fewer words, but not
    none, has its whole word sequence as its one shingle.
    """
    for first, words, counts in word_hashes(column):
        rolled = np.zeros(max(len(words) - size + 1, 0), _U)
        for step in range(size):
            rolled = rolled * _U(0x100000001B3) + words[step:len(words) - size + 1 + step]
        rolled = mix(rolled)
        at = 0
        for row, count in enumerate(counts.tolist(), first):
            if count >= size:
                yield row, np.unique(rolled[at:at + count - size + 1])
            elif count:
                short = _U(count)
                for word in words[at:at + count]:
                    short = mix(np.array([short], _U) * _U(0x100000001B3) + word)[0]
                yield row, np.array([short], _U)
            else:
                yield row, np.empty(0, _U)
            at += count
