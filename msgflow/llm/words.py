"""Words and word shingles of Arrow text columns, hashed with numpy.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  Every
step works on the bytes of many texts at once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256)
    white = (codes == 32) | ((codes >= 9) & (codes <= 13))
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes) + 1
    return white, lower.astype(np.uint64)


def sized(texts: list[str | None], size: int) -> Iterator[list[str | None]]:
    """Consecutive texts of about ``size`` characters together."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text or "")
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a column into blocks of whole texts of about ``size`` bytes: the
    bytes and the offsets of the texts in them.  Null texts are empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1, row + 1)
        yield data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the bytes between each start and end, with A-Z lower-cased."""
    power, inverse = _powers(1 << max(len(data) - 1, 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_tables()[1][data] * power[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    return _mix(hashes + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin and end."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_tables()[0][data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def line_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All lines of several texts: the number of each one's text, where it starts
    and ends, and its key's hash and length in code points.

    The key is the line without ASCII white space at its ends, A-Z lower-cased.
    An empty text is one empty line.
    """
    breaks = np.flatnonzero(data == 10)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    solid = np.flatnonzero(~_tables()[0][data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = last > first
    begin, end = starts.copy(), starts.copy()
    begin[some], end[some] = solid[first[some]], solid[last[some] - 1] + 1
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return row, starts, ends, span_hashes(data, begin, end), points[end] - points[begin]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words.

    A text with fewer words has one shingle, all of it; one without words has
    none.
    """
    scale = np.uint64(_BASE)
    for data, offsets in text_blocks(texts):
        words, bounds = word_hashes(data, offsets)
        rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for i in range(width):
            rolled = rolled * scale + words[i : i + len(rolled)]
        rolled = _mix(rolled)
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - begin >= width:
                yield np.unique(rolled[begin : end - width + 1])
            elif end > begin:
                whole = np.full(1, end - begin, np.uint64)
                for word in words[begin:end]:
                    whole = whole * scale + word
                yield _mix(whole)
            else:
                yield np.empty(0, np.uint64)
