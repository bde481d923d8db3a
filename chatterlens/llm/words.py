"""Words of whole columns of texts as 64-bit numbers, without a Python step per row or word.

A word's number is a polynomial over its bytes, read off running sums over the
column's bytes.  Different words share a number about once in 2**60 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes between words: space, and tab to carriage return.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII bytes that aren't letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Every byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Bytes whose running sums are held at once (a longer word is held whole).
_STRETCH = 1 << 19
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, _STRETCH + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over their range."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's start in them, then the end (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every word, in order; ``between`` marks the bytes that part words."""
    inside = ~between[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(opens)
    return np.searchsorted(offsets, starts, "right") - 1, starts, np.flatnonzero(closes) + 1


def blank_led_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every word with the blanks before it; blanks that end a text stand alone."""
    opens = BLANK[data]
    opens[1:] &= ~opens[:-1]
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(opens)
    return np.searchsorted(offsets, starts, "right") - 1, starts, np.append(starts[1:], len(data))[:len(starts)]


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """Each word's number; bytes that are equal under ``fold`` count as equal."""
    numbers = np.empty(len(starts), np.uint64)
    for at, to in _stretches(starts, ends):
        low, high = int(starts[at]), int(ends[to - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((fold[data[low:high]].astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, high - low),
                  out=sums[1:])
        here = starts[at:to] - low
        numbers[at:to] = (sums[ends[at:to] - low] - sums[here]) * _powers_of(_INVERSE, high - low)[here]
    return mixed(numbers)


def _stretches(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _STRETCH, "right")))
        yield at, to
        at = to


def shingles(rows: np.ndarray, numbers: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every run of ``width`` words; a row with fewer words is one run as a whole."""
    if not len(rows):
        return rows, numbers
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    counts = np.diff(np.r_[first, len(rows)])
    left = np.repeat(first + counts, counts) - np.arange(len(rows))  # words from here to the row's end
    total = np.zeros(len(rows), np.uint64)
    for step in range(width):
        held = left > step
        ahead = np.arange(len(rows))[held] + step
        total[held] = total[held] * np.uint64(_BASE) + numbers[ahead]
    whole = left >= width
    whole[first[counts < width]] = True
    return rows[whole], mixed(total[whole])
