"""Words of many texts at once, as numpy arrays over an Arrow column.

A word is a run of bytes other than space and the control characters tab to carriage return.
Words are compared by a 64-bit polynomial hash of their bytes, computed for all words of a
batch in a few vector operations.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 19

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash multiplier and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES) + 1
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for every pair of ``starts`` and ``ends``."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and where each text begins (NULL: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some megabytes of texts at a time: the first text's index, the bytes, and where each begins."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def byte_values(data: np.ndarray, fold_case: bool) -> np.ndarray:
    """Values to hash for bytes; with ``fold_case`` A to Z count as a to z."""
    return (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line; lines are parted by line feeds, and every text has one at least."""
    breaks = np.flatnonzero(data == 10)
    n_lines = np.diff(np.searchsorted(breaks, offsets)) + 1
    owner = np.repeat(np.arange(len(n_lines)), n_lines)
    last = np.append(owner[1:] != owner[:-1], True)
    starts, ends = np.empty(len(owner), np.int64), np.empty(len(owner), np.int64)
    ends[~last], ends[last] = breaks, offsets[1:]
    first = np.append(True, last[:-1])
    starts[~first], starts[first] = breaks + 1, offsets[:-1]
    return starts, ends, owner


def character_starts(data: np.ndarray) -> np.ndarray:
    """Where each character of UTF-8 text begins."""
    return np.flatnonzero((data & 0xC0) != 0x80)


class Words(NamedTuple):
    """Words of consecutive texts of a batch."""

    first: int           # index of the first text
    data: np.ndarray     # bytes of the texts
    offsets: np.ndarray  # where each text begins in ``data``, and the end
    starts: np.ndarray   # where each word begins in ``data``
    ends: np.ndarray     # where each word ends
    bounds: np.ndarray   # the first word of each text, and the number of words
    hashes: np.ndarray   # of each word

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, size: int) -> np.ndarray:
        """The first word of every run of ``size`` words that lies within one text."""
        inside = np.ones(max(0, len(self.hashes) - size + 1), bool)
        for back in range(1, size):
            cut = self.bounds[1:-1] - back
            inside[cut[(cut >= 0) & (cut < len(inside))]] = False
        return np.flatnonzero(inside)


def word_slices(column: pa.Array, fold_case: bool = False, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Every text's words, some megabytes of text at a time.

    ``fold_case`` gives words that differ only in the case of A to Z the same hash.
    """
    for first, part, begins in text_slices(column, slice_bytes):
        edge = np.zeros(len(part) + 1, bool)
        edge[begins] = True
        space = np.ones(len(part) + 2, bool)
        space[1:-1] = _IS_SPACE[part]
        starts = np.flatnonzero(~space[1:-1] & (space[:-2] | edge[:-1]))
        ends = np.flatnonzero(~space[:-1] & (space[1:] | edge))
        yield Words(first, part, begins, starts, ends, np.searchsorted(starts, begins),
                    run_hashes(byte_values(part, fold_case), starts, ends))
