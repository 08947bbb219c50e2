"""Words, word hashes and shingle hashes of whole Arrow string columns, in numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return, so the words of a text are those of ``text.encode().split()``. The hashes
are 64 bits wide, need no Python object per word, and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once. The working arrays of one slice take about 10 times this.
SLICE_BYTES = 4 << 20
#: Bytes hashed at once, so that the arrays stay in the processor's cache.
BLOCK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_NO_LETTERS = np.ones(256, bool)
_NO_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on every other one."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table[:size]


@dataclass
class Words:
    """Words of several texts, one after the other."""

    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text begins in data, and the end of the last
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray  # 64-bit hash of each word
    first: np.ndarray  # number of the first word of each text, and the count of all words
    prefixes: list[np.ndarray]  # hashes of the beginnings of the words, for each length asked for

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text, or of one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False, letters_only: bool = False, prefixes: tuple[int, ...] = ()) -> Words:
    """Words of each text; with ``fold_case``, A to Z count as a to z in the hashes.

    With ``letters_only``, words are runs of A to Z, a to z and all characters beyond ASCII.
    ``prefixes`` asks for hashes of the first so many bytes of each word, or of all if it is shorter.
    """
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not((_NO_LETTERS if letters_only else _SPACES)[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    begins[borders] = inside[borders + 1]
    ends[borders - 1] = inside[borders]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes, *beginnings = (np.empty(len(starts), np.uint64) for _ in range(1 + len(prefixes)))
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    word = 0
    while word < len(starts):
        origin = starts[word]
        last = max(word + 1, int(np.searchsorted(stops, origin + BLOCK_BYTES, "right")))
        size = int(stops[last - 1] - origin)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[origin : origin + size]] * _power_table(_BASE, size), out=sums[1:])
        a, b = starts[word:last] - origin, stops[word:last] - origin
        scale = _power_table(_BASE_INVERSE, size)[a]
        hashes[word:last] = (sums[b] - sums[a]) * scale
        for length, found in zip(prefixes, beginnings, strict=True):
            found[word:last] = (sums[np.minimum(a + length, b)] - sums[a]) * scale
        word = last
    return Words(data, offsets, starts, stops, mix(hashes), np.searchsorted(starts, offsets), [mix(found) for found in beginnings])


def shingle_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the words at which a run of ``length`` words of one text starts."""
    counts = np.diff(first)
    fits = np.ones(int(first[-1]), bool)
    long = counts >= length
    for back in range(1, length):
        fits[first[1:][long] - back] = False
    for a, b in zip(first[:-1][~long], first[1:][~long], strict=True):
        fits[a:b] = False
    return np.flatnonzero(fits)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; the last length - 1 entries are missing."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    factors = mix(np.arange(1000, 1000 + length, dtype=np.uint64)) | np.uint64(1)
    total = hashes[:count] * factors[0]
    for place in range(1, length):
        total += hashes[place : place + count] * factors[place]
    return mix(total)


def shingles(texts: pa.Array, length: int, fold_case: bool = True, distinct: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``length`` words of each text, and where those of each text begin.

    A text with fewer words is one shingle, one without words has none. With ``distinct``, each hash
    comes once for a text, in ascending order.
    """
    words = split_words(texts, fold_case)
    starts = shingle_starts(words.first, length)
    hashes = run_hashes(words.hashes, length)[starts]
    first = np.searchsorted(starts, words.first)
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    if len(short):
        whole = np.array([run_hashes(words.hashes[words.first[row] : words.first[row + 1]], int(words.counts[row]))[0] for row in short], np.uint64)
        hashes = np.insert(hashes, first[short], whole)
        first = first + np.searchsorted(short, np.arange(len(first)))
    if distinct and len(hashes):
        row = np.repeat(np.arange(len(texts)), np.diff(first))
        order = np.lexsort((hashes, row))
        hashes = hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        first = np.concatenate([[0], np.cumsum(new)])[first]
        hashes = hashes[new]
    return hashes, first
