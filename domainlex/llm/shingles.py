"""Word shingles of whole texts as sets of 64-bit hashes, and MinHash signatures of such sets.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text with fewer words than the shingle width has one shingle, its whole word
sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
#: Texts are hashed together in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 250_000
#: Shingles of one text that are permuted at a time.
CHUNK = 4096
#: Rows of a batch that are worked on at a time, so that a task never holds Python copies of a whole batch.
PIECE_ROWS = 500


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, a few hundred at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, PIECE_ROWS):
            yield batch.slice(first, PIECE_ROWS)


class ShingleHasher:
    """Turns a column of texts into one sorted array of distinct shingle hashes per text."""

    def __init__(self, width: int):
        self.width = width
        rng = np.random.default_rng(20240229)
        self.byte_values = rng.integers(1, 2**63, 256, dtype=np.uint64)
        self.byte_values[ord("A"):ord("Z") + 1] = self.byte_values[ord("a"):ord("z") + 1]
        self.is_space = np.zeros(256, dtype=bool)
        self.is_space[list(WHITE_SPACE)] = True
        self.byte_values[self.is_space] = 0
        self.base = int(rng.integers(2**62, 2**63)) | 1
        self.word_factors = rng.integers(2**62, 2**63, width, dtype=np.uint64) | np.uint64(1)
        self.short_marks = rng.integers(1, 2**63, width + 1, dtype=np.uint64)
        self.powers = self.inverses = np.ones(0, dtype=np.uint64)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        if not len(binary):
            return
        offsets = np.frombuffer(binary.buffers()[1], dtype=np.int64)[binary.offset:binary.offset + len(binary) + 1]
        data = np.frombuffer(binary.buffers()[2] or b"", dtype=np.uint8)
        first = 0
        while first < len(binary):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
            last = min(last, len(binary))
            yield from self._slice(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            first = last

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        words, firsts = self._words(data, offsets)
        rolled = np.zeros(len(words), dtype=np.uint64)
        for step, factor in enumerate(self.word_factors[:len(words)]):
            rolled[:len(words) - step] += words[step:] * factor
        rolled = mix(rolled)
        for first, end in zip(firsts[:-1], firsts[1:]):
            count = end - first
            if count >= self.width:
                yield np.unique(rolled[first:end - self.width + 1])
            elif count:
                whole = (words[first:end] * self.word_factors[:count]).sum(keepdims=True)
                yield mix(whole + self.short_marks[count])
            else:
                yield np.empty(0, dtype=np.uint64)

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash per word of the slice, and the index of each text's first word."""
        size = len(data)
        if size > len(self.powers):
            self.powers, self.inverses = powers(self.base, size), powers(pow(self.base, -1, 2**64), size)
        space = self.is_space[data]
        after_break = np.ones(size, dtype=bool)
        after_break[1:] = space[:-1]
        after_break[offsets[offsets < size]] = True
        starts = np.flatnonzero(after_break & ~space)
        if not len(starts):
            return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
        sums = np.add.reduceat(self.byte_values[data] * self.powers[:size], starts)
        return mix(sums * self.inverses[starts]), np.searchsorted(starts, offsets)


def powers(base: int, count: int) -> np.ndarray:
    """base**1 to base**count, modulo 2**64."""
    return np.cumprod(np.full(count, base, dtype=np.uint64), dtype=np.uint64)


class MinHasher:
    """Minima of a shingle set under several universal hash permutations."""

    def __init__(self, permutations: int):
        rng = np.random.default_rng(19970611)
        self.factors = (rng.integers(0, 2**32, permutations, dtype=np.uint32) | np.uint32(1))[:, None]
        self.shifts = rng.integers(0, 2**32, permutations, dtype=np.uint32)[:, None]

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """One 32-bit minimum per permutation; all ones for an empty set."""
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        found = np.full(len(self.factors), 2**32 - 1, dtype=np.uint32)
        for at in range(0, len(keys), CHUNK):
            found = np.minimum(found, (keys[at:at + CHUNK] * self.factors + self.shifts).min(axis=1))
        return found


def band_keys(minima: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` minima; keys of different bands differ."""
    bands = minima.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def list_column(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column with one list per array."""
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(row) for row in rows], out=offsets[1:])
    flat = np.concatenate(rows) if rows else np.empty(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64) if flat.dtype == np.uint64 else flat, type=kind))
