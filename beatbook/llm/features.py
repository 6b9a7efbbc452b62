"""Feature hashing of word and character n-gram counts into sparse matrices."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

SPARSE_ROW_SCHEMA = "struct<columns: array<int>, values: array<float>>"

_MIX_32 = np.uint32(0x9E3779B1)
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
# Inflected forms of a word share a prefix, whose length varies from word to word.
_STEM_LENGTHS = (3, 5, 7)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `size` rows in coordinate (COO) format, with entries sorted by row."""

    size: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def counted(
        cls, size: int, row: np.ndarray, column: np.ndarray, bits: int
    ) -> "SparseRows":
        """Count each (row, column) pair, dropping column 0. Columns must be below 2**`bits`."""
        dtype = np.uint32 if size << bits <= 1 << 32 else np.uint64
        keys = (
            row.astype(dtype, copy=False) << bits | column.astype(dtype, copy=False)
        ).ravel()
        keys.sort()
        run_ends = np.flatnonzero(np.append(keys[:-1] != keys[1:], len(keys) > 0))
        keys = keys[run_ends]
        counts = np.diff(run_ends, prepend=-1).astype(np.float32)
        row = (keys >> bits).astype(np.int32)
        column = (keys & (1 << bits) - 1).astype(np.int32)
        return cls(size, row[column > 0], column[column > 0], counts[column > 0])

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> "SparseRows":
        columns, values = rows.combine_chunks().flatten()
        row = np.repeat(np.arange(len(rows), dtype=np.int32), columns.value_lengths())
        return cls(
            len(rows), row, columns.flatten().to_numpy(), values.flatten().to_numpy()
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array with one `SPARSE_ROW_SCHEMA` struct per row."""
        offsets = pa.array(self._offsets(), pa.int32())
        flat_arrays = (self.column, self.value.astype(np.float32))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array) for array in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    def _offsets(self) -> np.ndarray:
        return np.searchsorted(self.row, np.arange(self.size + 1, dtype=np.int32))

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the column indices and values of each row."""
        for start, stop in pairwise(self._offsets().tolist()):
            yield self.column[start:stop], self.value[start:stop]

    def with_values(self, value: np.ndarray) -> "SparseRows":
        return replace(self, value=value)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, entry_values, self.size)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(self.value * weights[self.column])


def _letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts, and the row index of each.

    Anything but a letter or combining mark maps to 0, and each text is padded with 0 at both ends.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lowercase_lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lowercase_lookup):
        is_letter = unicodedata.category(chr(code_point))[0] in "LM"
        lowercase_lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if is_letter else 0
        )
    rows = np.repeat(np.arange(len(padded), dtype=np.uint32), list(map(len, padded)))
    return lowercase_lookup.take(code_points), rows


def count_char_ngrams(texts: pa.Array, max_n: int, bits: int) -> SparseRows:
    """Count within-word character n-grams of length 1 to `max_n`, hashed into 2**`bits` columns.

    Word boundaries count as characters, but do not form n-grams on their own.
    """
    letters, rows = _letter_code_points(texts)
    is_letter = letters > 0
    columns = np.zeros((max_n, len(letters)), np.uint32)
    hashes = letters * _MIX_32
    columns[0] = hashes * is_letter
    in_word = is_letter[:-1] | is_letter[1:]
    for offset in range(1, max_n):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + letters[offset:] + np.uint32(offset << 21)
        ) * _MIX_32
        columns[offset, offset:] = hashes * in_word
        in_word = in_word[:-1] & is_letter[offset:-1]
    columns >>= 32 - bits
    return SparseRows.counted(len(texts), rows, columns, bits)


def count_words_and_stems(texts: pa.Array, bits: int) -> SparseRows:
    """Count words and their proper prefixes of length 3, 5 and 7, hashed into 2**`bits` columns."""
    letters, rows = _letter_code_points(texts)
    starts, stops = (np.flatnonzero(np.diff(letters > 0)) + 1).reshape(-1, 2).T
    word_start = np.zeros(len(letters), np.int64)
    word_start[starts] = starts
    offset_in_word = np.arange(len(letters)) - np.maximum.accumulate(word_start)
    prefix_sums = np.cumsum(
        letters * np.cumprod(np.full(64, _MIX_64))[offset_in_word & 63]
    )

    stem_starts = {length: starts[stops - starts > length] for length in _STEM_LENGTHS}
    stops = np.concatenate(
        [stops, *(start + length for length, start in stem_starts.items())]
    )
    starts = np.concatenate([starts, *stem_starts.values()])
    hashes = prefix_sums[stops - 1] - prefix_sums[starts - 1]
    return SparseRows.counted(
        len(texts), rows[starts], hashes * _MIX_64 >> (64 - bits), bits
    )
