"""Helpers for applying vectorized functions to a text column in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from beatbook.functions import ColumnOrName

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_SIZE = 1 << 17
_ROW_OVERHEAD = 256


def iter_chunks(values: pa.Array, chunk_size: int = _CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_size` bytes or list items, never splitting a value."""
    if not len(values):
        return
    is_list = isinstance(values, pa.ListArray | pa.LargeListArray)
    sizes = (pc.list_value_length if is_list else pc.binary_length)(values).fill_null(0)
    chunk_ids = (
        np.cumsum(sizes.to_numpy() + _ROW_OVERHEAD, dtype=np.int64) // chunk_size
    )
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(values)]
    ):
        yield values[start:stop]


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    values: Column,
    chunk_size: int = _CHUNK_SIZE,
) -> Column:
    """Apply `func` to a column in chunks (see `iter_chunks`). It must return one result per value."""

    @arrow_udf(return_type)
    def apply_by_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch, chunk_size))

    return apply_by_chunk(values)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode the text."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnOrName
) -> Column:
    """Clean a text column with `sanitize_text`, then apply `func` with `map_chunks`."""
    return map_chunks(func, return_type, sanitize_text(text))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
