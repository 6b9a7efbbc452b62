"""Read sources that have no built-in Spark reader as numbered chunks, one per task."""

from collections.abc import Iterator
from itertools import groupby
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Distance between the base positions of consecutive chunks (pages or file ranges).
CHUNK_STRIDE = 2**40
_BATCH_BYTES = 8 * 1024 * 1024


class ChunkedSource(Protocol):
    pieces: int

    def lines(self, chunk_index: int) -> Iterator[tuple[int, bytes]]:
        """Yield (position, bytes) for each line in a chunk. Positions increase across chunks."""


def _iter_line_batches(
    source: ChunkedSource, chunk_index: int
) -> Iterator[pa.RecordBatch]:
    for _, batch in groupby(
        source.lines(chunk_index), key=lambda line: line[0] // _BATCH_BYTES
    ):
        offsets, lines = zip(*batch)
        yield pa.record_batch(
            {
                "piece": pa.repeat(f"{chunk_index:010d}", len(lines)),
                "line_no": pa.array(offsets, pa.int64()),
                "line_bytes": pa.array(lines, pa.binary()),
            }
        )


def read_chunks(spark: SparkSession, source: ChunkedSource) -> DataFrame:
    """Return `piece`, `line_no` and `line_text` for every line in the source."""

    def fetch_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_index in batch["id"].to_pylist():
                yield from _iter_line_batches(source, chunk_index)

    return (
        spark.range(0, source.pieces, numPartitions=max(source.pieces, 1))
        .mapInArrow(fetch_chunks, "piece string, line_no bigint, line_bytes binary")
        .selectExpr("piece", "line_no", "CAST(line_bytes AS string) AS line_text")
    )
