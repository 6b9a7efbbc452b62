"""Parallel assembly of CSV lines into numbered records, without reading a whole file in one task.

Whether a line starts a record depends on every preceding quote. Each file chunk (`piece`) is
therefore scanned speculatively from both initial states: outside quotes and inside quotes. A prefix
scan over the chunk summaries then resolves each chunk's actual state and record offset.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    max_by,
    rtrim,
    sort_array,
    struct,
    when,
)

from beatbook.functions.csv_text import ends_in_quotes
from beatbook.operators.skew import join_lookup
from beatbook.workspace import materialize

_EMPTY_LINES = ["", "\r"]
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}
_SCAN_RESULT_SCHEMA = (
    "struct<begins_quoted: boolean, ends_quoted: boolean, records: bigint>"
)


def _compute_quote_states(
    transitions: pa.RecordBatch | pa.Table, initial_state: bool
) -> np.ndarray:
    """Return whether a quote is open before each transition (a line or chunk) and after the last.

    A transition's end state is `open_from_outside` or `open_from_inside`, depending on its start
    state. Each transition therefore preserves, flips or unconditionally sets the state.
    """
    from_outside, from_inside = (
        np.append(initial_state, transitions[name])
        for name in ("open_from_outside", "open_from_inside")
    )
    flip_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    sets_state = from_outside == from_inside
    last_set_idx = np.maximum.accumulate(
        np.where(sets_state, np.arange(len(flip_parity)), 0)
    )
    return from_outside[last_set_idx] ^ flip_parity[last_set_idx] ^ flip_parity


def _split_batch_by_chunk(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    ends = sorted(
        {
            end
            for name in keys
            for end in pc.run_end_encode(batch[name]).run_ends.tolist()
        }
    )
    return (batch[start:end] for start, end in zip([0, *ends], ends))


def _scan_chunks(
    file_key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Annotate each line with its chunk's `first_line` and scan results for both initial states."""
    keys = [file_key, "piece"]
    slices = (
        lines for batch in batches for lines in _split_batch_by_chunk(batch, keys)
    )
    for _, chunk in groupby(slices, lambda lines: [lines[name][0] for name in keys]):
        first_line = None
        scan_state = {
            name: (in_quotes, 0) for name, in_quotes in _INITIAL_QUOTE_STATES.items()
        }
        for lines in chunk:
            first_line = lines["line_no"][0] if first_line is None else first_line
            scanned = lines.select([*keys, "line_no", "line_bytes"])
            scanned = scanned.append_column(
                "first_line", pa.repeat(first_line, len(lines))
            )
            for name, (in_quotes, record_count) in scan_state.items():
                states = _compute_quote_states(lines, in_quotes)
                running_counts = record_count + np.cumsum(
                    ~states[:-1] & np.asarray(lines["has_text"])
                )
                scan_state[name] = states[-1], running_counts[-1]
                scan_result = pa.record_batch(
                    {
                        "begins_quoted": states[:-1],
                        "ends_quoted": states[1:],
                        "records": running_counts,
                    }
                )
                scanned = scanned.append_column(name, scan_result.to_struct_array())
            yield scanned


def _compute_chunk_start_states(scanned: DataFrame, file_key: str) -> DataFrame:
    """Compute whether each chunk starts inside quotes and how many records start before it."""

    def resolve_start_states(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by([("piece", "ascending"), ("first_line", "ascending")])
        in_quotes = _compute_quote_states(chunks, False)[:-1]
        counts = np.where(
            in_quotes, chunks["records_if_inside"], chunks["records_if_outside"]
        )
        columns = [
            chunks[file_key],
            chunks["first_line"],
            in_quotes,
            np.cumsum(counts) - counts,
        ]
        return pa.table(
            columns, [file_key, "first_line", "piece_quoted", "records_before"]
        )

    schema = f"{file_key} bigint, first_line bigint, piece_quoted boolean, records_before bigint"
    return (
        scanned.groupBy(file_key, "piece", "first_line")
        .agg(
            max_by("if_outside.ends_quoted", "line_no").alias("open_from_outside"),
            max_by("if_inside.ends_quoted", "line_no").alias("open_from_inside"),
            F.max("if_outside.records").alias("records_if_outside"),
            F.max("if_inside.records").alias("records_if_inside"),
        )
        .groupBy(file_key)
        .applyInArrow(resolve_start_states, schema)
    )


def _record_text(text_col: str) -> Column:
    return rtrim(text_col, lit("\r")).alias("record_text")


def has_broken_records(lines: DataFrame) -> bool:
    """Return whether any record spans multiple lines. The scan stops at the first match."""
    return not lines.filter(
        ends_in_quotes("line_text", starts_in_quotes=False)
    ).isEmpty()


def get_single_line_records(lines: DataFrame) -> DataFrame:
    """Return `record_text` in a plain scan. Matches `assemble_records` if no record spans lines."""
    return lines.filter(~col("line_text").isin(_EMPTY_LINES)).select(
        _record_text("line_text")
    )


def assemble_records(lines: DataFrame, file_key: str) -> DataFrame:
    """Assemble `read_lines` output into `file_key`, a 1-based `record_no` and `record_text`.

    Empty lines between records are skipped. The files are read once, and only multiline records
    are shuffled.
    """
    annotated = lines.select(
        file_key,
        "piece",
        "line_no",
        col("line_text").cast("binary").alias("line_bytes"),
        (~col("line_text").isin(_EMPTY_LINES)).alias("has_text"),
        ends_in_quotes("line_text", starts_in_quotes=False).alias("open_from_outside"),
        ends_in_quotes("line_text", starts_in_quotes=True).alias("open_from_inside"),
    )
    schema = (
        f"{file_key} bigint, piece string, line_no bigint, line_bytes binary, first_line bigint, "
        f"if_outside {_SCAN_RESULT_SCHEMA}, if_inside {_SCAN_RESULT_SCHEMA}"
    )
    scanned = materialize(
        annotated.mapInArrow(partial(_scan_chunks, file_key), schema), "lines"
    )
    start_states = materialize(
        _compute_chunk_start_states(scanned, file_key), "piece-starts"
    )

    scan_result = when(col("piece_quoted"), col("if_inside")).otherwise(
        col("if_outside")
    )
    numbered = join_lookup(scanned, start_states, [file_key, "first_line"]).withColumns(
        {
            "text": col("line_bytes").cast("string"),
            "record_no": col("records_before") + scan_result["records"],
            "is_part": scan_result["begins_quoted"] | scan_result["ends_quoted"],
        }
    )
    sorted_lines = sort_array(collect_list(struct("piece", "line_no", "text")))
    multiline_records = (
        numbered.filter("is_part")
        .groupBy(file_key, "record_no")
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
    )
    single_line_records = numbered.filter(
        ~col("is_part") & ~col("text").isin(_EMPTY_LINES)
    )
    records = single_line_records.select(*multiline_records.columns).union(
        multiline_records
    )
    return records.select(file_key, "record_no", _record_text("text"))
