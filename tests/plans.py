"""Helpers for inspecting physical query plans."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

# Operators that compare all pairs of rows or run row-at-a-time Python UDFs.
_FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
_SINGLE_PARTITION_WINDOW_PATTERN = re.compile(
    r"Window \[.*\n(?:.*Sort .*\n)?.*Exchange SinglePartition"
)


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def find_plan_operators(rows: DataFrame, prefix: str) -> list[str]:
    """Return the plan lines whose operator starts with `prefix`, ordered from root to leaves."""
    return re.findall(rf"^[ :+*()\d-]*({prefix}.*)", plan_of(rows), re.MULTILINE)


def shuffled_columns(rows: DataFrame) -> set[str]:
    """Return the names of all columns that pass through a shuffle."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    exchange_inputs = " ".join(re.findall(r"\) Exchange\nInput (.*)", plan.getvalue()))
    return set(re.findall(r"(\w+)#", exchange_inputs))


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written within the block, including intermediate results."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer: DataFrameWriter, rows: DataFrame) -> None:
        written_dfs.append(rows)
        original_init(writer, rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", record_write)
        yield written_dfs


def assert_scalable(*queries: DataFrame) -> None:
    for plan in map(plan_of, queries):
        assert not [
            operator for operator in _FORBIDDEN_OPERATORS if operator in plan
        ], plan
        assert not _SINGLE_PARTITION_WINDOW_PATTERN.search(plan), plan
