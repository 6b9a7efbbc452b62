"""Fault injection helpers that make a job fail mid-run."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

from beatbook import storage


class Stopped(BaseException):
    """Simulates the process being killed, bypassing `except Exception` handlers."""


@contextmanager
def stop_before_rename_to(ending: str, error: type[BaseException] = Stopped):
    """Patch `storage.rename` to raise `error` before renaming to a path that ends with `ending`."""
    original_rename = storage.rename

    def failing_rename(spark, source, target):
        if target.endswith(ending):
            raise error(target)
        original_rename(spark, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "rename", failing_rename)
        yield


def make_failing_df(spark) -> DataFrame:
    """Return a DataFrame with a numeric `id` column that raises an error in its last task."""
    return spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('made-up failure')) AS id"
    )
