"""Versioning and deduplication of records that share an incident id.

Each task reduces its rows to one per id before the shuffle, so a heavily duplicated id does not
cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, expr, lit, struct

from beatbook.functions import ColumnOrName
from beatbook.functions.times import epoch_seconds
from beatbook.operators.skew import (
    hint_shuffle_hash_if_small,
    join_lookup,
    measure_size_bytes,
)
from beatbook.workspace import materialize

VERSION_TYPE = "struct<updated: bigint, is_update: boolean, serial: bigint>"
_MAX_IN_LIST_IDS = 1000


def version(*, is_update: bool) -> Column:
    """Build a struct that sorts an id's records from oldest to newest.

    Records are ordered by `updated_on`, nulls first. On a tie, an update message is newer than an
    extract row, and after that the higher `update_id` or `row_no` is newer.
    """
    return struct(
        epoch_seconds("updated_on").alias("updated"),
        lit(is_update).alias("is_update"),
        col("update_id" if is_update else "row_no").alias("serial"),
    )


def select_versioned_rows(
    records: DataFrame, columns: Sequence[ColumnOrName], *, is_update: bool
) -> DataFrame:
    """Select `id`, `columns` and `version` from extract rows or updates with a non-null id."""
    return records.filter(col("id").isNotNull()).select(
        "id", *columns, version(is_update=is_update).alias("version")
    )


def union_versions(
    incidents: DataFrame, updates: DataFrame, columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Union the versioned rows of the extracts and the update messages."""
    return select_versioned_rows(incidents, columns, is_update=False).unionByName(
        select_versioned_rows(updates, columns, is_update=True)
    )


def _get_first_per_id(df: DataFrame, order_by: Column) -> DataFrame:
    """Return the first row per id. Spark also applies the rank limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("id").orderBy(order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def get_latest_per_id(versions: DataFrame) -> DataFrame:
    """Return the row with the highest `version` for each id."""
    return _get_first_per_id(versions, desc("version"))


def get_current_records(incidents: DataFrame) -> DataFrame:
    """Return the latest extract row per id, with the id's row count as `copies`.

    Rows with a null id are all kept. The latest row is determined from three columns, and only for
    the few duplicated ids. Full records are then just filtered, and are shuffled only if those ids
    are too large to broadcast.
    """
    duplicate_ids = (
        select_versioned_rows(incidents, [], is_update=False)
        .groupBy("id")
        .agg(F.max("version")["serial"].alias("winner"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_lookup(
            incidents, materialize(duplicate_ids, "repeated-ids"), ["id"], "left"
        )
        .filter(col("row_no") == coalesce("winner", "row_no"))
        .select(*incidents.columns, coalesce("copies", lit(1)).alias("copies"))
    )


def build_id_pruning_filter(incoming: DataFrame) -> Column:
    """Build a predicate that covers all incoming ids, so that a scan can skip stored files.

    Small batches use an IN list and large batches use a min/max range.
    """
    min_id, max_id, id_count = incoming.agg(
        F.min("id"), F.max("id"), count("id")
    ).first()
    if not 0 < id_count <= _MAX_IN_LIST_IDS:
        return col("id").between(lit(min_id), lit(max_id))
    ids = set(incoming.select("id").dropna().toArrow()[0].to_pylist())
    id_literals = ", ".join(f"string(X'{id.encode().hex()}')" for id in sorted(ids))
    return expr(f"id IN ({id_literals})")


def filter_newer_than_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest incoming row per id, if it is newer than the stored version.

    The `stored` column holds the superseded row, or null for a new id. An id with several stored
    rows appears once for each row it supersedes. A `stored` table that is bucketed by id is scanned
    without a shuffle or sort.
    """
    return (
        hint_shuffle_hash_if_small(
            get_latest_per_id(incoming), measure_size_bytes(incoming)
        )
        .join(stored.select("id", struct("*").alias("stored")), "id", "left")
        .filter(col("stored").isNull() | (col("version") > col("stored.version")))
    )


def first_reports(incidents: DataFrame, *columns: str) -> DataFrame:
    """Return `id`, `row_no` and `columns` from the row with the lowest `row_no` for each id."""
    reports = incidents.filter(col("id").isNotNull()).select("id", "row_no", *columns)
    return _get_first_per_id(reports, asc("row_no"))


def find_duplicate_keys(df: DataFrame, key: str, first_row_col: str) -> DataFrame:
    """Return the duplicated values of `key`, each with its lowest `row_no` in `first_row_col`."""
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("row_no").alias(first_row_col), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
