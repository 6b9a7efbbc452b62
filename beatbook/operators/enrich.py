"""Transformations that build the published table from incident and area records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beatbook.functions.numbers import coerce_join_key
from beatbook.functions.places import format_location
from beatbook.functions.times import TIME_PATTERN, format_date, parse_date
from beatbook.operators.skew import join_lookup
from beatbook.schemas import FIELDS, FILE_SCHEMAS, PUBLISHED_COLUMNS, WAREHOUSE_NAMES


def as_file_layout(
    records: DataFrame, dataset: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select a stored table's `keep` columns, then its fields renamed to match the file header."""
    return records.select(*keep, *FIELDS[dataset]).toDF(
        *keep, *FILE_SCHEMAS[dataset].names
    )


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] = WAREHOUSE_NAMES
) -> DataFrame:
    """Rename columns in one projection; by default, those whose header contains a space."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def drop_null_keys(df: DataFrame, key: str = "community_area") -> DataFrame:
    """Drop rows with a null join key: header lines, blank keys and unparseable keys."""
    return df.filter(col(key).isNotNull())


def numbered_areas(areas: DataFrame, *columns: str) -> DataFrame:
    """Return the areas whose string key parses as a number, aliased as `community_area`."""
    join_key = coerce_join_key("AREA_NUMBA").alias("community_area")
    return drop_null_keys(areas.select(join_key, *columns))


def join_areas(
    incidents: DataFrame, areas: DataFrame, name_col: str = "COMMUNITY"
) -> DataFrame:
    """Inner join incidents to area names on `community_area`.

    Unmatched incidents are dropped, and duplicate area keys produce duplicate output rows.
    """
    area_names = numbered_areas(areas, name_col)
    return join_lookup(drop_null_keys(incidents), area_names, ["community_area"])


def project_output(
    incidents: DataFrame, keep: Sequence[str] = (), time_pattern: str = TIME_PATTERN
) -> DataFrame:
    """Select `keep` and the eight published columns derived from renamed incident records."""
    formatted_columns = {
        "Date": format_date(parse_date("Date", time_pattern)),
        "Location": format_location("Latitude", "Longitude"),
    }
    incident_columns = [name for name in PUBLISHED_COLUMNS if name != "COMMUNITY"]
    return incidents.withColumns(formatted_columns).select(*keep, *incident_columns)


def enrich_incidents(
    incidents: DataFrame,
    areas: DataFrame,
    keep: Sequence[str] = (),
    time_pattern: str = TIME_PATTERN,
) -> DataFrame:
    """Build published rows from incident records in file layout, with the `keep` columns first.

    With an area table of typical size this is one scan and a broadcast join, without a shuffle.
    `incidents` may be a streaming DataFrame.
    """
    projected = project_output(
        rename_columns(incidents), [*keep, "community_area"], time_pattern
    )
    return join_areas(projected, areas).select(*keep, *PUBLISHED_COLUMNS)
