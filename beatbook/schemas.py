"""Schemas for the source files, the stored tables and the published table."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INCIDENTS = "incidents"
AREAS = "areas"
DATASETS = (INCIDENTS, AREAS)

# Expected header line for each source dataset.
HEADERS = {
    INCIDENTS: (
        "ID,Case Number,Date,Block,IUCR,Description,Primary Type,Location Description,Arrest,"
        "Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,"
        "Updated On,Latitude,Longitude,Location,Historical Wards 2003-2015,Zip Codes,"
        "Community Areas,Census Tracts,Wards,Boundaries - ZIP Codes,Police Districts,Police Beats"
    ),
    AREAS: (
        "the_geom,PERIMETER,AREA,COMAREA,COMAREA_ID,AREA_NUMBA,COMMUNITY,AREA_NUM_1,"
        "SHAPE_AREA,SHAPE_LEN"
    ),
}

# Warehouse names for the 15 incident columns whose source name contains a space.
WAREHOUSE_NAMES = {
    "Case Number": "case_number",
    "Primary Type": "primary_type",
    "Location Description": "location_description",
    "Community Area": "community_area",
    "FBI Code": "FBI_code",
    "X Coordinate": "X_coordinate",
    "Y Coordinate": "Y_coordinate",
    "Updated On": "updated_on",
    "Historical Wards 2003-2015": "historical_wards",
    "Zip Codes": "zip_codes",
    "Community Areas": "community_areas",
    "Census Tracts": "census_tracts",
    "Boundaries - ZIP Codes": "ZIP_codes_B",
    "Police Districts": "police_districts",
    "Police Beats": "police_beats",
}

# Columns of the published table, all strings.
PUBLISHED_COLUMNS = (
    "ID case_number Arrest Domestic IUCR Date primary_type COMMUNITY Location".split()
)

# Column names in the stored tables for both datasets, in source file order.
INCIDENT_FIELDS = (
    "id case_number date_text block iucr description primary_type location_description arrest "
    "domestic beat district ward community_area fbi_code x_coordinate y_coordinate year_text "
    "updated_on latitude longitude location_text historical_wards zip_codes community_areas "
    "census_tracts wards zip_codes_b police_districts police_beats"
).split()
AREA_FIELDS = HEADERS[AREAS].lower().split(",")
FIELDS = {INCIDENTS: INCIDENT_FIELDS, AREAS: AREA_FIELDS}


def build_string_schema(names: Iterable[str], integer: str | None = None) -> StructType:
    """Build a schema of nullable strings, using IntegerType for the column named by `integer`."""
    return StructType(
        [
            StructField(name, IntegerType() if name == integer else StringType())
            for name in names
        ]
    )


FILE_SCHEMAS = {
    INCIDENTS: build_string_schema(
        HEADERS[INCIDENTS].split(","), integer="Community Area"
    ),
    AREAS: build_string_schema(HEADERS[AREAS].split(","), integer="AREA_NUM_1"),
}

_RECORD_FIELDS = [
    StructField("source_id", LongType()),
    *build_string_schema(INCIDENT_FIELDS, "community_area"),
]
_LINES_SCHEMA = (
    StructType()
    .add("line_id", LongType())
    .add("download_id", LongType())
    .add("line_text", StringType())
)

TABLE_SCHEMAS = {
    "incidents": StructType([StructField("row_no", LongType()), *_RECORD_FIELDS]),
    "incident_updates": StructType(
        [
            StructField("update_id", LongType()),
            StructField("received_at", TimestampNTZType()),
            *_RECORD_FIELDS,
        ]
    ),
    "areas": build_string_schema(AREA_FIELDS, integer="area_num_1"),
    "downloads": (
        StructType()
        .add("download_id", LongType())
        .add("dataset", StringType())
        .add("source_id", LongType())
        .add("started_at", TimestampNTZType())
        .add("succeeded", BooleanType())
    ),
    "incident_lines": _LINES_SCHEMA,
    "area_lines": _LINES_SCHEMA,
}
