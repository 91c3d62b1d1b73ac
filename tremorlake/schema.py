"""Explicit schemas for the input tables and each stage of the catalogue. None are inferred."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Columns of a single event report. Timestamps are in UTC.
RAW_TYPES = {
    "id": TEXT,
    "ids": TEXT,
    "sources": TEXT,
    "time": TIMESTAMP,
    "updated": TIMESTAMP,
    "latitude": NUMBER,
    "longitude": NUMBER,
    "depth_km": NUMBER,
    "place": TEXT,
    "locationsource": TEXT,
    "mag": NUMBER,
    "magtype": TEXT,
    "magerror": NUMBER,
    "magnst": NUMBER,
    "magsource": TEXT,
    "nst": NUMBER,
    "dmin": NUMBER,
    "rms": NUMBER,
    "gap": NUMBER,
    "deptherror": NUMBER,
    "sig": LONG,
    "status": TEXT,
    "net": TEXT,
    "type": TEXT,
    "types": TEXT,
    "tsunami": LONG,
}
CALENDAR_TYPES = {
    "year": IntegerType(),
    "month": IntegerType(),
    "day": IntegerType(),
    "day_of_week": TEXT,
}
LABEL_TYPES = {"country": TEXT, "depth_category": TEXT, "magnitude_category": TEXT}

# GeoJSON coordinate order. All other fields except the id are GeoJSON properties.
COORDINATES = ("longitude", "latitude", "depth_km")
PROPERTY_TYPES = {
    name: data_type
    for name, data_type in RAW_TYPES.items()
    if name not in ("id", *COORDINATES)
}

RAW_COLUMNS = list(RAW_TYPES)
_CALENDAR_INSERT_INDEX = RAW_COLUMNS.index("updated") + 1
DATED_COLUMNS = [
    *RAW_COLUMNS[:_CALENDAR_INSERT_INDEX],
    *CALENDAR_TYPES,
    *RAW_COLUMNS[_CALENDAR_INSERT_INDEX:],
]
CLEAN_COLUMNS = [*DATED_COLUMNS, *LABEL_TYPES]


def _catalogue_schema(columns: Iterable[str]) -> StructType:
    types = RAW_TYPES | CALENDAR_TYPES | LABEL_TYPES
    return struct_of(**{name: types[name] for name in columns})


RAW_SCHEMA = _catalogue_schema(RAW_COLUMNS)
DATED_SCHEMA = _catalogue_schema(DATED_COLUMNS)
CLEAN_SCHEMA = _catalogue_schema(CLEAN_COLUMNS)

# Input table schemas, keyed by Parquet file or directory name.
INPUT_SCHEMAS = {
    "raw_quakes": RAW_SCHEMA,
    "feed_responses": struct_of(
        response_id=LONG,
        request_id=LONG,
        start_date=DateType(),
        end_date=DateType(),
        min_magnitude=NUMBER,
        fetched_at=TIMESTAMP,
        status_code=IntegerType(),
        body=TEXT,
    ),
    "quake_updates": struct_of(
        message_id=LONG,
        received_at=TIMESTAMP,
        id=TEXT,
        properties=struct_of(**PROPERTY_TYPES | {"time": LONG, "updated": LONG}),
        geometry=struct_of(coordinates=ArrayType(NUMBER)),
    ),
    "raw_csv_lines": struct_of(file_id=LONG, line_no=LONG, line=TEXT),
    "dashboard_filters": struct_of(
        filter_id=LONG,
        countries=ArrayType(TEXT),
        years=ArrayType(IntegerType()),
        mag_min=NUMBER,
        mag_max=NUMBER,
        depth_min=NUMBER,
        depth_max=NUMBER,
    ),
}
