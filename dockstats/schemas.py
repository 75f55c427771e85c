"""Schema definitions for the inputs and the three core tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(required: Collection[str] = (), /, **columns: DataType) -> StructType:
    """Build a schema from the given columns, in order; those in `required` are non-nullable."""
    return StructType(
        [
            StructField(name, dtype, name not in required)
            for name, dtype in columns.items()
        ]
    )


def array_of(element_type: DataType) -> ArrayType:
    """Return an array type with the given element type."""
    return ArrayType(element_type)


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types, as accepted by `build_schema`."""
    return {field.name: field.dataType for field in schema}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to a schema, matching columns by name.

    Extra columns are dropped and missing nullable ones become null. A missing required column or an
    incompatible type fails immediately; a null in a required column fails when an action reads it.
    """
    null_checks = {
        field.name: coalesce(field.name, raise_error(f"{field.name} must not be null"))
        for field in schema
        if not field.nullable
    }
    return df.withColumns(null_checks).to(schema.toNullable())


LANDED_DOCUMENTS = build_schema(
    capture_id=LONG,
    feed_id=LONG,
    captured_at=TIMESTAMP_NTZ,
    arrived_at=TIMESTAMP_NTZ,
    key_override=STRING,
    payload=STRING,
)

ARCHIVED_FILES = build_schema(
    file_id=LONG,
    feed_id=LONG,
    file_name=STRING,
    written_at=TIMESTAMP_NTZ,
    content=BINARY,
)

REFRESH_REQUESTS = build_schema(
    request_id=LONG, requested_at=TIMESTAMP_NTZ, target_date=STRING
)

STATION_STATE_FIELDS = dict(
    num_bikes_available=LONG,
    num_docks_available=LONG,
    num_docks_disabled=LONG,
    last_reported=LONG,
    is_charging_station=BOOLEAN,
    status=STRING,
    is_installed=BOOLEAN,
    is_renting=BOOLEAN,
    is_returning=BOOLEAN,
)

VEHICLE_COUNT_FIELDS = dict(iconic_count=LONG, boost_count=LONG, efit_count=LONG)

STATION_DETAIL_FIELDS = dict(
    name=STRING,
    physical_configuration=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    address=STRING,
    capacity=LONG,
    is_charging_station=BOOLEAN,
    is_virtual_station=BOOLEAN,
)

PROVENANCE_FIELDS = dict(
    feed_id=LONG,
    capture_id=LONG,
    entry_no=INT,
    captured_at=TIMESTAMP_NTZ,
    arrived_at=TIMESTAMP_NTZ,
    snapshot_key=STRING,
)

AVERAGE_FIELDS = dict(
    avg_bikes_available=DOUBLE,
    avg_ebikes_available=DOUBLE,
    avg_docks_available=DOUBLE,
    avg_docks_disabled=DOUBLE,
    avg_availability_ratio=DOUBLE,
)

RAW_STATUS = build_schema(
    station_id=STRING,
    **STATION_STATE_FIELDS,
    **VEHICLE_COUNT_FIELDS,
    date=STRING,
    hour=STRING,
    minute=STRING,
    **PROVENANCE_FIELDS,
)

RAW_INFO = build_schema(
    station_id=STRING, **STATION_DETAIL_FIELDS, date=STRING, **PROVENANCE_FIELDS
)

STAGED_STATUS = build_schema(
    station_id=INT,
    **{**STATION_STATE_FIELDS, "last_reported": TIMESTAMP},
    **VEHICLE_COUNT_FIELDS,
    date=DATE,
    hour=INT,
    minute=INT,
    last_reported_datetime=TIMESTAMP_NTZ,
    electric_count=LONG,
    week_day=STRING,
)

STAGED_INFO = build_schema(
    station_id=INT, **STATION_DETAIL_FIELDS, date=DATE, street_1=STRING, street_2=STRING
)

AVAILABILITY = build_schema(
    {"time_period"},
    station_id=INT,
    name=STRING,
    date=DATE,
    time_period=STRING,
    period_start=TIMESTAMP_NTZ,
    week_day=STRING,
    capacity=LONG,
    is_charging_station=BOOLEAN,
    lat=DOUBLE,
    lon=DOUBLE,
    **AVERAGE_FIELDS,
)
