"""Explicit schemas for the source files, source tables and star schema. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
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

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# The six charges that make up a trip's total, and all seven monetary columns.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)
AMOUNT_COLUMNS = (*CHARGE_COLUMNS, "total_amount")

# Columns of the source CSV files, in file order.
TRIP_FILE = _schema(
    vendor_id=_LONG,
    pu_date=_TEXT,
    do_date=_TEXT,
    passenger_count=_INT,
    trip_distance=_DOUBLE,
    ratecode_id=_LONG,
    store_and_fwd_flag=_TEXT,
    pu_location_id=_LONG,
    do_location_id=_LONG,
    payment_type=_INT,
    **dict.fromkeys(AMOUNT_COLUMNS, _DOUBLE),
)
READING_FILE = _schema(
    sensor_id=_TEXT,
    air_temp=_DOUBLE,
    date=_TEXT,
    hour=_INT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    year=_INT,
    install_type=_TEXT,
    boro_name=_TEXT,
    nta_code=_TEXT,
)
ZONE_FILE = _schema(
    location_id=_LONG, boro_name=_TEXT, nta_name=_TEXT, service_zone=_TEXT
)

# Zero-based positions of the fields in a row of the neighbourhood (NTA) JSON export.
NTA_POSITIONS = {"boro_name": 11, "nta_code": 12, "nta_name": 13}
NTA_OUTLINE_POSITION = 8

# Source tables: rows with their delivery metadata, and files archived as text.
DELIVERED_TRIPS = _schema(*TRIP_FILE, file_month=DateType())
DELIVERED_READINGS = _schema(*READING_FILE, delivered_at=TimestampNTZType())
ARCHIVED_LINES = _schema(file_name=_TEXT, line_no=_LONG, line=_TEXT)
ARCHIVED_DOCUMENTS = _schema(file_name=_TEXT, body=_TEXT)

# Star schema: two dimension tables and two fact tables.
TIMES = _schema(year=_INT, month=_INT, day=_INT, weekday=_INT, hour=_INT, time_id=_LONG)
LOCATIONS = _schema(
    location_id=_LONG,
    boro_name=_TEXT,
    nta_code=_TEXT,
    nta_name=_TEXT,
    service_zone=_TEXT,
)
TRIPS = _schema(
    vendor_id=_LONG,
    pu_date_id=_LONG,
    do_date_id=_LONG,
    passenger_count=_INT,
    trip_distance=_DOUBLE,
    pu_location_id=_LONG,
    do_location_id=_LONG,
    payment_type=_INT,
    **dict.fromkeys(AMOUNT_COLUMNS, _DOUBLE),
)
TEMPERATURES = _schema(
    time_id=_LONG, location_id=_LONG, air_temp=_DOUBLE, install_type=_TEXT
)
