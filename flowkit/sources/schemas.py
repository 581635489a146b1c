"""Declared schemas of the landed feeds.

Text feeds (CSV, JSON) are read with these schemas rather than by inference:
inference costs an extra pass over the data and guesses differently from
file to file.  CSV schemas bind by position, so a header whose names differ
from the declared ones is fine.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Metered taxi trips: 19 columns in file order.
TRIP_FIELDS = [
    ("vendor_id", IntegerType()), ("pickup_datetime", TimestampType()), ("dropoff_datetime", TimestampType()),
    ("passenger_count", DoubleType()), ("trip_distance", DoubleType()), ("ratecode_id", DoubleType()),
    ("store_and_fwd_flag", StringType()), ("pu_location_id", IntegerType()), ("do_location_id", IntegerType()),
    ("payment_type", IntegerType()), ("fare_amount", DoubleType()), ("extra", DoubleType()),
    ("mta_tax", DoubleType()), ("tip_amount", DoubleType()), ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()), ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()), ("airport_fee", DoubleType()),
]
TRIPS = _struct(*TRIP_FIELDS)
TRIP_COLUMNS = [n for n, _ in TRIP_FIELDS]

# The trip table's own names for the same 19 positions.
TRIP_TABLE_COLUMNS = [
    "vendor_id", "pickup_time", "drop_time", "passenger_count", "trip_distance", "rate_code_id",
    "store_and_fwd_flag", "pickup_location_id", "drop_location_id", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee",
]
TRIP_TABLE = StructType([StructField(n, f.dataType, True) for n, f in zip(TRIP_TABLE_COLUMNS, TRIPS.fields)])

ZONES = _struct(("location_id", IntegerType()), ("borough", StringType()), ("zone", StringType()),
                ("service_zone", StringType()))

RIDES = _struct(
    ("id", LongType()), ("vendor_id", IntegerType()), ("pickup_time", TimestampType()),
    ("drop_time", TimestampType()), ("pickup_location_id", IntegerType()), ("drop_location_id", IntegerType()),
    ("cab_license", StringType()), ("driver_license", StringType()), ("passenger_count", IntegerType()),
    ("rate_code_id", IntegerType()),
)

CAR_ADS = _struct(
    ("car", StringType()), ("price", DoubleType()), ("body", StringType()), ("mileage", DoubleType()),
    ("eng_v", StringType()), ("eng_type", StringType()), ("registration", StringType()), ("year", IntegerType()),
    ("model", StringType()), ("drive", StringType()),
)

STOCKS = _struct(
    ("date", TimestampType()), ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
    ("close", DoubleType()), ("adjusted_close", DoubleType()), ("volume", DoubleType()), ("name", StringType()),
)

RECEIPTS = _struct(
    ("invoice_id", StringType()), ("branch", StringType()), ("city", StringType()),
    ("customer_type", StringType()), ("gender", StringType()), ("product_line", StringType()),
    ("unit_price", DoubleType()), ("quantity", IntegerType()), ("tax_5pct", DoubleType()),
    ("total", DoubleType()), ("date", StringType()), ("time", StringType()), ("payment", StringType()),
    ("cogs", DoubleType()), ("gross_margin_percentage", DoubleType()), ("gross_income", DoubleType()),
    ("rating", DoubleType()),
)

ARTICLE_SALES = _struct(("date", StringType()), ("article_id", StringType()), ("country_code", StringType()),
                        ("sold_units", IntegerType()))

# Dispatch records arrive as text; these are the declared types of the
# columns that are not text.
FIRE_CALL_COLUMNS = [
    "call_number", "unit_id", "incident_number", "call_type", "call_date", "watch_date",
    "call_final_disposition", "available_dt_tm", "address", "city", "zipcode", "battalion", "station_area",
    "box", "original_priority", "priority", "final_priority", "als_unit", "call_type_group", "num_alarms",
    "unit_type", "unit_sequence_in_call_dispatch", "fire_prevention_district", "supervisor_district",
    "neighborhood", "location", "row_id", "delay",
]
FIRE_CALL_TYPES = {
    "call_number": "int", "incident_number": "int", "zipcode": "int", "final_priority": "int",
    "num_alarms": "int", "unit_sequence_in_call_dispatch": "int", "als_unit": "boolean", "delay": "float",
}

TAXI_BASES = StructType([
    StructField("license_number", StringType()), StructField("entity_name", StringType()),
    StructField("telephone_number", LongType()), StructField("shl_endorsed", StringType()),
    StructField("type_of_base", StringType()),
    StructField("address", _struct(("building", StringType()), ("street", StringType()), ("city", StringType()),
                                   ("state", StringType()), ("postcode", StringType()))),
    StructField("geo_location", _struct(("latitude", StringType()), ("longitude", StringType()),
                                        ("location", StringType()))),
])

EXCHANGE_RATES = _struct(
    ("quote_time", StringType()), ("base_currency", StringType()), ("quote_currency", StringType()),
    ("rate", DoubleType()), ("bid_count", IntegerType()), ("provider", StringType()),
)

# A message-log record, as a log connector delivers it.
LOG_RECORD = _struct(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()), ("partition", IntegerType()),
    ("offset", LongType()), ("timestamp", TimestampType()), ("timestamp_type", IntegerType()),
)

# Device event messages.  Leaf values are read as text and converted
# afterwards, so a mistyped field becomes null instead of spoiling the record.
DEVICE_READING = _struct(("deviceId", StringType()), ("measure", StringType()), ("status", StringType()),
                         ("temperature", StringType()))
DEVICE_EVENT = StructType([
    StructField("customerId", StringType()),
    StructField("data", StructType([StructField("devices", ArrayType(DEVICE_READING))])),
    StructField("eventId", StringType()), StructField("eventOffset", StringType()),
    StructField("eventPublisher", StringType()), StructField("eventTime", StringType()),
])

__all__ = [
    "TRIPS", "TRIP_COLUMNS", "TRIP_TABLE", "TRIP_TABLE_COLUMNS", "ZONES", "RIDES", "CAR_ADS", "STOCKS", "RECEIPTS",
    "ARTICLE_SALES", "FIRE_CALL_COLUMNS", "FIRE_CALL_TYPES", "TAXI_BASES", "EXCHANGE_RATES", "LOG_RECORD",
    "DEVICE_READING", "DEVICE_EVENT",
]
