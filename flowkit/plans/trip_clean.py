"""Clean one month of metered trips and export them as CSV.

The steps run in a fixed order, because it changes the result: filling
nulls comes before de-duplication, so two trips that differ only in a
missing versus a default payment type collapse into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.functions.columns import date_parts, minutes_between, trip_type
from flowkit.operators.clean import dedup, drop_empty, fill, keep, within
from flowkit.sources.files import read_csv, write_csv
from flowkit.sources.schemas import TRIPS

MONTH_START, MONTH_END = "2022-10-01 00:00:00", "2022-11-01 00:00:00"
DEFAULTS = {"payment_type": 5, "ratecode_id": 1}

EXPORT_SCHEMA = (
    "vendor_id int, pickup_datetime timestamp, dropoff_datetime timestamp, passenger_count double, "
    "trip_distance double, store_and_fwd_flag string, pu_location_id int, do_location_id int, payment_type int, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double, "
    "trip_year int, trip_month int, trip_day int, trip_time_in_minutes double, trip_type string")


def clean_trips(trips: DataFrame, lo: str = MONTH_START, hi: str = MONTH_END) -> DataFrame:
    """Filter, fill, de-duplicate and enrich trips of one period.

    1. passengers and distance positive (null fails); 2. rows of nothing but
    nulls go; 3. null payment type becomes 5 and null rate code 1; 4. one
    copy of each identical row; 5. pickup at or after ``lo`` and drop-off
    before ``hi``; then date parts, whole-minute duration and trip type, and
    the rate code is dropped.

    De-duplication is the one shuffle; it is hash-partitioned on the whole
    row, so even a hot zone spreads evenly.
    """
    t = keep(trips, (F.col("passenger_count") > 0) & (F.col("trip_distance") > 0))
    t = dedup(fill(drop_empty(t), DEFAULTS))
    t = within(t, "pickup_datetime", "dropoff_datetime", lo, hi)
    t = t.withColumns({
        **date_parts("pickup_datetime"),
        "trip_time_in_minutes": minutes_between("pickup_datetime", "dropoff_datetime"),
        "trip_type": trip_type("ratecode_id"),
    })
    return t.drop("ratecode_id")


TRIP_CLEAN_EXPORT_SQL = """
WITH f AS (SELECT * FROM yellow_trips WHERE passenger_count > 0 AND trip_distance > 0),
     d AS (SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
                  COALESCE(ratecode_id, 1) AS ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id,
                  COALESCE(payment_type, 5) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                  improvement_surcharge, total_amount, congestion_surcharge, airport_fee FROM f)
SELECT vendor_id, timezone('UTC', pickup_datetime) AS pickup_datetime,
       timezone('UTC', dropoff_datetime) AS dropoff_datetime, passenger_count, trip_distance, store_and_fwd_flag,
       pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       CAST(year(timezone('UTC', pickup_datetime)) AS INTEGER) AS trip_year,
       CAST(month(timezone('UTC', pickup_datetime)) AS INTEGER) AS trip_month,
       CAST(day(timezone('UTC', pickup_datetime)) AS INTEGER) AS trip_day,
       CAST(ROUND((FLOOR(epoch(dropoff_datetime)) - FLOOR(epoch(pickup_datetime))) / 60.0) AS DOUBLE)
         AS trip_time_in_minutes,
       CASE WHEN ratecode_id = 6 THEN 'SharedTrip' ELSE 'SoloTrip' END AS trip_type
FROM d
WHERE timezone('UTC', pickup_datetime) >= TIMESTAMP '2022-10-01 00:00:00'
  AND timezone('UTC', dropoff_datetime) < TIMESTAMP '2022-11-01 00:00:00'
"""


def clean_export(spark: SparkSession, src: str, out: str, lo: str = MONTH_START, hi: str = MONTH_END) -> DataFrame:
    """Read trip CSV files (declared 19-column schema, by position), clean them,
    and export CSV with a header and microsecond timestamps.

    The export overwrites ``out``, so a rerun replaces the previous one.
    Returns the export read back.
    """
    raw = read_csv(spark, src, schema=TRIPS, header=True)
    write_csv(clean_trips(raw, lo, hi), out)
    return read_csv(spark, out, schema=EXPORT_SCHEMA, header=True)
