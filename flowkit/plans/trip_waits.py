"""Where cabs wait: the time from each drop-off to the next pickup in the same zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.operators.asof import next_event
from flowkit.tables import load

TRIP_NEXT_PICKUP_SQL = """
WITH trips AS (SELECT pu_location_id, do_location_id, timezone('UTC', pickup_datetime) AS pickup_datetime,
                      timezone('UTC', dropoff_datetime) AS dropoff_datetime
               FROM yellow_trips WHERE dropoff_datetime > pickup_datetime),
     pickups AS (SELECT DISTINCT pu_location_id AS zone, pickup_datetime AS next_pickup FROM trips)
SELECT t.*, p.next_pickup, CAST(floor((epoch_us(p.next_pickup) - epoch_us(t.dropoff_datetime)) / 1e6) AS BIGINT)
FROM trips t ASOF LEFT JOIN pickups p ON t.do_location_id = p.zone AND p.next_pickup >= t.dropoff_datetime
"""


def next_pickups(trips: DataFrame) -> DataFrame:
    """Each trip of positive length with the next pickup in its drop-off zone and the whole seconds until then."""
    real = trips.select("pu_location_id", "do_location_id", "pickup_datetime", "dropoff_datetime").where(
        F.col("dropoff_datetime") > F.col("pickup_datetime"))
    met = next_event(real, "do_location_id", "dropoff_datetime", real.select("pu_location_id", "pickup_datetime"),
                     "next_pickup")
    wait = F.floor((F.unix_micros("next_pickup") - F.unix_micros("dropoff_datetime")) / F.lit(1_000_000))
    return met.withColumn("wait_seconds", wait)


def trip_next_pickup(spark: SparkSession, root: str) -> DataFrame:
    """For every trip, how soon after its drop-off the next passenger is picked up in that zone."""
    return next_pickups(load(spark, root, "yellow_trips"))
