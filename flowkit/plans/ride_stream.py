"""The ride stream: a detail feed and running counts, side by side.

One source feeds two queries, each with its own checkpoint: CSV detail rows
(append) and a running count of rides per pickup zone (complete mode,
refreshed every 10 seconds by default).  The two are started and watched
together; when either fails both are stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.functions.columns import minutes_between, trip_type
from flowkit.operators.summarise import approx_distinct, count_by
from flowkit.sources.schemas import RIDES
from flowkit.streaming.jobs import Work, read_output, run_complete
from flowkit.streaming.runner import AVAILABLE_NOW, every, run_together
from flowkit.streaming.sinks import to_files, to_snapshot
from flowkit.streaming.sources import stream_json

DETAIL_COLUMNS = ("vendor_id int, pickup_time timestamp, drop_time timestamp, pickup_location_id int, "
                  "drop_location_id int, passenger_count int, trip_time_in_minutes double, trip_type string")


def ride_stream(spark: SparkSession, drop_dir: str, max_files: int | None = 1) -> DataFrame:
    """Ride records from JSON files, one file per micro-batch by default."""
    return stream_json(spark, drop_dir, RIDES, max_files=max_files)


def rides_with_passengers(rides: DataFrame) -> DataFrame:
    return rides.where(F.col("passenger_count") > 0)


RIDE_STREAM_DETAIL_SQL = """
SELECT vendor_id, timezone('UTC', pickup_time) AS pickup_time, timezone('UTC', drop_time) AS drop_time,
       pickup_location_id, drop_location_id, passenger_count,
       CAST(ROUND((FLOOR(epoch(drop_time)) - FLOOR(epoch(pickup_time))) / 60.0) AS DOUBLE) AS trip_time_in_minutes,
       CASE WHEN rate_code_id = 6 THEN 'SharedTrip' ELSE 'SoloTrip' END AS trip_type
FROM ride_events WHERE passenger_count > 0
"""


def ride_detail(rides: DataFrame) -> DataFrame:
    """Rides with passengers, with duration in whole minutes and trip type."""
    return rides_with_passengers(rides).select(
        "vendor_id", "pickup_time", "drop_time", "pickup_location_id", "drop_location_id", "passenger_count",
        minutes_between("pickup_time", "drop_time").alias("trip_time_in_minutes"),
        trip_type("rate_code_id").alias("trip_type"))


RIDE_STREAM_ZONE_COUNTS_SQL = """
SELECT pickup_location_id, COUNT(*) AS count FROM ride_events WHERE passenger_count > 0 GROUP BY 1
"""


def zone_counts(rides: DataFrame) -> DataFrame:
    return count_by(rides_with_passengers(rides), ["pickup_location_id"])


def run_ride_stream(spark: SparkSession, drop_dir: str, work: Work, detail_trigger: dict | None = None,
                    counts_trigger: dict | None = None, max_files: int | None = 1,
                    timeout_s: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the detail and count queries together; return both outputs read back.

    Triggers default to as-soon-as-possible for the detail and every 10
    seconds for the counts; pass ``AVAILABLE_NOW`` to drain the input and
    stop.
    """
    rides = ride_stream(spark, drop_dir, max_files)
    detail_w, counts_w = work.sub("detail"), work.sub("counts")
    queries = [
        to_files(ride_detail(rides), detail_w.out, detail_w.checkpoint, "csv", trigger=detail_trigger,
                 header=False),
        to_snapshot(zone_counts(rides), counts_w.out, counts_w.checkpoint, trigger=counts_trigger or every(10)),
    ]
    drain = not (detail_trigger == AVAILABLE_NOW and counts_trigger == AVAILABLE_NOW)
    run_together(queries, timeout_s, drain=drain)
    detail = read_output(spark, detail_w, "csv", DETAIL_COLUMNS, header=False)
    return detail, read_output(spark, counts_w)


def distinct_cabs(rides: DataFrame, lg_k: int = 14) -> DataFrame:
    """Rides and an estimate of distinct cab licences per pickup zone.

    The estimate comes from a mergeable HLL sketch per zone (exact while a
    zone has few cabs, about 0.8% relative error beyond), so state per zone
    stays a few kilobytes however many rides arrive.
    """
    return rides.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("rides"), approx_distinct("cab_license", lg_k).alias("cabs"))


def run_distinct_cabs(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Rides and approximate distinct cabs per pickup zone over the ride stream (complete mode)."""
    run_complete(distinct_cabs(ride_stream(spark, drop_dir, None)), work, trigger)
    return read_output(spark, work)
