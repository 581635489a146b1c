"""Metered trips as a stream: hourly demand per pickup zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.functions.columns import exact_sum
from flowkit.sources.schemas import TRIPS
from flowkit.streaming.jobs import Work, read_output, run_complete
from flowkit.streaming.sources import stream_parquet
from flowkit.streaming.windows import window_agg

ZONE_HOURLY_DEMAND_SQL = """
SELECT date_trunc('hour', timezone('UTC', pickup_datetime)) AS window_start,
       date_trunc('hour', timezone('UTC', pickup_datetime)) + INTERVAL 1 HOUR AS window_end,
       pu_location_id, COUNT(*) AS trips, CAST(SUM(CAST(total_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM yellow_trips WHERE pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL GROUP BY ALL
"""


def hourly_demand(trips: DataFrame, watermark: str | None = None) -> DataFrame:
    """Trips and exact revenue per pickup zone and UTC hour of pickup.

    Rows without a pickup time or zone are left out; without a watermark
    early, late and out-of-month rows all count.
    State holds one row per zone and hour; a ``watermark`` lets old hours
    be finalised and dropped in append or update mode.
    """
    t = trips.where(F.col("pickup_datetime").isNotNull() & F.col("pu_location_id").isNotNull())
    return window_agg(t, "pickup_datetime", "1 hour", ["pu_location_id"],
                      [F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue")],
                      watermark=watermark)


def run_hourly_demand(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Trips and revenue per pickup zone and hour over a stream of trip files (complete mode)."""
    run_complete(hourly_demand(stream_parquet(spark, drop_dir, TRIPS)), work, trigger)
    return read_output(spark, work)
