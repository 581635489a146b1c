"""Forecast of taxi pickups per zone and hour, so that cabs can be placed ahead.

Demand repeats by the week.  Two forecasts are made from the weeks before.  One is the zone's
own mean of the same weekly hour, which knows the zone but is noisy where trips are few.
The other spreads the zone's weekly trips over the hours as all zones together do, which is
steady but blind to the zone's habits.  They are blended.  How much each counts is
learnt for zones of similar size, by forecasting the last known week in the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.tables import load

HOUR, WEEK = 3600, 168 * 3600
ZONE = "pu_location_id"


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Pickups per zone and hour (``hour``, in seconds since 1970); rows without zone or time are left out."""
    hour = F.floor(F.unix_seconds("pickup_datetime") / F.lit(HOUR)) * HOUR
    known = trips.where(F.col(ZONE).isNotNull() & F.col("pickup_datetime").isNotNull())
    return known.groupBy(ZONE, hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def two_forecasts(counts: DataFrame, start: int, weeks: int) -> DataFrame:
    """``own`` and ``shared`` forecasts from the ``weeks`` before ``start``, for the week from then on.

    Every zone seen before ``start`` has a row for each hour, with its ``size`` class.
    """
    past = counts.where(F.col("hour") < start)
    recent = past.where(F.col("hour") >= start - weeks * WEEK).withColumn("at", F.pmod(F.col("hour") - start, F.lit(WEEK)))
    own = recent.groupBy(ZONE, "at").agg((F.sum("trips") / weeks).alias("own"))
    level = own.groupBy(ZONE).agg(F.sum("own").alias("level"))
    total = own.groupBy("at").agg(F.sum("own").alias("total"))  # at most a row per hour of the week
    week_total = total.agg(F.sum("total")).first()[0] or 1.0
    grid = past.select(ZONE).distinct().join(level, ZONE, "left").select(
        ZONE, F.coalesce("level", F.lit(0.0)).alias("level"),
        F.explode(F.sequence(*[F.lit(x).cast("long") for x in (0, WEEK - HOUR, HOUR)])).alias("at"))
    shared = F.col("level") * F.coalesce("total", F.lit(0.0)) / week_total
    return grid.join(own, [ZONE, "at"], "left").join(F.broadcast(total), "at", "left").select(
        ZONE, (F.col("at") + start).alias("hour"), F.coalesce("own", F.lit(0.0)).alias("own"), shared.alias("shared"),
        F.floor(F.log2(F.col("level") + 1)).alias("size"))


def own_weights(counts: DataFrame, start: int, weeks: int) -> DataFrame:
    """For each size class the weight of the zone's own mean, which fits the week before ``start`` best.

    That week is forecast from one week less.  A mean over more weeks is less noisy, so its weight rises
    accordingly.
    """
    known = two_forecasts(counts, start - WEEK, weeks - 1).join(counts, [ZONE, "hour"], "left")
    apart = F.col("own") - F.col("shared")
    fit = known.groupBy("size").agg(
        (F.sum((F.coalesce("trips", F.lit(0)) - F.col("shared")) * apart) / F.nullif(F.sum(apart * apart), F.lit(0.0))).alias("w"))
    weight = F.least(F.greatest(F.coalesce("w", F.lit(1.0)), F.lit(0.0)), F.lit(1.0))
    return fit.select("size", (weight / (weight + (1 - weight) * (weeks - 1) / weeks)).alias("weight"))


def forecast_week(trips: DataFrame, start: dt.datetime, weeks: int = 3) -> DataFrame:
    """Actual and forecast pickups of every known zone in each hour of the week from ``start``."""
    first = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    counts = hourly_pickups(trips)
    before = counts.where(F.col("hour") < first)
    both = two_forecasts(before, first, weeks).join(F.broadcast(own_weights(before, first, weeks)), "size", "left")
    weight = F.coalesce("weight", F.lit(1.0))
    return both.join(counts, [ZONE, "hour"], "left").select(
        ZONE, F.timestamp_seconds("hour").alias("hour_start"), F.coalesce("trips", F.lit(0)).alias("trips"),
        (weight * F.col("own") + (1 - weight) * F.col("shared")).alias("forecast"))


def zone_demand_forecast(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2022, 10, 25)) -> DataFrame:
    """Pickups per zone and hour of October's last week, forecast from the trips before it."""
    return forecast_week(load(spark, root, "yellow_trips"), start)
