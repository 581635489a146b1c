"""Batch reports over metered taxi trips and the zone table.

Each job takes the session and the folder that holds the landed tables and
returns a lazy ``DataFrame``.  Where a job's result can be stated in SQL, the
statement sits beside it as a module constant (``*_SQL``) over views named
like the landed tables; the test suite runs it in DuckDB and compares.

Scale notes.  ``yellow_trips`` is the big, growing table and is never
shuffled to reach the 265-row zone table: zones are broadcast after a bounded
size check.  Aggregates combine map-side, so the hot pickup zone (about a
tenth of all trips) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowkit.functions.columns import exact_sum, seconds_between
from flowkit.operators.clean import dedup
from flowkit.operators.layout import cached
from flowkit.operators.relate import lookup, maybe_broadcast, stack
from flowkit.operators.summarise import (
    approx_quantiles, distinct_values, profile, row_counts, share, sum_by, with_total,
)
from flowkit.session import scratch_path
from flowkit.sources.catalog import publish, sql
from flowkit.sources.files import write_csv
from flowkit.tables import load

TRIPS_TABLE = "yellow_trips"
ZONES_TABLE = "taxi_zones"


def trips(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, TRIPS_TABLE)


def zones(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, ZONES_TABLE)


# --- SQL over a named view ---------------------------------------------------

# Trip rows with their times as UTC wall-clock timestamps (how Spark returns them).
TRIPS_UTC_SQL = """SELECT * REPLACE (timezone('UTC', pickup_datetime) AS pickup_datetime,
                   timezone('UTC', dropoff_datetime) AS dropoff_datetime) FROM yellow_trips"""

AIRPORT_TRIPS_SQL = f"SELECT * FROM ({TRIPS_UTC_SQL}) WHERE pu_location_id = 132"


def airport_trips_sql(spark: SparkSession, root: str, zone: int = 132) -> DataFrame:
    """Trips of one pickup zone, selected with SQL over a temporary view.

    The view is only a name for the scan, so the zone filter is pushed into
    the Parquet reader.
    """
    view = "trips_view"
    return sql(spark, f"SELECT * FROM {view} WHERE pu_location_id = {int(zone)}", **{view: trips(spark, root)})


# --- counts and sums ---------------------------------------------------------

TRIP_FILTER_COUNTS_SQL = """
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE passenger_count > 0 AND trip_distance > 0) AS kept_rows
FROM yellow_trips
"""


def trip_filter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after the passenger and distance filter, in one pass."""
    t = trips(spark, root)
    return row_counts(t, (F.col("passenger_count") > 0) & (F.col("trip_distance") > 0))


REVENUE_BY_ZONE_SQL = """
SELECT pu_location_id, CAST(SUM(CAST(total_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM yellow_trips GROUP BY pu_location_id
"""


def revenue_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Exact revenue per pickup zone; a null zone is its own group."""
    return sum_by(trips(spark, root).select("pu_location_id", "total_amount"), ["pu_location_id"], "total_amount")


REVENUE_BY_VENDOR_PAYMENT_SQL = """
SELECT vendor_id, payment_type, CAST(SUM(CAST(total_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue,
       COUNT(*) AS trips
FROM yellow_trips GROUP BY vendor_id, payment_type
"""


def revenue_by_vendor_payment(spark: SparkSession, root: str) -> DataFrame:
    """Exact revenue and trip count per vendor and payment type."""
    t = trips(spark, root).select("vendor_id", "payment_type", "total_amount")
    return sum_by(t, ["vendor_id", "payment_type"], "total_amount", count_as="trips")


DISTINCT_PAYMENT_TYPES_SQL = "SELECT DISTINCT payment_type FROM yellow_trips"


def distinct_payment_types(spark: SparkSession, root: str) -> DataFrame:
    """Every payment type used, null included once."""
    return distinct_values(trips(spark, root), ["payment_type"])


PROFILE_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]

TRIP_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", COUNT({c}) AS count,
       CAST(SUM(CAST({c} AS DECIMAL(28,6))) AS DOUBLE) / COUNT({c}) AS mean,
       STDDEV_SAMP({c}) AS stddev, MIN({c}) AS min, MAX({c}) AS max
FROM yellow_trips""" for c in PROFILE_COLUMNS)


def trip_profile(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sample standard deviation, min and max of the main numeric columns."""
    return profile(trips(spark, root), PROFILE_COLUMNS)


# --- zone lookups --------------------------------------------------------------

TRIP_ZONE_LOOKUP_SQL = f"""
SELECT t.*, z.location_id, z.borough, z.zone, z.service_zone
FROM ({TRIPS_UTC_SQL}) t JOIN taxi_zones z ON t.pu_location_id = z.location_id
"""


def trip_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with its pickup zone's borough, name and service zone.

    The zone table is broadcast (after a size check), so trips stay where
    they were read: one map-only stage.
    """
    t, z = trips(spark, root), zones(spark, root)
    return lookup(t, z, "pu_location_id", "location_id").select(
        *[t[c] for c in t.columns], z["location_id"], z["borough"], z["zone"], z["service_zone"])


def zone_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matched trips per pickup zone, with the zone's borough and name.

    Trips are counted per pickup zone id first (map-side combine, no
    shuffle of trip rows), and only the at most 265 counted rows meet the
    zone table.
    """
    counts = (trips(spark, root).where(F.col("pu_location_id").isNotNull())
              .groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("trip_count")))
    z = maybe_broadcast(zones(spark, root))
    return counts.join(z, counts["pu_location_id"] == z["location_id"]).select(
        "location_id", "borough", "zone", "trip_count")


TRIPS_SHARE_OF_ALL_SQL = """
WITH c AS (
  SELECT z.location_id, z.borough, z.zone, COUNT(*) AS trip_count
  FROM yellow_trips t JOIN taxi_zones z ON t.pu_location_id = z.location_id
  GROUP BY z.location_id, z.borough, z.zone)
SELECT location_id, borough, zone, trip_count,
       CAST(SUM(trip_count) OVER () AS BIGINT) AS grand_total,
       CAST(trip_count AS DOUBLE) * 100.0 / CAST(SUM(trip_count) OVER () AS DOUBLE) AS share_pct
FROM c ORDER BY trip_count DESC, location_id
"""


def trips_share_of_all(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's trips and share of all matched trips, most trips first.

    The grand total is a window over the aggregated rows (one per zone), so
    the single-partition window sees at most 265 rows whatever the data size.
    """
    counted = with_total(zone_trip_counts(spark, root), "trip_count", name="grand_total")
    out = share(counted.withColumn("grand_total", F.col("grand_total").cast("bigint")), "trip_count", "grand_total")
    return out.orderBy(F.col("trip_count").desc(), F.col("location_id").asc())


ZONE_TRIP_SHARE_SQL = """
WITH c AS (
  SELECT z.borough, z.location_id, z.zone, COUNT(*) AS trip_count
  FROM yellow_trips t JOIN taxi_zones z ON t.pu_location_id = z.location_id
  GROUP BY z.borough, z.location_id, z.zone)
SELECT location_id, borough, zone, trip_count,
       CAST(SUM(trip_count) OVER (PARTITION BY borough) AS BIGINT) AS borough_total,
       CAST(trip_count AS DOUBLE) * 100.0 / CAST(SUM(trip_count) OVER (PARTITION BY borough) AS DOUBLE) AS share_pct
FROM c
"""


def zone_trip_share(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup zone and each zone's share of its borough's trips.

    The borough total is a window partitioned by borough over the counted
    zones; shares are unrounded percentages.
    """
    counted = with_total(zone_trip_counts(spark, root), "trip_count", by=["borough"], name="borough_total")
    counted = counted.withColumn("borough_total", F.col("borough_total").cast("bigint"))
    return share(counted, "trip_count", "borough_total").select(
        "location_id", "borough", "zone", "trip_count", "borough_total", "share_pct")


BOROUGH_DAILY_REVENUE_SQL = """
SELECT z.borough, CAST(timezone('UTC', t.pickup_datetime) AS DATE) AS pickup_date, COUNT(*) AS trips,
       CAST(SUM(CAST(t.total_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM yellow_trips t JOIN taxi_zones z ON t.pu_location_id = z.location_id
WHERE CAST(timezone('UTC', t.pickup_datetime) AS DATE) BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'
GROUP BY ALL
"""


def borough_daily_revenue(spark: SparkSession, root: str, first_day: str = "2022-10-01",
                          last_day: str = "2022-10-31") -> DataFrame:
    """Trips and exact revenue per pickup borough and UTC day of the month."""
    t = trips(spark, root).select("pickup_datetime", "pu_location_id", "total_amount")
    t = t.where((F.col("pickup_datetime") >= F.lit(first_day).cast("timestamp"))
                & (F.col("pickup_datetime") < F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp")))
    j = lookup(t, zones(spark, root).select("location_id", "borough"), "pu_location_id", "location_id")
    return (j.groupBy("borough", F.to_date("pickup_datetime").alias("pickup_date"))
             .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue")))


# Payment methods by code (the meter's published code list).
PAYMENT_LABELS = [
    (1, "Credit card"), (2, "Cash"), (3, "No charge"), (4, "Dispute"), (5, "Unknown"), (6, "Voided trip"),
]

PAYMENT_TYPE_LABELS_SQL = """
WITH labels(payment_type, label) AS (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'),
                                            (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')),
     t AS (SELECT COALESCE(payment_type, 5) AS payment_type, total_amount FROM yellow_trips)
SELECT t.payment_type, l.label, COUNT(*) AS trips,
       CAST(SUM(CAST(t.total_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM t LEFT JOIN labels l ON t.payment_type = l.payment_type
GROUP BY t.payment_type, l.label
"""


def payment_type_labels(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per payment method, labelled from a literal lookup.

    Trips are aggregated per code first; the six-row literal lookup then
    labels the handful of aggregated rows.
    """
    labels = spark.createDataFrame(PAYMENT_LABELS, "payment_type int, label string")
    t = trips(spark, root).select(F.coalesce("payment_type", F.lit(5)).alias("payment_type"), "total_amount")
    agg = t.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue"))
    return agg.join(F.broadcast(labels), "payment_type", "left").select("payment_type", "label", "trips", "revenue")


def trip_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip seconds per pickup borough.

    Durations of zero or less are left out.  Rank error is at most
    ``1 / accuracy`` of a borough's trips.
    """
    t = trips(spark, root).select("pu_location_id",
                                  seconds_between("pickup_datetime", "dropoff_datetime").alias("duration_s"))
    t = t.where(F.col("duration_s") > 0)
    j = lookup(t, zones(spark, root).select("location_id", "borough"), "pu_location_id", "location_id")
    return approx_quantiles(j, ["borough"], "duration_s", [0.5, 0.9, 0.99], ["p50_s", "p90_s", "p99_s"], accuracy)


# --- trips and rides together ----------------------------------------------------

TRIP_UNION_TAGGED_SQL = """
SELECT 'yellow' AS source, vendor_id, timezone('UTC', pickup_datetime) AS pickup_time,
       timezone('UTC', dropoff_datetime) AS drop_time,
       pu_location_id AS pickup_location_id, do_location_id AS drop_location_id FROM yellow_trips
UNION ALL
SELECT 'ride', vendor_id, timezone('UTC', pickup_time), timezone('UTC', drop_time), pickup_location_id,
       drop_location_id FROM ride_events
"""

UNION_COLUMNS = {"vendor_id": "int", "pickup_time": "timestamp", "drop_time": "timestamp",
                 "pickup_location_id": "int", "drop_location_id": "int"}


def trip_union_tagged(spark: SparkSession, root: str) -> DataFrame:
    """Metered trips and dispatched rides as one table of pickups and drop-offs."""
    yellow = trips(spark, root).select(
        "vendor_id", F.col("pickup_datetime").alias("pickup_time"), F.col("dropoff_datetime").alias("drop_time"),
        F.col("pu_location_id").alias("pickup_location_id"), F.col("do_location_id").alias("drop_location_id"))
    rides = load(spark, root, "ride_events")
    return stack({"yellow": yellow, "ride": rides}, tag="source", columns=UNION_COLUMNS)


# --- shared view and reuse ---------------------------------------------------------

ZONE_SHARED_VIEW_SQL = "SELECT * FROM taxi_zones"


def zone_shared_view(spark: SparkSession, root: str, name: str = "taxi_zones") -> DataFrame:
    """Publish the zone table to every session of the application and read it from a new one."""
    qualified = publish(zones(spark, root), name)
    return spark.newSession().table(qualified)


DEDUP_REVENUE_BY_ZONE_SQL = """
SELECT pu_location_id, CAST(SUM(CAST(total_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY pu_location_id
"""


def dedup_revenue(trips_df: DataFrame) -> DataFrame:
    """Exact revenue per pickup zone after keeping one copy of each identical row.

    Two distinct trips with equal amounts both count: rows are de-duplicated,
    not amounts.
    """
    return sum_by(dedup(trips_df), ["pu_location_id"], "total_amount")


def dedup_revenue_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Compute the de-duplicated revenue once, write it to Parquet and CSV, return the Parquet copy.

    The result is cached between the two writes, so the de-duplication
    shuffle runs once.
    """
    parquet_out, csv_out = scratch_path(spark, "zone_revenue_parquet"), scratch_path(spark, "zone_revenue_csv")
    with cached(dedup_revenue(trips(spark, root))) as result:
        result.write.mode("overwrite").parquet(parquet_out)
        write_csv(result, csv_out)
    return spark.read.parquet(parquet_out)


BOROUGH_PEAK_TRIPS_SQL = """
WITH ridden AS (SELECT DISTINCT * FROM yellow_trips WHERE dropoff_datetime > pickup_datetime),
     placed AS (SELECT z.borough, t.pickup_datetime, t.dropoff_datetime FROM ridden t
                JOIN (SELECT DISTINCT location_id, borough FROM taxi_zones) z ON t.pu_location_id = z.location_id),
     changes AS (SELECT borough, moment, SUM(step) AS step
                 FROM (SELECT borough, pickup_datetime AS moment, 1 AS step FROM placed
                       UNION ALL SELECT borough, dropoff_datetime, -1 FROM placed) GROUP BY borough, moment),
     counts AS (SELECT borough, moment, SUM(step) OVER (PARTITION BY borough ORDER BY moment) AS trips FROM changes),
     best AS (SELECT *, MAX(trips) OVER (PARTITION BY borough) AS peak FROM counts)
SELECT borough, CAST(peak AS BIGINT) AS peak_trips, timezone('UTC', MIN(moment)) AS peak_at
FROM best WHERE trips = peak GROUP BY borough, peak
"""


def most_at_once(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``key``, the largest number of spans [start, end) that overlap, and when that many first do.

    Starts and ends are summed per moment, then per day.  The days' sums tell how
    many spans each day begins with, so every day of a key is counted by a task
    of its own and a busy key is not one task's work.
    """
    moments = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")),
                                F.struct(F.col(end).alias("at"), F.lit(-1).alias("step"))))
    changes = (spans.where(F.col(end) > F.col(start)).select(F.col(key).alias("key"), moments.alias("m"))
               .groupBy("key", F.col("m.at").alias("at")).agg(F.sum("m.step").alias("step"))
               .withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (changes.groupBy("key", "day").agg(F.sum("step").alias("step"))
            .select(F.col("key").alias("_key"), F.col("day").alias("_day"),
                    F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("before")))
    so_far = Window.partitionBy("key", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counts = (changes.withColumn("within", F.sum("step").over(so_far))
              .join(days, F.col("key").eqNullSafe(F.col("_key")) & (F.col("day") == F.col("_day"))))
    best = F.max(F.struct((F.col("before") + F.col("within")).alias("n"), (-F.unix_micros("at")).alias("sooner")))
    return (counts.groupBy("key").agg(best.alias("best"))
            .select(F.col("key").alias(key), F.col("best.n").alias("peak"),
                    F.timestamp_micros(-F.col("best.sooner")).alias("peak_at")))


def borough_peak_trips(spark: SparkSession, root: str) -> DataFrame:
    """The most trips under way at one time per pickup borough, and when that was first so.

    Identical trip rows count once; trips that end no later than they start never count.
    """
    boroughs = zones(spark, root).select("location_id", "borough").distinct()
    placed = lookup(dedup(trips(spark, root)), boroughs, "pu_location_id", "location_id")
    return most_at_once(placed, "borough", "pickup_datetime", "dropoff_datetime").withColumnRenamed("peak", "peak_trips")
