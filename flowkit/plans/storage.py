"""Trip storage layouts: partitioned, external and bucketed tables.

These jobs write tables under a fresh folder in the shared scratch area (see
:mod:`flowkit.session`) and read them back, so that later queries can prune
partitions or skip shuffles.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.operators.layout import colocate, range_split, rebalance, sorted_split, spread
from flowkit.operators.relate import maybe_broadcast
from flowkit.session import scratch_path, shared_root, unique_name
from flowkit.sources.catalog import (
    attach_table, drop_table, ensure_database, list_tables, save_table,
)
from flowkit.sources.files import write_partitioned
from flowkit.sources.schemas import TRIP_COLUMNS
from flowkit.tables import load

log = logging.getLogger(__name__)


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Add the path of the file that holds each row (file-based sources only)."""
    return df.withColumn(name, F.col("_metadata.file_path"))


def store_partitioned(df: DataFrame, table: str, path: str, by: str) -> DataFrame:
    """Save ``df`` as an external catalog table with a folder per ``by`` value.

    A hot value is split across several tasks and files by adaptive
    execution; rows whose value is null go to Spark's default-partition
    folder and read back as null.  Returns the table, columns in input order.
    """
    save_table(rebalance(df, by), table, partition_by=[by], path=path)
    return df.sparkSession.table(table).select(*df.columns)


TRIP_PARTITIONED_WRITE_SQL = """SELECT * REPLACE (timezone('UTC', pickup_datetime) AS pickup_datetime,
                   timezone('UTC', dropoff_datetime) AS dropoff_datetime) FROM yellow_trips"""


def trip_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Trips stored in a table partitioned by vendor, read back whole."""
    trips = load(spark, root, "yellow_trips")
    table = unique_name("trips_by_vendor")
    return store_partitioned(trips, table, scratch_path(spark, table), "vendor_id")


VENDOR_ZONE_REVENUE_SQL = """
SELECT pu_location_id, COUNT(*) AS trips, CAST(SUM(CAST(total_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM yellow_trips WHERE vendor_id = 2 GROUP BY pu_location_id
"""


def vendor_zone_revenue(spark: SparkSession, root: str, vendor: int = 2) -> DataFrame:
    """Trips and exact revenue per pickup zone for one vendor, from trips stored per vendor folder.

    The literal vendor filter becomes a partition filter, so only that
    vendor's folder is listed and read.
    """
    table = unique_name("trips_by_vendor")
    stored = store_partitioned(load(spark, root, "yellow_trips"), table, scratch_path(spark, table), "vendor_id")
    one = stored.where(F.col("vendor_id") == vendor).select("pu_location_id", "total_amount")
    return one.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_amount").cast("decimal(28,6)")).cast("double").alias("revenue"))


def borough_trips(trips_table: DataFrame, zones: DataFrame, borough: str) -> DataFrame:
    """Trips and revenue per zone of one borough from a table partitioned by pickup zone.

    The borough filter applies to the small zone table; dynamic partition
    pruning turns the zone ids it keeps into a partition filter on the trip
    table, so only those zones' folders are listed and read.
    """
    z = maybe_broadcast(zones.where(F.col("borough") == borough).select("location_id", "zone"))
    j = trips_table.select("pu_location_id", "total_amount").join(z, F.col("pu_location_id") == z["location_id"])
    return j.groupBy("location_id", "zone").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.col("total_amount").cast("decimal(28,6)")).cast("double").alias("revenue"))


BOROUGH_TRIPS_PARTITIONED_SQL = """
SELECT z.location_id, z.zone, COUNT(*) AS trip_count,
       CAST(SUM(CAST(t.total_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM yellow_trips t JOIN taxi_zones z ON t.pu_location_id = z.location_id
WHERE z.borough = 'Kingsbury'
GROUP BY z.location_id, z.zone
"""


def borough_trips_partitioned(spark: SparkSession, root: str, borough: str = "Kingsbury") -> DataFrame:
    """Store trips partitioned by pickup zone, then report one borough reading only its zones.

    The trips are stored as a partitioned Parquet dataset (folders found by
    partition discovery, no catalog bookkeeping for the 265 zone folders).
    """
    path = scratch_path(spark, "trips_by_zone")
    write_partitioned(load(spark, root, "yellow_trips"), path, ["pu_location_id"])
    return borough_trips(spark.read.parquet(path), load(spark, root, "taxi_zones"), borough)


def trip_external_table_reattach(spark: SparkSession, root: str, database: str = "trip_store") -> DataFrame:
    """Save trips as an external table, drop it, and attach its files again.

    The database is created if missing; its table list is logged after each
    step.  The files survive the drop because the table is external.
    """
    ensure_database(spark, database, location=f"{shared_root(spark).rstrip('/')}/databases/{database}.db")
    name = f"{database}.{unique_name('trips')}"
    path = scratch_path(spark, "external_trips")
    save_table(load(spark, root, "yellow_trips"), name, path=path)
    log.info("after save: %s", list_tables(spark, database))
    drop_table(spark, name)
    log.info("after drop: %s", list_tables(spark, database))
    attached = attach_table(spark, name, path)
    log.info("after attach: %s", list_tables(spark, database))
    return attached.select(*TRIP_COLUMNS)


def default_buckets(spark: SparkSession) -> int:
    """One bucket per shuffle partition: a bucketed scan reads each bucket in one
    task, so the bucket count sets the parallelism of every later read."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def bucketed_zone_counts(spark: SparkSession, trips: DataFrame, buckets: int | None = None) -> DataFrame:
    """Drop-off and pickup counts per zone from two tables bucketed by zone.

    Each side is saved bucketed on its zone column with the same bucket
    count.  Counting per zone and joining the two counts then reuse the
    bucket layout: neither side is shuffled again.
    """
    buckets = buckets or default_buckets(spark)
    drops_t, picks_t = unique_name("trips_by_dropoff"), unique_name("trips_by_pickup")
    save_table(trips.select(F.col("do_location_id").alias("zone_id")).where(F.col("zone_id").isNotNull()),
               drops_t, bucket_by=["zone_id"], buckets=buckets, path=scratch_path(spark, drops_t))
    save_table(trips.select(F.col("pu_location_id").alias("zone_id")).where(F.col("zone_id").isNotNull()),
               picks_t, bucket_by=["zone_id"], buckets=buckets, path=scratch_path(spark, picks_t))
    drops = spark.table(drops_t).groupBy("zone_id").agg(F.count(F.lit(1)).alias("dropoffs"))
    picks = spark.table(picks_t).groupBy("zone_id").agg(F.count(F.lit(1)).alias("pickups"))
    return drops.join(picks, "zone_id")


ZONE_HANDOFF_PAIRS_SQL = """
WITH d AS (SELECT do_location_id AS zone_id, COUNT(*) AS dropoffs FROM yellow_trips
           WHERE do_location_id IS NOT NULL GROUP BY 1),
     p AS (SELECT pu_location_id AS zone_id, COUNT(*) AS pickups FROM yellow_trips
           WHERE pu_location_id IS NOT NULL GROUP BY 1)
SELECT d.zone_id, dropoffs, pickups, dropoffs * pickups AS pair_count FROM d JOIN p USING (zone_id)
"""


def pair_product(a: str, b: str):
    """``a * b`` as BIGINT; a product beyond 9.2e18 pairs fails the job instead of leaving a gap."""
    return F.col(a) * F.col(b)


def zone_handoff_pairs(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Ordered pairs of trips where one's drop-off zone is the other's pickup zone.

    Pairs are counted, never listed: per zone, drop-offs times pickups.
    """
    counts = bucketed_zone_counts(spark, load(spark, root, "yellow_trips"), buckets)
    return counts.select("zone_id", "dropoffs", "pickups", pair_product("dropoffs", "pickups").alias("pair_count"))


ZONE_SELF_PAIRS_SQL = """
SELECT pu_location_id, COUNT(*) * COUNT(*) AS pair_count
FROM yellow_trips WHERE pu_location_id IS NOT NULL GROUP BY pu_location_id
"""


def zone_self_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs of trips (a trip with itself included) that share a pickup zone.

    A self join on the zone would emit the square of a zone's trips (the hot
    zone holds about a tenth of all trips); the count per zone, squared,
    gives the same number from one aggregate.
    """
    t = load(spark, root, "yellow_trips").where(F.col("pu_location_id").isNotNull())
    counts = t.groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("pu_location_id", pair_product("trips", "trips").alias("pair_count"))


def layout_profile(df: DataFrame, key: str, strategy: str) -> DataFrame:
    """How a layout spreads rows: non-empty partitions, total, smallest and largest
    partition, and how many key values (null included) sit in more than one partition."""
    tagged = df.select(F.col(key).alias("_k"), F.spark_partition_id().alias("_p"))
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("rows")).agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("rows").alias("total_rows"),
        F.min("rows").alias("smallest"), F.max("rows").alias("largest"))
    split = (tagged.groupBy("_k").agg(F.count_distinct("_p").alias("parts"))
             .agg(F.count_if(F.col("parts") > 1).alias("keys_split")))
    both = sizes.unionByName(split, allowMissingColumns=True)
    return both.agg(F.lit(strategy).alias("strategy"), *[F.max(c).alias(c) for c in
                                                        ("partitions", "total_rows", "smallest", "largest", "keys_split")])


def trip_partition_profile(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """Round-robin, hash, range and evenly sorted layouts of the trips by pickup zone, side by side.

    Hash and range layouts keep every zone in one partition (``keys_split``
    is 0) at the price of uneven sizes under a hot zone; round-robin evens the
    sizes and splits every zone; the sorted one splits only zones that cross a border.
    """
    trips = load(spark, root, "yellow_trips").select("pu_location_id")
    layouts = {"round_robin": spread(trips, n), "hash": colocate(trips, ["pu_location_id"], n),
               "range": range_split(trips, ["pu_location_id"], n), "sorted": sorted_split(trips, ["pu_location_id"], n)}
    out = None
    for name, df in layouts.items():
        part = layout_profile(df, "pu_location_id", name)
        out = part if out is None else out.unionByName(part)
    return out
