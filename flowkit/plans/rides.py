"""Batch reports over dispatched ride records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.operators.groups import components
from flowkit.operators.relate import union_distinct
from flowkit.tables import load

LICENSE_UNION_DISTINCT_SQL = """
SELECT cab_license AS license FROM ride_events UNION SELECT driver_license FROM ride_events
"""


def license_union_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct licence seen as cab or driver licence (null once, if present).

    Each side is de-duplicated map-side before the shuffle, so the exchange
    carries at most one row per licence and task.
    """
    rides = load(spark, root, "ride_events")
    return union_distinct(rides.select(F.col("cab_license").alias("license")),
                          rides.select(F.col("driver_license").alias("license")))


def license_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of every cab and driver licence; licences are linked through the rides they share.

    A group is named by its smallest cab licence.  A cab that never shared a ride
    with a known driver is a group of its own.  Cab licences sort before driver
    licences here, so the smallest member of a group is always a cab.
    """
    rides = load(spark, root, "ride_events").where(F.col("cab_license").isNotNull()).select(
        F.concat(F.lit("cab:"), "cab_license").alias("a"), F.concat(F.lit("driver:"), "driver_license").alias("b"))
    groups = components(rides.where(F.col("b").isNotNull()))
    alone = rides.select(F.col("a").alias("node")).distinct().join(groups, "node", "left_anti")
    members = groups.union(alone.select("node", "node"))
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))

    def license_of(node: str):
        return F.regexp_replace(node, "^(cab|driver):", "")

    return members.join(sizes, "root").select(
        F.substring_index("node", ":", 1).alias("kind"), license_of("node").alias("license"),
        license_of("root").alias("group_id"), "group_size")
