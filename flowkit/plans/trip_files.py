"""The files that hold the trips: many small ones merged into few, and files sorted by zone and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowkit.operators.files import compact, file_rows, publish_folder
from flowkit.operators.layout import sorted_split, spread
from flowkit.session import scratch_path, unique_name
from flowkit.tables import load


def trip_files_compact(spark: SparkSession, root: str, loads: int = 12) -> DataFrame:
    """Store the trips in one folder per vendor as ``loads`` parallel tasks leave them, then merge the small files.

    Returns each vendor's rows and its number of files before and after.
    """
    path, view = scratch_path(spark, "trips_by_vendor"), unique_name("stored_trips")
    spread(load(spark, root, "yellow_trips"), loads).write.partitionBy("vendor_id").parquet(path)
    publish_folder(spark, view, path)
    merged = compact(spark, view, path, "vendor_id")
    files = [file_rows(spark, folder, "vendor_id").withColumn("merged", F.lit(folder == merged))
             for folder in dict.fromkeys([path, merged])]
    after = F.col("merged")
    return files[0].union(files[-1]).groupBy("vendor_id").agg(
        F.sum(F.when(after, F.col("rows"))).alias("rows"), F.count_distinct(F.when(~after, F.col("file"))).alias("files_before"),
        F.count_distinct(F.when(after, F.col("file"))).alias("files_after"))


def trip_sorted_store(spark: SparkSession, root: str, files: int = 12) -> DataFrame:
    """Store the trips sorted by pickup zone and time in ``files`` files of similar size.

    A report on one zone then reads few files: Parquet keeps the least and greatest zone of each.
    Returns the rows of each file with its first and last zone and time.
    """
    path, order = scratch_path(spark, "sorted_trips"), ["pu_location_id", "pickup_datetime"]
    sorted_split(load(spark, root, "yellow_trips"), order, files).write.parquet(path)
    ends = F.struct(*order)
    found = spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min(ends).alias("first"), F.max(ends).alias("last"))
    number = F.row_number().over(Window.orderBy("file"))  # a row per file; names follow the order
    return found.select(
        number.alias("file_no"), "row_count", F.col("first.pu_location_id").alias("first_zone"),
        F.col("first.pickup_datetime").alias("first_pickup"), F.col("last.pu_location_id").alias("last_zone"),
        F.col("last.pickup_datetime").alias("last_pickup"))
