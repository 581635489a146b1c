"""The files behind a stored dataset: which rows they hold, and merging small ones into fewer.

A dataset is published as a catalog view over its folder.  A rewrite goes to a
new folder and is compared with the old one before the view is pointed at it, in
one catalog step.  A rewrite that fails, at any moment, leaves the view on the old
files, and readers that have started on them can finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowkit.operators.relate import maybe_broadcast
from flowkit.session import scratch_path

TARGET_BYTES = 128 * 1024 * 1024


def file_rows(spark: SparkSession, path: str, by: str) -> DataFrame:
    """One row per file of the Parquet dataset under ``path``: its ``by`` value, name, bytes and number of rows."""
    return spark.read.parquet(path).groupBy(
        by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).agg(
        F.count(F.lit(1)).alias("rows"))


def packed(files: DataFrame, by: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Number the new file that each of ``files`` goes to (column ``part``), from 0 without gaps.

    The files of one ``by`` value are lined up by size and cut wherever another ``target_bytes`` is
    full.  No file is split, so no value gets more files than it had, and a value whose files fit
    one target gets one.  Only this list is sorted, which has a row per file.
    """
    line = Window.partitionBy(by).orderBy("bytes", "file")
    cut = files.withColumn("cut", F.floor((F.sum("bytes").over(line) - 1) / F.lit(target_bytes)))
    place = F.dense_rank().over(Window.partitionBy(by).orderBy("cut"))
    placed = cut.withColumn("place", place)
    folders = placed.groupBy(F.col(by).alias("of")).agg(F.max("place").alias("parts"))
    first = F.sum("parts").over(Window.orderBy("of")) - F.col("parts")
    folders = maybe_broadcast(folders.select("of", first.alias("first")))
    return placed.join(folders, F.col(by).eqNullSafe(F.col("of"))).select(
        *files.columns, (F.col("first") + F.col("place") - 1).cast("int").alias("part"))


def publish_folder(spark: SparkSession, view: str, path: str) -> DataFrame:
    """Point the catalog view ``view`` at the Parquet files under ``path``, in one step, and read it."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")
    return spark.table(view)


def fingerprint(df: DataFrame) -> tuple:
    """Row count and sum of row hashes: equal for equal multisets of rows, whatever their order."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def compact(spark: SparkSession, view: str, path: str, by: str, target_bytes: int = TARGET_BYTES) -> str:
    """Rewrite the dataset under ``path``, which has a folder per ``by`` value, into fewer files.

    Each row moves once, to the task that writes its new file, so a task handles about
    ``target_bytes``.  ``view`` shows the new files once they hold the same rows.  Returns their folder;
    the old one stays for whoever still reads it.
    """
    parts = packed(file_rows(spark, path, by), by, target_bytes)
    new_parts = parts.agg(F.max("part")).first()[0]
    if new_parts is None:
        publish_folder(spark, view, path)
        return path
    old = spark.read.parquet(path)
    target = scratch_path(spark, "compacted")
    rows = old.withColumn("_file", F.col("_metadata.file_path")).join(
        maybe_broadcast(parts.select(F.col("file").alias("_file"), F.col("part").alias("_part"))), "_file")
    rows.repartitionById(new_parts + 1, "_part").select(*old.columns).write.partitionBy(by).parquet(target)
    if fingerprint(old) != fingerprint(spark.read.schema(old.schema).parquet(target)):
        raise RuntimeError(f"the rewritten files under {target} do not hold the rows of {path}")
    publish_folder(spark, view, target)
    return target
