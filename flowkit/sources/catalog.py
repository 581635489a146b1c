"""Catalog tables and views.

Managed tables keep their files under the warehouse; external tables keep
them at a path of the caller's choosing, so the files outlive ``DROP TABLE``
and can be attached again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import functions as F
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


BUCKET_WRITERS = 4  # most tasks, and so files, that write one bucket


def quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}{loc}")


def list_databases(spark: SparkSession) -> list[str]:
    return [d.name for d in spark.catalog.listDatabases()]


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the database's tables (temporary views left out)."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), bucket_by: Sequence[str] = (),
               buckets: int = 4, path: str | None = None, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Save as a catalog table: managed, or external when ``path`` is given.

    ``partition_by`` makes a folder per value (pruned by filters on those
    columns); ``bucket_by`` hash-buckets rows so that joins and aggregates on
    the same keys with the same bucket count need no shuffle.  Rows are first
    brought together by bucket, a few tasks to each, so the number of files
    depends on the buckets and not on how many tasks read the input.
    """
    if bucket_by:
        salt = F.floor(F.rand(seed=1) * BUCKET_WRITERS)
        df = df.repartition(buckets * BUCKET_WRITERS, F.pmod(F.hash(*bucket_by), F.lit(buckets)), salt)
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if bucket_by:
        w = w.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table; an external table's files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")


def attach_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                 partitioned: bool = False) -> DataFrame:
    """Register existing files as an external table and return it."""
    spark.sql(f"CREATE TABLE {quote(name)} USING {fmt} LOCATION '{path}'")
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {quote(name)}")
    return spark.table(name)


def create_table(spark: SparkSession, name: str, schema: StructType, partition_by: Sequence[str] = (),
                 path: str | None = None, comments: Mapping[str, str] | None = None,
                 fmt: str = "parquet") -> None:
    """Create an empty table from a schema, with column comments.

    Parquet tables do not enforce NOT NULL; required columns are enforced by
    the writer (see :mod:`flowkit.operators.constraints`).
    """
    comments = comments or {}
    cols = []
    for f in schema.fields:
        c = f"`{f.name}` {f.dataType.simpleString()}"
        if f.name in comments:
            text = comments[f.name].replace("'", "\\'")
            c += f" COMMENT '{text}'"
        cols.append(c)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE {quote(name)} ({', '.join(cols)}) USING {fmt}{parts}{loc}")


def describe_table(spark: SparkSession, name: str, not_null: Sequence[str] = ()) -> DataFrame:
    """Columns of a table: name, type, nullability, comment and partitioning.

    Nullability reports the rules the table's writer enforces (``not_null``)
    as well as what the catalog records.
    """
    rows = [
        (c.name, c.dataType, bool(c.nullable) and c.name not in set(not_null), c.description, bool(c.isPartition))
        for c in spark.catalog.listColumns(name)
    ]
    return spark.createDataFrame(
        rows, "col_name string, data_type string, nullable boolean, comment string, is_partition boolean")


def sql(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Name frames as temporary views, then run SQL over them."""
    for view, df in frames.items():
        df.createOrReplaceTempView(view)
    return spark.sql(text)


def publish(df: DataFrame, name: str) -> str:
    """Share a frame with every session of the application (``global_temp``)."""
    df.createOrReplaceGlobalTempView(name)
    return f"global_temp.{name}"
