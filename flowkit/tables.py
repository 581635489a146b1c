"""Access to the landed Parquet tables, and tables that a job stores on its way.

The landing folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Callers pass the folder; nothing here names one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowkit.session import scratch_path, use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table.  Column pruning and filters reach the scan."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def register(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Register landed tables as temporary views under their own names."""
    frames = {}
    for name in names:
        df = load(spark, root, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later jobs read the written table instead of repeating the work, also
    after executors are lost.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
