"""Partitioning, file layout and reuse of computed results."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_stats(df: DataFrame, col: str) -> DataFrame:
    """Row count, min and max of ``col`` per non-empty partition.

    Partition ids come from ``spark_partition_id`` in the same stage, so this
    reports the layout the frame has, at the cost of one small aggregate.
    """
    return (df.groupBy(F.spark_partition_id().alias("partition_id"))
              .agg(F.count(F.lit(1)).alias("rows"), F.min(col).alias("min_value"), F.max(col).alias("max_value")))


def spread(df: DataFrame, n: int = 12) -> DataFrame:
    """Round-robin into ``n`` partitions of nearly equal size."""
    return df.repartition(n)


def colocate(df: DataFrame, keys: Sequence[str], n: int | None = None) -> DataFrame:
    """Hash partition on ``keys``: each key value lands in exactly one partition."""
    return df.repartition(n, *keys) if n else df.repartition(*keys)


def range_split(df: DataFrame, keys: Sequence[str], n: int = 12) -> DataFrame:
    """Range partition on ``keys``: partitions hold non-overlapping key ranges."""
    return df.repartitionByRange(n, *keys)


def sorted_split(df: DataFrame, keys: Sequence[str], n: int = 12) -> DataFrame:
    """Sorted partitions of similar size, each continuing where the one before it ends; nulls come first.

    Rows with equal keys are told apart by their content and a fixed random number, so
    one frequent value, or one row repeated many times, fills several partitions.
    """
    tie = F.struct(F.xxhash64(*df.columns), F.rand(17))
    return df.withColumn("_tie", tie).repartitionByRange(n, *keys, "_tie").sortWithinPartitions(*keys).drop("_tie")


def narrow(df: DataFrame, n: int) -> DataFrame:
    """Fewer partitions (and output files) without a shuffle."""
    return df.coalesce(n)


def rebalance(df: DataFrame, *keys: str) -> DataFrame:
    """Even out partition sizes before a write, by ``keys`` if given.

    Adaptive execution splits a hot key into several tasks and merges small
    ones, so a partitioned write gets neither one huge file nor thousands of
    tiny ones.
    """
    return df.hint("rebalance", *keys) if keys else df.hint("rebalance")


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Compute ``df`` once for several actions, then release it.

    Blocks that do not fit in memory spill to local disk; a lost executor's
    blocks are recomputed from lineage.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
