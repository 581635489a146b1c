"""Message-log sources.

:func:`stream_kafka` builds a Kafka stream (the connector must be on the
classpath).  Everything after the source works on the connector's record
layout (binary ``key`` and ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``, ``timestamp_type``), so the same code also runs over a log
exported to files with that layout (:func:`stream_log_files`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowkit.session import use_utc
from flowkit.sources.schemas import LOG_RECORD


def stream_kafka(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
                 max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Subscribe to ``topic``, from the earliest offset by default."""
    use_utc(spark)
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", start))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def stream_log_files(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of log records exported as Parquet files, read in arrival order."""
    use_utc(spark)
    reader = spark.readStream.schema(LOG_RECORD)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
