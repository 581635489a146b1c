"""Copy the device message log into a stored table that systems without access to the log can query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.sources.log_segments import stream_log_segments
from flowkit.streaming.jobs import Work, read_output, run_append

DEVICE_LOG_COPY_SQL = """
SELECT topic, partition, "offset", timestamp, decode(key) AS key, decode(value) AS value FROM device_messages
"""


def run_log_copy(spark: SparkSession, log_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Append all new log records to the table; rerunning on ``work`` goes on from the saved offsets.

    Nothing is parsed or left out.  Offsets are saved with each finished batch, and
    files of a broken batch don't count, so each record is there exactly once.
    """
    records = stream_log_segments(spark, log_dir).select(
        "topic", "partition", "offset", "timestamp", F.col("key").cast("string"), F.col("value").cast("string"))
    run_append(records, work, trigger=trigger)
    return read_output(spark, work, schema=records.schema)
