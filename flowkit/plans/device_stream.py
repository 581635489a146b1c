"""Daily device temperatures from the message log, as a stream.

:func:`run_daily_temperature` keeps every (customer, device, day) group in
state and rewrites the whole result each micro-batch (complete mode), which
is right while the number of groups is modest.  For an unbounded log,
:func:`run_daily_temperature_closed` uses a watermark on event time: a day
is emitted once, when the watermark passes its end, and its state is then
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.plans.devices import daily_temperature, latest_readings, successful_readings
from flowkit.sources.kafka import stream_log_files
from flowkit.streaming.jobs import Work, read_output, run_append, run_complete


def run_daily_temperature(spark: SparkSession, log: DataFrame, work: Work, trigger: dict | None = None) -> DataFrame:
    """Complete-mode daily means over a log stream; rerunning on ``work`` resumes from its checkpoint."""
    run_complete(daily_temperature(log), work, trigger)
    return read_output(spark, work)


def run_daily_temperature_from_files(spark: SparkSession, log_dir: str, work: Work,
                                     trigger: dict | None = None) -> DataFrame:
    """Daily means over a log exported as Parquet files."""
    return run_daily_temperature(spark, stream_log_files(spark, log_dir), work, trigger)


def closed_days(log: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Daily mean per customer and device, finalised when the watermark passes the day.

    Event times may trail the log by up to ``lateness``; later readings are
    dropped, which is what bounds the state.
    """
    r = successful_readings(log).where(F.col("event_ts").isNotNull()).withWatermark("event_ts", lateness)
    agg = r.groupBy("customer_id", "device_id", F.window("event_ts", "1 day").alias("w")).agg(
        F.avg("temperature").alias("avg_temp"))
    return agg.select("customer_id", "device_id", F.to_date(F.col("w.start")).alias("event_date"), "avg_temp")


def run_daily_temperature_closed(spark: SparkSession, log_dir: str, work: Work, lateness: str = "3 days",
                                 trigger: dict | None = None) -> DataFrame:
    """Daily means emitted once each day closes under the watermark (append mode)."""
    run_append(closed_days(stream_log_files(spark, log_dir), lateness), work, trigger=trigger)
    return read_output(spark, work)


def run_latest_readings(spark: SparkSession, log_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Keep a table of every device's latest reading.

    Late messages do not replace newer readings.  State holds one row per
    device, and each batch rewrites the table, so a replayed batch or a
    restart on ``work`` leaves it right.
    """
    run_complete(latest_readings(stream_log_files(spark, log_dir)), work, trigger)
    return read_output(spark, work)
