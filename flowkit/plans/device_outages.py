"""Periods in which a device reported only errors, found by a Python rule of the caller's choice.

A message may arrive days late and fall into a period that seemed settled, so the
state of each device holds the times of all its errors and successes, eight bytes
each.  Whenever a device reports, the rule looks at its whole timeline again and its
list of outages is replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.plans.devices import timed_readings
from flowkit.session import ship_package
from flowkit.sources.kafka import stream_log_files
from flowkit.streaming.jobs import Work
from flowkit.streaming.runner import AVAILABLE_NOW, run_together
from flowkit.streaming.sinks import to_batch_folders

# Takes the times of a device in order, and whether each was a success; gives start, end (or none) and number of errors.
Rule = Callable[[np.ndarray, np.ndarray], list[tuple[int, int | None, int]]]


def error_runs(times: np.ndarray, success: np.ndarray) -> list[tuple[int, int | None, int]]:
    """An outage lasts from the first error after a success (or of all) until the next success."""
    turns = np.flatnonzero(np.diff(success.astype(np.int8), prepend=1))
    starts, ends = turns[::2], turns[1::2]
    return [(int(times[start]), int(times[end]) if end < len(times) else None, int(end - start))
            for start, end in zip(starts, [*ends, len(times)])]


DEVICE_OUTAGES_SQL = """
WITH m AS (SELECT decode(value) AS t FROM device_messages WHERE value IS NOT NULL),
     e AS (SELECT t::JSON AS j FROM m WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT'),
     d AS (SELECT j, UNNEST(CAST(j->'$.data.devices' AS JSON[])) AS d FROM e WHERE json_type(j->'$.data.devices') = 'ARRAY'),
     r AS (SELECT CASE WHEN json_type(j, '$.customerId') = 'VARCHAR' THEN j->>'$.customerId' END AS customer_id,
                  CASE WHEN json_type(d, '$.deviceId') = 'VARCHAR' THEN d->>'$.deviceId' END AS device_id,
                  TRY_CAST(TRIM(j->>'$.eventTime') AS TIMESTAMP) AS moment, d->>'$.status' = 'SUCCESS' AS success
           FROM d WHERE d->>'$.status' IN ('SUCCESS', 'ERROR')),
     line AS (SELECT customer_id, device_id, moment, bool_or(success) AS success FROM r WHERE moment IS NOT NULL GROUP BY ALL),
     runs AS (SELECT *, COUNT(*) FILTER (success) OVER device AS run,
                     MIN(moment) FILTER (success) OVER (PARTITION BY customer_id, device_id ORDER BY moment
                                                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_success
              FROM line WINDOW device AS (PARTITION BY customer_id, device_id ORDER BY moment))
SELECT customer_id, device_id, MIN(moment) AS started_at, MIN(next_success) AS ended_at, COUNT(*) AS error_times
FROM runs WHERE NOT success GROUP BY customer_id, device_id, run
"""

PERIODS = "array<struct<start:long,end:long,errors:long>>"


def outages(timelines: Column, rule: Rule) -> Column:
    """What the rule finds on each device's timeline: its times in order, doubled, and one more for a success."""

    def find(lines: pa.Array) -> pa.Array:
        line, ends = lines.flatten().to_numpy(), np.cumsum(lines.value_lengths().to_numpy())
        times, success = line >> 1, line % 2 == 1
        found = [rule(times[a:b], success[a:b]) for a, b in zip(np.append(0, ends), ends)]
        columns = list(zip(*chain.from_iterable(found))) or [()] * 3
        periods = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], ["start", "end", "errors"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), periods)

    return F.arrow_udf(find, PERIODS)(timelines)


def outage_lists(log: DataFrame, rule: Rule = error_runs) -> DataFrame:
    """For every device named in a micro-batch its whole list of outages.

    Spark keeps the timelines as an aggregate, and Python gets those of many devices at
    once, so millions of devices with few readings each cost little more than their rows.
    """
    ship_package(log.sparkSession)
    at = F.unix_micros("event_time")
    timelines = timed_readings(log).where(F.col("status").isin("SUCCESS", "ERROR")).groupBy("customer_id", "device_id").agg(
        F.collect_set(F.when(F.col("status") == "SUCCESS", at)).alias("success"),
        F.collect_set(F.when(F.col("status") == "ERROR", at)).alias("error"))
    # A time with both counts as a success.
    line = F.concat(F.transform("success", lambda t: t * 2 + 1),
                    F.transform(F.array_except("error", "success"), lambda t: t * 2))
    return timelines.select("customer_id", "device_id", outages(F.sort_array(line), rule).alias("periods"))


def run_outages(spark: SparkSession, log_dir: str, work: Work, rule: Rule = error_runs,
                trigger: dict | None = None) -> DataFrame:
    """Keep the outages of every device; running again on ``work`` goes on with the messages that are new.

    Each micro-batch writes the lists of the devices it names to its own folder, so
    a repeated batch replaces its own output.  A device's latest list counts.
    """
    query = to_batch_folders(outage_lists(stream_log_files(spark, log_dir), rule), work.out, work.checkpoint, "parquet",
                             trigger=trigger or AVAILABLE_NOW)
    run_together([query])
    lists = spark.read.schema(f"customer_id string, device_id string, periods {PERIODS}, batch_id long").parquet(work.out)
    latest = lists.groupBy("customer_id", "device_id").agg(F.max_by("periods", "batch_id").alias("periods"))
    return latest.select("customer_id", "device_id", F.explode("periods").alias("p")).select(
        "customer_id", "device_id", F.timestamp_micros("p.start").alias("started_at"),
        F.timestamp_micros("p.end").alias("ended_at"), F.col("p.errors").alias("error_times"))
