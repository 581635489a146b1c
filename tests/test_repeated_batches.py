"""Streams that stop between writing a batch and noting it as done write the batch again; results stay right."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from flowkit.plans import ride_stream
from flowkit.session import local_path, scratch_path, shuffle_partitions
from flowkit.sources.files import TIMESTAMP_FORMAT
from flowkit.streaming.jobs import Work
from flowkit.streaming.runner import AVAILABLE_NOW
from flowkit.tables import load


def forget_last_batch(checkpoint: str) -> None:
    """Leave a checkpoint as if the query had stopped just before noting its last batch as done."""
    folder = os.path.join(local_path(checkpoint), "commits")
    last = max(int(name) for name in os.listdir(folder) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.remove(os.path.join(folder, name))


def test_ride_stream_restarts_and_repeats_a_batch(spark):
    rides = load(spark, data_dir("odd"), "ride_events")
    folder, work = scratch_path(spark, "rides"), Work(scratch_path(spark, "w"))

    def run():
        return ride_stream.run_ride_stream(spark, folder, work, AVAILABLE_NOW, AVAILABLE_NOW)

    with shuffle_partitions(spark, 2):
        for part in (0, 1):
            landed = rides.where(F.pmod(F.xxhash64("id"), F.lit(2)) == part)
            landed.coalesce(1).write.mode("append").option("timestampFormat", TIMESTAMP_FORMAT).json(folder)
            run()
        for name in ("detail", "counts"):
            forget_last_batch(work.sub(name).checkpoint)
        detail, counts = run()
    assert_same_rows(detail.collect(), ride_stream.ride_detail(rides).collect())
    assert_same_rows(counts.collect(), ride_stream.zone_counts(rides).collect())
