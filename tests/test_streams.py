"""Streaming jobs: stream equals batch, restarts neither lose nor repeat, late rows, sinks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flowkit.plans import ads
from flowkit.session import local_path, scratch_path
from flowkit.sources.files import CSV_WRITE_OPTIONS, TIMESTAMP_FORMAT
from flowkit.streaming.jobs import Work, read_output, run_append, run_complete
from flowkit.streaming.runner import AVAILABLE_NOW, run_together
from flowkit.streaming.sinks import to_files
from flowkit.streaming.sources import stream_csv, stream_json
from flowkit.streaming.windows import window_agg
from flowkit.tables import load
from conftest import data_dir


def drop_csv(df, folder, parts=3):
    (df.repartition(parts).write.mode("append").option("header", True).options(**CSV_WRITE_OPTIONS)
       .option("timestampFormat", TIMESTAMP_FORMAT).csv(folder))
    return folder


def test_stream_counts_equal_batch_counts(spark):
    ads_df = load(spark, data_dir("odd"), "car_ads")
    drop = drop_csv(ads_df, scratch_path(spark, "ads"))
    got = {r.car: r["count"] for r in ads.run_count_by_make(spark, drop, Work(scratch_path(spark, "w"))).collect()}
    want = {r.car: r["count"] for r in ads.count_by_make(ads_df).collect()}
    assert got == want


def _one_row_files(spark, folder, times):
    os.makedirs(local_path(folder), exist_ok=True)
    start = 1_600_000_000
    for i, t in enumerate(times):
        sub = f"{folder}/part{i}"
        df = spark.createDataFrame([(t, "x", 1.0)], "ts timestamp, city string, rating double")
        df.coalesce(1).write.mode("overwrite").option("timestampFormat", TIMESTAMP_FORMAT).json(sub)
        for f in os.listdir(local_path(sub)):
            if f.endswith(".json"):
                src = os.path.join(local_path(sub), f)
                dst = os.path.join(local_path(folder), f"batch{i}.json")
                os.replace(src, dst)
                os.utime(dst, (start + i * 10, start + i * 10))


@pytest.mark.parametrize("mode,expected", [("complete", [2, 1, 1]), ("append", [1])])
def test_watermark_late_rows(spark, mode, expected):
    base = dt.datetime(2024, 1, 1)
    times = [base + dt.timedelta(seconds=s) for s in (10, 600, 660, 20)]
    drop = scratch_path(spark, "late")
    _one_row_files(spark, drop, times)
    stream = stream_json(spark, drop, "ts timestamp, city string, rating double", max_files=1)
    agg = window_agg(stream, "ts", "1 minute", ["city"], [F.count(F.lit(1)).alias("n")], watermark="1 minute")
    work = Work(scratch_path(spark, "late-out"))
    if mode == "complete":
        run_complete(agg, work)
    else:
        run_append(agg, work)
    got = [r.n for r in read_output(spark, work).orderBy("window_start").collect()]
    assert got == expected


def test_failure_of_one_query_stops_the_other(spark):
    drop = drop_csv(spark.createDataFrame([(1,), (2,)], "x int"), scratch_path(spark, "fail"), parts=1)
    src = stream_csv(spark, drop, "x int")
    bad = src.select(F.when(F.col("x") == 2, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("x")).alias("x"))
    ok_w, bad_w = Work(scratch_path(spark, "ok")), Work(scratch_path(spark, "bad"))
    ok_q = to_files(src, ok_w.out, ok_w.checkpoint, trigger={"processingTime": "1 second"})
    bad_q = to_files(bad, bad_w.out, bad_w.checkpoint, trigger={"processingTime": "1 second"})
    with pytest.raises(RuntimeError):
        run_together([ok_q, bad_q], timeout_s=120)
    assert not ok_q.isActive and not bad_q.isActive


def test_available_now_reads_every_file_once(spark):
    df = spark.range(100).selectExpr("CAST(id AS INT) AS x")
    drop = drop_csv(df, scratch_path(spark, "once"), parts=4)
    work = Work(scratch_path(spark, "once-out"))
    run_append(stream_csv(spark, drop, "x int", max_files=1), work, trigger=AVAILABLE_NOW)
    run_append(stream_csv(spark, drop, "x int", max_files=1), work, trigger=AVAILABLE_NOW)
    assert read_output(spark, work).count() == 100


def test_scratch_paths_are_fresh(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and not os.path.exists(local_path(a))


def test_ride_stream_on_processing_time_triggers(spark):
    from flowkit.plans import ride_stream
    from flowkit.streaming.runner import every

    rides = load(spark, data_dir("sf0.001"), "ride_events")
    drop = scratch_path(spark, "rides")
    (rides.repartition(3).write.option("timestampFormat", TIMESTAMP_FORMAT).json(drop))
    detail, counts = ride_stream.run_ride_stream(spark, drop, Work(scratch_path(spark, "ride-work")),
                                                 detail_trigger=every(1), counts_trigger=every(1))
    assert detail.exceptAll(ride_stream.ride_detail(rides)).count() == 0
    assert detail.count() == ride_stream.ride_detail(rides).count()
    got = {r.pickup_location_id: r["count"] for r in counts.collect()}
    want = {r.pickup_location_id: r["count"] for r in ride_stream.zone_counts(rides).collect()}
    assert got == want


def test_key_files_refuse_unmounted_storage(spark):
    from flowkit.streaming.sinks import to_key_files

    src = spark.readStream.format("rate").load().select(F.col("value").cast("string").alias("k"))
    with pytest.raises(ValueError):
        to_key_files(src.groupBy("k").count(), "hdfs://namenode/keys", "k", scratch_path(spark, "ck"))


def test_failure_shows_while_the_other_query_is_busy(spark):
    drop = drop_csv(spark.createDataFrame([(1,), (2,)], "x int"), scratch_path(spark, "busy"), parts=1)
    src = stream_csv(spark, drop, "x int")
    slow = src.select(F.expr("reduce(sequence(1, 60000000), 0L, (a, i) -> a + i * x)").alias("x"))
    bad = src.select(F.raise_error(F.lit("made-up failure")).cast("int").alias("x"))
    slow_w, bad_w = Work(scratch_path(spark, "slow")), Work(scratch_path(spark, "bad"))
    slow_q = to_files(slow, slow_w.out, slow_w.checkpoint, trigger={"processingTime": "1 second"})
    bad_q = to_files(bad, bad_w.out, bad_w.checkpoint, trigger={"processingTime": "1 second"})
    with pytest.raises(RuntimeError, match="made-up failure"):
        run_together([slow_q, bad_q], drain=True)
    assert not slow_q.isActive and not bad_q.isActive
