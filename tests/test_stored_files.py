"""Merging small files, sorted files, and the next event in time."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from flowkit.operators import files
from flowkit.operators.asof import next_event
from flowkit.operators.layout import sorted_split
from flowkit.plans import trip_files, trip_waits
from flowkit.session import scratch_path, unique_name


def stored_trips(spark, loads: int = 6):
    trips = spark.createDataFrame([(i % 3 or None, i // 7, f"text {i}") for i in range(300)] + [(1, 1, None)] * 3,
                                  "vendor int, n int, t string")
    path, view = scratch_path(spark, "trips"), unique_name("trips")
    trips.repartition(loads).write.partitionBy("vendor").parquet(path)
    files.publish_folder(spark, view, path)
    return trips, path, view


def test_compaction_keeps_every_row_in_fewer_files(spark):
    trips, path, view = stored_trips(spark)
    before = {r.vendor: r.files for r in files.file_rows(spark, path, "vendor").groupBy("vendor").agg(
        F.count("file").alias("files")).collect()}
    merged = files.compact(spark, view, path, "vendor")
    after = files.file_rows(spark, merged, "vendor").collect()
    assert before == {None: 6, 1: 6, 2: 6} and len(after) == 3
    assert sum(r.rows for r in after) == 303
    shown = spark.table(view).select(*trips.columns)
    assert files.fingerprint(shown) == files.fingerprint(trips)


@pytest.mark.parametrize("step", ["write", "compare", "publish"])
def test_a_failed_rewrite_leaves_the_stored_trips(spark, monkeypatch, step):
    trips, path, view = stored_trips(spark)

    def fail(*_args, **_kwargs):
        raise OSError("made-up failure")

    if step == "write":
        monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.partitionBy", fail)
    elif step == "compare":
        marks = iter([(1, 1), (2, 2)])
        monkeypatch.setattr(files, "fingerprint", lambda df: next(marks))
    else:
        monkeypatch.setattr(files, "publish_folder", fail)
    with pytest.raises((OSError, RuntimeError)):
        files.compact(spark, view, path, "vendor")
    monkeypatch.undo()
    assert files.fingerprint(spark.table(view).select(*trips.columns)) == files.fingerprint(trips)


def test_files_are_packed_up_to_the_target(spark):
    """Files stay whole, full ones stay alone, and parts are numbered without gaps."""
    sizes = {"a": [10, 20, 30, 40, 100, 250], None: [5, 5], "b": [100]}
    rows = [(key, f"{key}{i}", size, 1) for key, own in sizes.items() for i, size in enumerate(own)]
    parts = files.packed(spark.createDataFrame(rows, "k string, file string, bytes long, rows long"), "k", 100).collect()
    assert len(parts) == len(rows) and {r.part for r in parts} == set(range(5))
    together = {}
    for r in parts:
        together.setdefault((r.part, r.k), []).append(r.bytes)
    assert sorted(together.values()) == [[5, 5], [10, 20, 30, 40], [100], [100], [250]]


def test_an_empty_dataset_stays(spark):
    path, view = scratch_path(spark, "none"), unique_name("none")
    spark.createDataFrame([], "n int, vendor int").write.parquet(path)
    assert files.compact(spark, view, path, "vendor") == path and spark.table(view).count() == 0


def test_trip_files(spark):
    root = data_dir("odd")
    report = {r.vendor_id: r for r in trip_files.trip_files_compact(spark, root).collect()}
    want = dict(duck(root).sql("SELECT vendor_id, COUNT(*) FROM yellow_trips GROUP BY 1").fetchall())
    assert {v: r.rows for v, r in report.items()} == want
    assert all(1 <= r.files_after < r.files_before for r in report.values())


def test_sorted_files_are_even_under_one_hot_value(spark):
    """Half of all rows are copies of one row, yet no file holds twice the mean."""
    rnd = random.Random(2)
    rows = [(rnd.choice([None, 1, 2]), rnd.randrange(50)) for _ in range(3000)] + [(7, 7)] * 3000
    df = spark.createDataFrame(rows, "zone int, at int").repartition(4)
    split = sorted_split(df, ["zone", "at"], 10).withColumn("part", F.spark_partition_id())
    parts = {}
    for r in split.collect():
        parts.setdefault(r.part, []).append((r.zone or 0, r.at))
    assert len(parts) == 10 and max(map(len, parts.values())) <= 1200
    line = [row for part in sorted(parts) for row in parts[part]]
    assert line == sorted((zone or 0, at) for zone, at in rows)


def test_sorted_trip_files(spark):
    root = data_dir("odd")
    got = trip_files.trip_sorted_store(spark, root).orderBy("file_no").collect()
    total = duck(root).sql("SELECT COUNT(*) FROM yellow_trips").fetchall()[0][0]
    assert [r.file_no for r in got] == list(range(1, 13)) and sum(r.row_count for r in got) == total
    assert max(r.row_count for r in got) <= 2 * total / 12
    least = dt.datetime.min
    ends = [((r.first_zone or 0, r.first_pickup or least), (r.last_zone or 0, r.last_pickup or least)) for r in got]
    assert all(first <= last for first, last in ends) and all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))


@pytest.mark.parametrize("slot_seconds", [1, 60, 10**9])
def test_next_event_equals_brute_force(spark, slot_seconds):
    rnd = random.Random(4)
    start = dt.datetime(2022, 10, 1)
    when = lambda: start + dt.timedelta(seconds=rnd.choice([rnd.randrange(300), rnd.randrange(10**6)]), microseconds=rnd.randrange(3))
    events = [(rnd.choice(["a", "a", "b", None]), rnd.choice([when(), None, when()])) for _ in range(400)]
    asked = [(i, rnd.choice(["a", "a", "b", "c", None]), rnd.choice([when(), when(), None])) for i in range(400)]
    got = next_event(spark.createDataFrame(asked, "i int, k string, t timestamp"), "k", "t",
                     spark.createDataFrame(events, "k string, t timestamp"), "after", slot_seconds)
    assert got.columns == ["i", "k", "t", "after"]
    want = {i: min((e for key, e in events if k and t and key == k and e and e >= t), default=None) for i, k, t in asked}
    assert {r.i: r.after for r in got.collect()} == want


def test_next_pickups_match_sql(spark):
    root = data_dir("odd")
    assert_same_rows(trip_waits.trip_next_pickup(spark, root).collect(),
                     duck(root).sql(trip_waits.TRIP_NEXT_PICKUP_SQL).fetchall())
