"""Measures over time spans, price histories and delivered files, with results worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pytest

from conftest import data_dir
from flowkit.functions.columns import exact_mean, exact_sum
from flowkit.operators.clean import drop_empty
from flowkit.plans import trip_table
from flowkit.plans.price_history import largest_fall, measure_histories
from flowkit.plans.trips import most_at_once


def test_spans_overlap_across_days(spark):
    rows = [("a", "2022-10-01 23:00:00", "2022-10-04 01:00:00"),  # under way for days
            ("a", "2022-10-02 10:00:00", "2022-10-02 11:00:00"),
            ("a", "2022-10-02 11:00:00", "2022-10-02 12:00:00"),  # starts as the one before ends
            ("a", "2022-10-03 08:00:00", "2022-10-03 09:00:00"),
            ("b", "2022-10-03 08:00:00", "2022-10-03 08:00:00"),  # no duration
            ("b", None, "2022-10-03 08:00:00"),
            (None, "2022-10-05 00:00:00", "2022-10-05 00:00:01")]
    spans = spark.createDataFrame(rows, "key string, a string, b string").selectExpr(
        "key", "timestamp(a) AS a", "timestamp(b) AS b")
    got = {r["key"]: (r["peak"], str(r["at"])) for r in
           most_at_once(spans, "key", "a", "b").selectExpr("key", "peak", "string(peak_at) AS at").collect()}
    assert got == {"a": (2, "2022-10-02 10:00:00"), None: (1, "2022-10-05 00:00:00")}


def test_equal_falls_take_the_first_low_and_the_last_peak():
    days = np.array([dt.date(2022, 1, d) for d in range(1, 7)])
    assert largest_fall(days, np.array([8.0, 4.0, 8.0, 4.0, 16.0, 8.0])) == (0.5, days[0], days[1])
    assert largest_fall(days, np.array([8.0, 6.0, 8.0, 4.0, 16.0, 12.0])) == (0.5, days[2], days[3])
    assert largest_fall(days[:3], np.array([1.0, 1.0, 2.0])) == (0.0, None, None)


def test_histories_take_any_measure(spark):
    rows = [("x", "2022-01-02", 5.0), ("x", "2022-01-01", 3.0), ("x", "2022-01-01", 3.0), ("x", "2022-01-03", -1.0),
            ("x", "2022-01-04", float("nan")), ("y", "2022-01-01", None), (None, "2022-01-01", 2.0)]
    prices = spark.createDataFrame(rows, "name string, date string, close double")
    got = measure_histories(prices, lambda days, closes: (len(days), closes[-1]), "days int, last double").collect()
    assert sorted(map(tuple, got), key=str) == [("x", 2, 5.0), (None, 1, 2.0)]


def test_a_literal_trip_without_a_pickup_zone_is_refused(spark):
    table = trip_table.build(spark, data_dir("odd")).table
    before = table.read().count()
    with pytest.raises(Exception, match="pickup_location_id"):
        table.insert_rows([{**trip_table.LATE_TRIP, "pickup_location_id": None}])
    assert (table.version(), table.read().count()) == (0, before)
    table.insert_rows([trip_table.LATE_TRIP])
    newest = table.history().orderBy("version", ascending=False).first()
    assert (table.version(), table.read().count()) == (1, before + 1) and 1 in tuple(newest)


def test_exact_mean_leaves_out_nan_and_null(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", float("nan")), ("a", None), ("b", float("nan")), ("c", 0.1)],
                                 "k string, x double")
    got = {r.k: (r.total, r.mean) for r in rows.groupBy("k").agg(exact_sum("x").alias("total"), exact_mean("x").alias("mean")).collect()}
    assert got == {"a": (4.0, 2.0), "b": (None, None), "c": (0.1, 0.1)}


def test_only_rows_without_any_value_are_dropped(spark):
    rows = [(None, None), (None, 0), ("", None), (None, None), ("x", 1)]
    df = spark.createDataFrame(rows, "a string, b int")
    assert sorted(map(tuple, drop_empty(df).collect()), key=str) == sorted([(None, 0), ("", None), ("x", 1)], key=str)
    assert sorted(map(tuple, drop_empty(df, ["a"]).collect()), key=str) == sorted([("", None), ("x", 1)], key=str)
