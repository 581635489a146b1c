"""Streams that keep something per key or per batch: outages, rate histories, progress reports; and strict messages."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from flowkit.plans import article_feed, device_outages, fire_calls, rate_history
from flowkit.session import scratch_path, shuffle_partitions
from flowkit.sources.files import CSV_WRITE_OPTIONS, column_report, narrowest_types
from flowkit.sources.kafka import stream_log_files
from flowkit.sources.schemas import LOG_RECORD
from flowkit.streaming.jobs import Work
from flowkit.streaming.progress import BatchRows, watched
from flowkit.streaming.runner import run_together
from flowkit.streaming.sinks import to_printout
from flowkit.streaming.sources import stream_csv
from flowkit.tables import load


def drop(df, folder, files=2, fmt="csv"):
    df.repartition(files).write.mode("append").format(fmt).option("header", True).options(**CSV_WRITE_OPTIONS).save(folder)


def test_outages_after_restarts_with_late_messages(spark):
    log, folder, work = load(spark, data_dir("odd"), "device_messages"), scratch_path(spark, "log"), Work(scratch_path(spark, "w"))
    with shuffle_partitions(spark, 2):
        for part in (2, 0, 1):
            drop(log.where(F.pmod(F.xxhash64("offset", "partition"), F.lit(3)) == part), folder, 1, "parquet")
            got = device_outages.run_outages(spark, folder, work)
    assert_same_rows(got.collect(), duck(data_dir("odd")).sql(device_outages.DEVICE_OUTAGES_SQL).fetchall())


def message(offset: int, second: int, status: str) -> tuple:
    """A made-up device message."""
    body = {"customerId": "C", "eventTime": f"2023-01-01 00:00:{second:02}", "data": {"devices": [{"deviceId": "D", "status": status}]}}
    return None, json.dumps(body).encode(), "t", 0, offset, dt.datetime(2023, 1, 1), 0


def test_outage_rule_can_be_replaced(spark):
    """A late success takes back part of an outage, and another rule counts only long ones."""
    folder, work, other = (scratch_path(spark, x) for x in ("log", "a", "b"))
    schema = load(spark, data_dir("odd"), "device_messages").schema

    def land(*messages):
        drop(spark.createDataFrame([message(*m) for m in messages], schema), folder, 1, "parquet")

    def long_ones(times, success):
        return [p for p in device_outages.error_runs(times, success) if p[2] > 1]

    def found(where, **rule):
        with shuffle_partitions(spark, 1):
            rows = device_outages.run_outages(spark, folder, Work(where), **rule).collect()
        return sorted((r.started_at.second, r.ended_at and r.ended_at.second, r.error_times) for r in rows)

    land((0, 1, "ERROR"), (1, 2, "ERROR"), (2, 3, "ERROR"), (3, 9, "SUCCESS"), (4, 20, "ERROR"))
    assert found(work) == [(1, 9, 3), (20, None, 1)]
    land((5, 2, "SUCCESS"), (6, 3, "ERROR"), (7, 20, "SUCCESS"))
    assert found(work) == [(1, 2, 1), (3, 9, 1)]
    land((8, 4, "ERROR"))
    assert found(other, rule=long_ones) == [(3, 9, 2)]


def test_outages_of_many_devices_share_python_calls(spark, capsys):
    folder = scratch_path(spark, "log")
    spark.createDataFrame([message(0, 1, "ERROR")], LOG_RECORD).write.parquet(folder)
    device_outages.outage_lists(stream_log_files(spark, folder)).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "InPandas" not in plan


def test_rate_histories_in_any_order_and_repeated(spark):
    root = data_dir("odd")
    quotes, folder, work = load(spark, root, "exchange_rates"), scratch_path(spark, "quotes"), Work(scratch_path(spark, "rates"))
    for part in (1, 0):
        drop(quotes.where(F.pmod(F.xxhash64(*quotes.columns), F.lit(2)) == part), folder)
        got = rate_history.run_rate_history(spark, folder, work, max_files=1)
    want = duck(root).sql(rate_history.RATE_HISTORY_SQL).fetchall()
    assert_same_rows(got.collect(), want)
    # A repeated batch, even of an earlier run, changes nothing once the later ones are repeated too.
    last = rate_history.usable_quotes(quotes.limit(0))
    rate_history.update_histories(last, 99, work, rate_history.GROUP, rate_history.validity_periods)
    assert_same_rows(got.collect(), want)


def test_only_named_histories_are_rewritten(spark):
    work = Work(scratch_path(spark, "rates"))

    def update(batch_id, *rows):
        batch = spark.createDataFrame([(c, p, dt.datetime(2024, 1, day), rate) for c, p, day, rate in rows], rate_history.QUOTES)
        rate_history.update_histories(batch, batch_id, work, rate_history.GROUP, rate_history.validity_periods)
        table = spark.read.schema(rate_history.PERIODS).parquet(work.out)
        return {(r.quote_currency, r.provider, r.valid_from.day, r.valid_to and r.valid_to.day, r.rate): r.file for r in
                table.withColumn("file", F.col("_metadata.file_name")).collect()}

    first = update(0, ("USD", None, 1, 1.0), ("USD", "", 1, 2.0), ("SEK", "x", 1, 3.0), ("SEK", "x", 5, 3.0))
    assert set(first) == {("USD", None, 1, None, 1.0), ("USD", "", 1, None, 2.0), ("SEK", "x", 1, None, 3.0)}
    second = update(1, ("SEK", "x", 3, 4.0))
    assert set(second) == {*first} - {("SEK", "x", 1, None, 3.0)} | {("SEK", "x", 1, 3, 3.0), ("SEK", "x", 3, 5, 4.0), ("SEK", "x", 5, None, 3.0)}
    assert all(second[key] == first[key] for key in first if key[0] == "USD")
    assert set(update(1, ("SEK", "x", 3, 4.0))) == set(second)


def test_every_batch_is_reported_beyond_what_a_query_keeps(spark, capsys):
    folder, batches = scratch_path(spark, "many"), 130
    drop(spark.range(1000).select(F.col("id").cast("int").alias("x")), folder, batches)
    with watched(spark, BatchRows()) as seen:
        query = to_printout(stream_csv(spark, folder, "x int", max_files=1), scratch_path(spark, "ck"), 2,
                            trigger={"availableNow": True})
        run_together([query])
        seen.wait_for(query)
    counts = seen.counts(query)
    assert len(query.recentProgress) < batches == len(counts) and [b for b, _ in counts] == list(range(batches))
    assert sum(rows for _, rows in counts) == 1000


def test_printed_article_sales(spark):
    sales, folder, work = load(spark, data_dir("odd"), "article_sales"), scratch_path(spark, "sales"), Work(scratch_path(spark, "w"))
    for month in ("201703", "201701"):
        drop(sales.where(F.col("date").startswith(month)), folder)
        got = article_feed.run_printed(spark, folder, work)
    sizes = [sales.where(F.col("date").startswith(month)).count() for month in ("201703", "201701")]
    assert sorted(map(tuple, got.collect())) == list(enumerate(sizes))


def test_dispatch_records_read_in_five_ways(spark):
    """Separators, quotes and line breaks inside values do not split them."""
    calls = load(spark, data_dir("odd"), "fire_calls")
    odd = F.when(F.col("call_number") % 3 == 0, F.lit('a,\t"b"\nc\\')).otherwise(F.col("address"))
    calls, folders = calls.withColumn("address", odd), []
    for header, sep in ((False, ","), (True, ","), (True, "\t")):
        folders.append(scratch_path(spark, "calls"))
        calls.write.option("header", header).option("sep", sep).option("escape", '"').options(**CSV_WRITE_OPTIONS).csv(folders[-1])
    got = fire_calls.csv_modes(spark, *folders)
    assert got.count() == 140 and {r.records for r in got.collect()} == {calls.count()}
    filled = {r.column_name: r.filled for r in column_report(calls).collect()}
    assert {r.column_name: r.filled for r in got.where("mode = 'tab'").collect()} == filled


def test_narrowest_types(spark):
    values = {"int": ["1", "-007", None, ""], "bigint": ["1", "3000000000"], "double": ["1", ".5", "1e3"],
              "boolean": ["true", "FALSE", ""], "string": ["1", "true"], "none": ["", None], "nan": ["NaN"], "big": ["9" * 30]}
    rows = [tuple(own[i] if i < len(own) else None for own in values.values()) for i in range(4)]
    df = spark.createDataFrame(rows, ", ".join(f"`{name}` string" for name in values))
    assert narrowest_types(df) == {name: name if name in ("int", "bigint", "double", "boolean") else "double" if name == "big"
                                   else "string" for name in values}
