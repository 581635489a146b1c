"""Readers and writers: CSV and JSON variants, dated folders, catalog tables, databases."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from flowkit.operators.layout import colocate, narrow, partition_stats, range_split, spread
from flowkit.session import local_path, scratch_path, unique_name
from flowkit.sources.catalog import (
    attach_table, drop_table, ensure_database, list_tables, publish, save_table,
)
from flowkit.sources.files import read_csv, read_json, write_csv, write_dated
from flowkit.tables import load
from conftest import data_dir


@pytest.fixture(scope="module")
def csv_dir(spark):
    path = scratch_path(spark, "csv")
    df = spark.createDataFrame([(1, "a b", 2.5, "x"), (2, "", None, None)], "k int, s string, d double, t string")
    write_csv(df.coalesce(1), path)
    return path


def test_header_and_headerless(spark, csv_dir):
    with_header = read_csv(spark, csv_dir)
    assert with_header.columns == ["k", "s", "d", "t"]
    assert dict(with_header.dtypes)["k"] == "string"
    headerless = read_csv(spark, csv_dir, header=False)
    assert headerless.columns == ["_c0", "_c1", "_c2", "_c3"] and headerless.count() == 3


def test_inferred_and_typed_by_position(spark, csv_dir):
    assert dict(read_csv(spark, csv_dir, infer=True).dtypes)["k"] == "int"
    typed = read_csv(spark, csv_dir, schema="key int, label string, amount double, tag string")
    rows = sorted(typed.collect())
    assert rows[0].key == 1 and rows[0].amount == 2.5
    assert rows[1].label == "" and rows[1].amount is None and rows[1].tag is None


def test_tab_separated(spark):
    path = scratch_path(spark, "tsv")
    spark.createDataFrame([(1, "a,b")], "k int, s string").write.option("sep", "\t").option("header", True).csv(path)
    assert read_csv(spark, path, sep="\t", schema="k int, s string").first().s == "a,b"


def test_json_error_modes(spark):
    # Made-up JSON lines; the last one is deliberately truncated.
    path = scratch_path(spark, "bad-json")
    os.makedirs(local_path(path))
    with open(os.path.join(local_path(path), "lines.json"), "w") as fh:
        fh.write('{"id": 1, "kind": "view"}\n{"id": 2, "kind": "click"}\n{"id": 3, "ki\n')
    schema = "id long, kind string, _corrupt_record string"
    kept = read_json(spark, path, schema=schema, on_error="keep").cache()
    assert kept.count() == 3 and kept.where("_corrupt_record IS NOT NULL").count() == 1
    dropped = read_json(spark, path, schema="id long, kind string", on_error="drop")
    assert len(dropped.collect()) == 2
    with pytest.raises(Exception):
        read_json(spark, path, schema="id long, kind string", on_error="fail").collect()


def test_dated_rerun_replaces_only_that_day(spark):
    root = scratch_path(spark, "dated")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_dated(df, root, dt.date(2024, 7, 1))
    write_dated(df, root, dt.date(2024, 7, 2))
    write_dated(df.where("x = 1"), root, dt.date(2024, 7, 1))
    out = spark.read.parquet(root)
    assert out.where("day = 1").count() == 1 and out.where("day = 2").count() == 2


def test_external_table_survives_drop(spark):
    db = unique_name("db")
    ensure_database(spark, db)
    name, path = f"{db}.nations", scratch_path(spark, "nations")
    nations = load(spark, data_dir("sf0.001"), "nation")
    save_table(nations, name, path=path)
    assert list_tables(spark, db) == ["nations"]
    drop_table(spark, name)
    assert list_tables(spark, db) == []
    assert attach_table(spark, name, path).exceptAll(nations).count() == 0


def test_global_view_is_seen_by_another_session(spark):
    name = unique_name("zones")
    qualified = publish(load(spark, data_dir("sf0.001"), "taxi_zones"), name)
    assert spark.newSession().table(qualified).count() == 265


def test_layout_operators_keep_rows_and_invariants(spark):
    orders = load(spark, data_dir("sf0.001"), "orders")
    n = orders.count()
    assert spread(orders, 6).rdd.getNumPartitions() == 6
    stats = partition_stats(colocate(orders, ["o_custkey"], 5), "o_custkey").collect()
    assert sum(r.rows for r in stats) == n
    keyed = colocate(orders, ["o_custkey"], 5).withColumn("p", F.spark_partition_id())
    assert keyed.groupBy("o_custkey").agg(F.countDistinct("p").alias("c")).where("c > 1").count() == 0
    ranges = sorted((r.min_value, r.max_value) for r in partition_stats(range_split(orders, ["o_orderkey"], 4),
                                                                        "o_orderkey").collect())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert narrow(orders.repartition(8), 2).rdd.getNumPartitions() == 2


def test_partitioned_table_names_its_files(spark):
    from flowkit.plans.storage import store_partitioned, with_source_file

    trips = load(spark, data_dir("sf0.001"), "yellow_trips")
    name = unique_name("trips_by_vendor")
    stored = store_partitioned(trips, name, scratch_path(spark, name), "vendor_id")
    assert stored.columns == trips.columns and stored.exceptAll(trips).count() == 0
    files = with_source_file(spark.table(name)).select("vendor_id", "source_file").distinct().collect()
    assert all(f"vendor_id={r.vendor_id}" in r.source_file for r in files if r.vendor_id is not None)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        spark.table(name).where("vendor_id = 2").explain()
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(vendor_id" in plan and "(vendor_id" in plan


def test_table_from_ddl_keeps_comments(spark):
    from flowkit.sources.catalog import create_table, describe_table
    from flowkit.sources.schemas import ZONES

    name = unique_name("zones")
    create_table(spark, name, ZONES, partition_by=["borough"], path=scratch_path(spark, name),
                 comments={"zone": "Zone name as published"})
    rows = {r.col_name: r for r in describe_table(spark, name, not_null=["location_id"]).collect()}
    assert rows["zone"].comment == "Zone name as published" and rows["borough"].is_partition
    assert not rows["location_id"].nullable and rows["zone"].nullable


def test_console_sink_reports_progress(spark):
    from flowkit.streaming.runner import AVAILABLE_NOW, run_together
    from flowkit.streaming.sinks import to_console
    from flowkit.streaming.sources import stream_parquet

    path = scratch_path(spark, "console")
    spark.range(10).write.parquet(path)
    q = to_console(stream_parquet(spark, path, "id long"), scratch_path(spark, "console-ck"), rows=3,
                   trigger=AVAILABLE_NOW)
    run_together([q])
    assert sum(p["numInputRows"] for p in q.recentProgress) == 10


def test_shuffle_partitions_is_scoped(spark):
    from flowkit.session import shuffle_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_cached_computes_once_and_releases(spark):
    from flowkit.operators.layout import cached

    df = load(spark, data_dir("sf0.001"), "orders").groupBy("o_orderstatus").count()
    with cached(df) as kept:
        assert kept.is_cached
        first, second = kept.collect(), kept.collect()
        assert sorted(first) == sorted(second)
    assert not df.is_cached


def test_json_keep_mode_adds_the_raw_text_column(spark):
    # Made-up JSON lines; the second one is deliberately truncated.
    path = scratch_path(spark, "bad-json-2")
    os.makedirs(local_path(path))
    with open(os.path.join(local_path(path), "lines.json"), "w") as fh:
        fh.write('{"id": 1}\n{"id": \n')
    kept = read_json(spark, path, schema="id long", on_error="keep").cache()
    assert "_corrupt_record" in kept.columns
    assert kept.where("_corrupt_record IS NOT NULL").count() == 1
