"""Jobs without a SQL statement, checked against brute-force versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from flowkit.plans import ads, storage
from flowkit.session import scratch_path
from flowkit.streaming.jobs import Work
from flowkit.tables import load


def test_last_seen_means_and_order(spark):
    root = data_dir("odd")
    ads_df = load(spark, root, "car_ads")
    drop = scratch_path(spark, "ads")
    ads_df.repartition(3).write.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(drop)
    out = ads.run_last_seen(spark, drop, Work(scratch_path(spark, "seen"))).collect()
    means = {r.body: r.avg_price for r in out}
    want = {r.body: r.m for r in ads_df.groupBy("body").agg(
        (F.sum(F.col("price").cast("decimal(28,6)")).cast("double") / F.count("price")).alias("m")).collect()}
    assert means == want
    assert [r.avg_price for r in out] == sorted(r.avg_price for r in out)
    assert all(r.last_seen is not None for r in out)


def test_layout_profile_invariants(spark):
    root = data_dir("sf0.01")
    n = load(spark, root, "yellow_trips").count()
    zones = load(spark, root, "yellow_trips").select("pu_location_id").distinct().count()
    rows = {r.strategy: r for r in storage.trip_partition_profile(spark, root).collect()}
    assert all(r.total_rows == n for r in rows.values())
    assert rows["hash"].keys_split == 0 and rows["range"].keys_split == 0
    assert rows["round_robin"].largest - rows["round_robin"].smallest <= 1
    assert rows["round_robin"].keys_split <= zones
