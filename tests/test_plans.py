"""Physical plans: the shapes that keep these jobs cheap at scale."""

from __future__ import annotations

import contextlib
import io

from flowkit.operators.summarise import top_n
from flowkit.plans import storage, trips


def executed(df) -> str:
    """The plan as ``explain`` prints it after the query ran (the final adaptive plan)."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_zone_lookup_broadcasts_zones_and_never_shuffles_trips(spark, root):
    plan = executed(trips.trip_zone_lookup(spark, root))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_shares_count_before_joining(spark, root):
    plan = executed(trips.zone_trip_share(spark, root))
    assert "partial_count" in plan and "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<pu_location_id:int>" in plan


def test_filters_and_columns_reach_the_scan(spark, root):
    plan = executed(trips.borough_daily_revenue(spark, root))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in plan
    assert "ReadSchema: struct<pickup_datetime:timestamp,pu_location_id:int,total_amount:double>" in plan


def test_borough_reads_only_its_zone_partitions(spark, root):
    plan = executed(storage.borough_trips_partitioned(spark, root))
    assert "dynamicpruningexpression" in plan


def test_bucketed_tables_join_without_exchange(spark, root):
    plan = executed(storage.zone_handoff_pairs(spark, root))
    assert "Bucketed: true" in plan
    assert "Exchange hashpartitioning" not in plan


def test_rank_filter_becomes_group_limit(spark):
    df = spark.range(1000).selectExpr("id % 7 AS g", "CAST(id AS DOUBLE) AS v")
    plan = executed(top_n(df, ["g"], "v", 2))
    assert "WindowGroupLimit" in plan


def test_vendor_filter_prunes_folders(spark, root):
    plan = executed(storage.vendor_zone_revenue(spark, root))
    assert "PartitionFilters: [isnotnull(vendor_id" in plan and "(vendor_id" in plan and "= 2)" in plan


def test_versioned_reads_prune_folders(spark):
    from pyspark.sql import functions as F

    from conftest import data_dir
    from flowkit.plans import trip_table

    table = trip_table.build(spark, data_dir("sf0.001")).table
    trip_table.apply_update(table)
    plan = executed(table.read().where(F.col("vendor_id") == 3))
    assert "PartitionFilters: [isnotnull(vendor_id" in plan and "(vendor_id" in plan
    assert "Exchange" not in plan and "Join" not in plan
