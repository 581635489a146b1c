"""The versioned trip table: every version readable, rules enforced, merge all-or-nothing."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from conftest import assert_same_rows, data_dir, duck
from flowkit.operators.changes import VersionedTable
from flowkit.operators.constraints import RuleViolation
from flowkit.operators.relate import COPIES_IN_BLOCK, repeated
from flowkit.plans import trip_table as T
from flowkit.session import scratch_path, unique_name

RESTORE_AFFECTED_SQL = f"""
SELECT (SELECT COUNT(*) FROM (SELECT * FROM ({T.TRIP_TABLE_MERGE_V3_SQL}) EXCEPT ALL
                              SELECT * FROM ({T.TRIP_TABLE_UPDATE_SQL})))
     + (SELECT COUNT(*) FROM (SELECT * FROM ({T.TRIP_TABLE_UPDATE_SQL}) EXCEPT ALL
                              SELECT * FROM ({T.TRIP_TABLE_MERGE_V3_SQL})))
"""


@pytest.fixture(scope="module")
def sequence(spark):
    root = data_dir("sf0.01")
    return T.full_sequence(spark, root), root


def test_history_counts_and_order(sequence):
    table, root = sequence
    hist = table.history().collect()
    assert [h.version for h in hist] == [4, 3, 2, 1, 0]
    assert [h.operation for h in hist] == ["RESTORE", "MERGE", "DELETE", "UPDATE", "WRITE"]
    con = duck(root)
    loaded = con.sql("SELECT COUNT(*) FROM yellow_trips WHERE pu_location_id IS NOT NULL").fetchall()[0][0]
    updated = con.sql("SELECT COUNT(*) FROM yellow_trips WHERE vendor_id = 3 AND pu_location_id = 249").fetchall()[0][0]
    deleted = con.sql("SELECT COUNT(*) FROM yellow_trips WHERE vendor_id = 3 AND pu_location_id = 151").fetchall()[0][0]
    merged = con.sql(f"SELECT COUNT(*) FROM ({T.TRIP_TABLE_MERGE_V3_SQL})").fetchall()[0][0]
    v2 = loaded - deleted
    restore = con.sql(RESTORE_AFFECTED_SQL).fetchall()[0][0]
    by_version = {h.version: h.rows_affected for h in hist}
    assert by_version[0] == loaded and by_version[1] == updated and by_version[2] == deleted
    assert by_version[3] == merged - v2 + con.sql(T.MERGE_MATCHED_SQL).fetchall()[0][0]
    assert by_version[4] == restore
    times = [h.committed_at for h in reversed(hist)]
    assert times == sorted(times)


def test_every_version_stays_readable(sequence):
    table, root = sequence
    con = duck(root)
    assert_same_rows(table.read(0).collect(), con.sql(T.TRIP_TABLE_BUILD_SQL).fetchall())
    assert_same_rows(table.read(2).collect(), con.sql(T.TRIP_TABLE_AS_OF_SQL).fetchall())
    assert_same_rows(table.read(3).collect(), con.sql(T.TRIP_TABLE_MERGE_V3_SQL).fetchall())
    assert_same_rows(table.read().collect(), con.sql(T.TRIP_TABLE_RESTORE_SQL).fetchall())


def test_read_by_time_takes_latest_commit_before(sequence):
    table, _ = sequence
    hist = {h.version: h.committed_at for h in table.history().collect()}
    between = hist[2] + (hist[3] - hist[2]) / 2 if hist[3] > hist[2] else hist[2]
    assert table.version_at(between) == 2
    with pytest.raises(ValueError):
        table.version_at(hist[0] - dt.timedelta(seconds=1))


def test_change_feed_lists_surplus_copies(spark):
    root = data_dir("sf0.01")
    want = duck(root).sql(f"""
        SELECT 'removed', * FROM (SELECT * FROM ({T.TRIP_TABLE_BUILD_SQL}) EXCEPT ALL
                                  SELECT * FROM ({T.TRIP_TABLE_MERGE_V3_SQL}))
        UNION ALL
        SELECT 'added', * FROM (SELECT * FROM ({T.TRIP_TABLE_MERGE_V3_SQL}) EXCEPT ALL
                                SELECT * FROM ({T.TRIP_TABLE_BUILD_SQL}))""").fetchall()
    assert_same_rows(T.trip_table_change_feed(spark, root).collect(), want)


def test_change_feed_reads_and_groups_each_state_once(spark):
    table = T.build(spark, data_dir("sf0.001")).table
    loaded = table.history().first().committed_at
    T.apply_update(table)
    plan = T.changes_since(table, loaded)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2 and plan.count("Exchange hashpartitioning") == 1


def test_change_feed_counts_copies_of_rows_with_nulls(spark):
    table = T.build(spark, data_dir("sf0.001")).table
    empty = spark.createDataFrame([], table.schema)
    rows = [{"vendor_id": v, "pickup_location_id": z, "passenger_count": p} for v, z, p in ((1, 1, None), (None, 2, 0.0), (2, 3, 1.0))]

    def copies(*times):
        return [r for r, n in zip(rows, times) for _ in range(n)]

    table.overwrite(empty)
    table.insert_rows(copies(3, 1, 2))
    then = table.history().first().committed_at
    assert T.changes_since(table, then).count() == 0
    table.overwrite(empty)
    table.insert_rows(copies(1, 4, 2))
    found = T.changes_since(table, then).groupBy("change", "vendor_id", "pickup_location_id", "passenger_count").count()
    assert sorted(map(tuple, found.collect())) == [("added", None, 2, 0.0, 3), ("removed", 1, 1, None, 2)]


def test_rows_are_repeated_beyond_one_block(spark):
    times = [0, 1, COPIES_IN_BLOCK - 1, COPIES_IN_BLOCK, COPIES_IN_BLOCK + 1, 3 * COPIES_IN_BLOCK]
    rows = repeated(spark.createDataFrame([(i, n) for i, n in enumerate(times)], "i int, n bigint"), "n")
    assert rows.columns == ["i"]
    assert dict(rows.groupBy("i").count().collect()) == {i: n for i, n in enumerate(times) if n}


def test_refused_merge_leaves_no_version(spark):
    table = T.full_sequence(spark, data_dir("odd"))
    assert [h.operation for h in table.history().collect()] == ["RESTORE", "DELETE", "UPDATE", "WRITE"]


def test_describe(spark):
    rows = {r.col_name: r for r in T.trip_table_describe(spark, data_dir("sf0.001")).collect()}
    assert len(rows) == 19
    assert rows["vendor_id"].comment == "Vendor providing the ride" and rows["vendor_id"].is_partition
    assert not rows["pickup_location_id"].nullable
    assert all(r.nullable for n, r in rows.items() if n != "pickup_location_id")
    assert rows["pickup_time"].data_type == "timestamp" and rows["store_and_fwd_flag"].data_type == "string"


def test_rules_refuse_breaking_writes_and_can_be_dropped(spark):
    table = T.build(spark, data_dir("sf0.001")).table
    with pytest.raises(RuleViolation):
        table.add_rule("passenger_count_check", "passenger_count <= 5")
    before = table.version()
    table.update(F.col("passenger_count") > 5, {"passenger_count": 5.0})
    table.update(F.col("passenger_count").isNull(), {"passenger_count": 1.0})
    table.add_rule("passenger_count_check", "passenger_count <= 5")
    with pytest.raises(RuleViolation):
        table.update(F.col("vendor_id") == 1, {"passenger_count": 7.0})
    assert table.version() == before + 2
    table.drop_rule("passenger_count_check")
    table.update(F.col("vendor_id") == 1, {"passenger_count": 7.0})
    assert table.version() == before + 3


def test_null_predicate_keeps_row(spark):
    table = T.build(spark, data_dir("sf0.001")).table
    n = table.read().count()
    table.delete(F.col("passenger_count") > 100)
    assert table.read().count() == n - table.history().first().rows_affected


def test_merge_conflicts_fail_and_change_nothing(spark):
    root = data_dir("odd")
    table = T.build(spark, root).table
    with pytest.raises(RuleViolation):
        T.apply_merge(table, T.corrections(spark, root))
    assert table.version() == 0


def test_merge_rejects_two_source_rows_for_one_target(spark):
    table = T.build(spark, data_dir("sf0.001")).table
    one = table.read().where(F.col("pickup_location_id").isNotNull()).limit(1)
    with pytest.raises(RuleViolation):
        T.apply_merge(table, one.unionByName(one))
    assert table.version() == 0


def test_literal_insert_and_append(spark):
    table = T.build(spark, data_dir("sf0.001")).table
    n = table.read().count()
    table.insert_rows([{"vendor_id": 2, "pickup_time": "2022-10-01T10:00:00", "pickup_location_id": 170,
                        "passenger_count": 1}])
    got = table.read().where(F.col("pickup_location_id") == 170).where(
        F.col("pickup_time") == F.lit("2022-10-01 10:00:00").cast("timestamp")).count()
    assert got >= 1 and table.read().count() == n + 1
    with pytest.raises(RuleViolation):
        table.insert_rows([{"vendor_id": 2, "pickup_location_id": None}])
    assert table.read().count() == n + 1


def test_versions_share_the_folders_that_a_change_leaves_alone(spark):
    """A change writes only the vendors it touches, a restore writes nothing, and reading never shuffles."""
    root = data_dir("sf0.001")
    con = duck(root)
    table = T.build(spark, root).table
    T.apply_update(table)
    T.apply_delete(table)
    loaded, changed = set(table.folders(0)), set(table.folders())
    assert {f.partition("/")[2] for f in loaded ^ changed} == {"vendor_id=3"}
    T.apply_merge(table, T.corrections(spark, root))
    table.restore(1)
    assert table.folders() == table.folders(1)
    for version, sql in ((0, T.TRIP_TABLE_BUILD_SQL), (2, T.TRIP_TABLE_AS_OF_SQL), (3, T.TRIP_TABLE_MERGE_V3_SQL),
                         (4, T.TRIP_TABLE_RESTORE_SQL)):
        rows = table.read(version)
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(rows.collect(), con.sql(sql).fetchall())


def test_a_change_looks_for_its_rows_only_in_folders_that_can_match(spark, monkeypatch):
    schema = StructType([StructField("k", StringType()), StructField("n", IntegerType())])
    table = VersionedTable.create(spark, unique_name("few"), scratch_path(spark, "few"), schema, ["k"])
    table.load(spark.createDataFrame([("a", 1), ("b", 1), ("b", None), ("c", 2), (None, 1)], schema))
    plans, touched = [], VersionedTable._touched

    def watched(self, matched):
        plans.append(matched._jdf.queryExecution().executedPlan().toString())
        return touched(self, matched)

    monkeypatch.setattr(VersionedTable, "_touched", watched)
    assert table.update((F.col("k") == "b") & (F.col("n") == 1), {"n": 5}) == 1
    assert table.delete("k = 'b' AND n > 4") == 1
    assert all(re.search(r"PartitionFilters: \[[^\]]*k#\d+ = b", p) for p in plans)
    assert table.delete("NULL") == 0 and table.delete("n > 1 OR k = 'x'") == 1
    assert sorted(map(str, map(tuple, table.read().collect()))) == ["('a', 1)", "('b', None)", "(None, 1)"]


def test_rows_may_move_between_partition_values_of_any_text(spark):
    """Partition values with spaces, slashes, signs and percent marks, null, and an emptied table."""
    names = ["a b", "x/y=1", "50% +5", "é", None]
    schema = StructType([StructField("k", StringType()), StructField("n", IntegerType())])
    table = VersionedTable.create(spark, unique_name("odd"), scratch_path(spark, "odd"), schema, ["k"])
    table.load(spark.createDataFrame([(k, i) for i, k in enumerate(names)] * 2, schema))
    assert table.update("n = 1", {"k": "a b"}) == 2
    assert table.update("k = '50% +5'", {"n": 20}) == 2
    assert table.delete("k IS NULL") == 2
    assert sorted(map(tuple, table.read().collect())) == sorted([("a b", 0), ("a b", 1), ("50% +5", 20), ("é", 3)] * 2)
    assert table.delete("n >= 0") == 8 and table.read().count() == 0 and table.delete("n >= 0") == 0
    assert table.restore(0) == 10 and table.read().count() == 10
    assert table.overwrite(table.read().where("n = 3")) == 2
    table.append(spark.createDataFrame([("é", 9)], schema))
    assert sorted(r.n for r in VersionedTable(spark, table.name, table.path).read().collect()) == [3, 3, 9]


def test_commit_times_differ_when_the_clock_stands_still(spark, monkeypatch):
    class Clock(dt.datetime):
        @classmethod
        def now(cls, tz=None):
            return dt.datetime(2020, 1, 1, tzinfo=tz)

    table = T.build(spark, data_dir("sf0.001")).table
    monkeypatch.setattr("flowkit.operators.changes.dt.datetime", Clock)
    T.apply_delete(table)
    T.apply_delete(table)
    times = [c.committed_at for c in table.history().collect()]
    assert len(set(times)) == 3 and times == sorted(times, reverse=True)
