"""The trip table: a versioned, partitioned table of metered trips.

The table renames the landed trip columns by position, is partitioned by
vendor, requires a pickup zone (rows without one go to a quarantine folder)
and records every change as a version: load, update, delete, merge of the
correction feed, and restore.  See :mod:`flowkit.operators.changes`.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.operators.changes import VersionedTable
from flowkit.operators.constraints import RuleViolation, violations
from flowkit.operators.relate import repeated
from flowkit.session import scratch_path, unique_name
from flowkit.sources.schemas import TRIP_TABLE, TRIP_TABLE_COLUMNS
from flowkit.tables import load

log = logging.getLogger(__name__)

COMMENTS = {"vendor_id": "Vendor providing the ride"}
MERGE_KEYS = ["vendor_id", "pickup_location_id"]
INSERT_FROM = "2022-03-01 00:00:00"

# The trip table's data rules, by name.
RULES = {
    "not_null_pickup_zone": "pickup_location_id IS NOT NULL",
    "passenger_count_check": "passenger_count <= 5",
    "passenger_check": "passenger_count <= 9 OR passenger_count IS NULL",
}


def as_trip_table_rows(trips: DataFrame) -> DataFrame:
    """Landed trips under the table's column names (bound by position, types kept)."""
    return trips.toDF(*TRIP_TABLE_COLUMNS)


def create_trip_table(spark: SparkSession, path: str, name: str | None = None) -> VersionedTable:
    """An empty versioned trip table: partitioned by vendor, vendor column commented, pickup zone required."""
    return VersionedTable.create(spark, name or unique_name("trips"), path, TRIP_TABLE,
                                 partition_by=["vendor_id"], comments=COMMENTS, not_null=["pickup_location_id"])


@dataclass
class TripTableRun:
    table: VersionedTable
    quarantine: str


def build(spark: SparkSession, root: str) -> TripTableRun:
    """Create the table and load the landed trips as version 0."""
    path = scratch_path(spark, "trip_table")
    table = create_trip_table(spark, path)
    quarantine = f"{path}/quarantine"
    table.load(as_trip_table_rows(load(spark, root, "yellow_trips")), quarantine)
    return TripTableRun(table, quarantine)


def corrections(spark: SparkSession, root: str) -> DataFrame:
    """The trip correction feed."""
    return load(spark, root, "trip_changes")


def apply_update(table: VersionedTable) -> int:
    """Version: vendor 3's trips from zone 249 get two passengers."""
    return table.update((F.col("vendor_id") == 3) & (F.col("pickup_location_id") == 249), {"passenger_count": 2.0})


def apply_delete(table: VersionedTable) -> int:
    """Version: vendor 3's trips from zone 151 are removed."""
    return table.delete((F.col("vendor_id") == 3) & (F.col("pickup_location_id") == 151))


def apply_merge(table: VersionedTable, changes: DataFrame) -> tuple[int, int]:
    """Version: corrections merged on vendor and pickup zone.

    Matched rows take the new payment type; unmatched corrections picked up
    from March 2022 are inserted.
    """
    return table.merge(changes, MERGE_KEYS, ["payment_type"],
                       insert_when=F.col("pickup_time") >= F.lit(INSERT_FROM).cast("timestamp"))


def changed_table(spark: SparkSession, root: str) -> VersionedTable:
    """Versions 0-3: load, update, delete, merge; a merge that the rules refuse leaves no version."""
    table = build(spark, root).table
    apply_update(table)
    apply_delete(table)
    try:
        apply_merge(table, corrections(spark, root))
    except RuleViolation as refused:
        log.warning("merge refused, the table stays as it was: %s", refused)
    return table


def full_sequence(spark: SparkSession, root: str) -> VersionedTable:
    """The changed table, with version 1 restored as its last version."""
    table = changed_table(spark, root)
    table.restore(1)
    return table


def changes_since(table: VersionedTable, when: dt.datetime) -> DataFrame:
    """Rows removed from and added to the table since ``when``, compared as multisets.

    A changed row gives one removed and one added row; a row written again
    with its old values gives none.  Both states are read and grouped once: a
    row's copies now less its copies then tell its change.
    """
    before, now = table.read(as_of=when), table.read()
    copies = before.withColumn("_n", F.lit(-1)).unionByName(now.withColumn("_n", F.lit(1)))
    surplus = copies.groupBy(*table.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    change = F.when(F.col("_n") < 0, "removed").otherwise("added").alias("change")
    return repeated(surplus.select(change, *table.columns, F.abs("_n").alias("_n")), "_n")


# --- registered jobs ----------------------------------------------------------------


def trip_table_build(spark: SparkSession, root: str) -> DataFrame:
    """The trip table after the load (version 0)."""
    return build(spark, root).table.read()


def trip_table_update(spark: SparkSession, root: str) -> DataFrame:
    """The trip table after the load and the update."""
    table = build(spark, root).table
    apply_update(table)
    return table.read()


def trip_table_delete(spark: SparkSession, root: str) -> DataFrame:
    """The trip table after the load and the delete."""
    table = build(spark, root).table
    apply_delete(table)
    return table.read()


def trip_table_merge(spark: SparkSession, root: str) -> DataFrame:
    """The trip table after the load and the merge of the correction feed."""
    table = build(spark, root).table
    apply_merge(table, corrections(spark, root))
    return table.read()


def trip_table_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of the full write sequence, newest first."""
    return full_sequence(spark, root).history()


def trip_table_as_of(spark: SparkSession, root: str, version: int = 2) -> DataFrame:
    """The table as it stood at ``version`` after the full write sequence."""
    return full_sequence(spark, root).read(version)


def trip_table_as_of_time(spark: SparkSession, root: str, when: dt.datetime) -> DataFrame:
    """The table as it stood at time ``when`` after the full write sequence."""
    return full_sequence(spark, root).read(as_of=when)


def trip_table_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Trips removed and added since the load was committed, for systems that follow the table."""
    table = changed_table(spark, root)
    loaded = table.history().where("version = 0").first()["committed_at"]
    return changes_since(table, loaded)


def trip_table_restore(spark: SparkSession, root: str) -> DataFrame:
    """The table after the full write sequence, whose last version restores version 1."""
    return full_sequence(spark, root).read()


def trip_table_describe(spark: SparkSession, root: str) -> DataFrame:
    """The trip table's columns after the load."""
    return build(spark, root).table.describe()


SPLIT_AT = "2022-10-16 00:00:00"
OCTOBER = ("2022-10-01 00:00:00", "2022-11-01 00:00:00")


def trip_table_append(spark: SparkSession, root: str) -> DataFrame:
    """Load the trips picked up before mid-October, then append the rest as version 1.

    Rows without a pickup zone go to the quarantine in both steps, so the
    table ends up holding what a single load holds.
    """
    path = scratch_path(spark, "trip_table")
    table = create_trip_table(spark, path)
    rows = as_trip_table_rows(load(spark, root, "yellow_trips"))
    early = F.coalesce(F.col("pickup_time") < F.lit(SPLIT_AT).cast("timestamp"), F.lit(False))
    table.load(rows.where(early), f"{path}/quarantine")
    table.append(rows.where(~early), f"{path}/quarantine")
    return table.read()


def trip_table_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Replace the loaded trips by October's trips only, as version 1; version 0 stays readable."""
    table = build(spark, root).table
    rows = table.read(0)
    lo, hi = (F.lit(x).cast("timestamp") for x in OCTOBER)
    table.overwrite(rows.where((F.col("pickup_time") >= lo) & (F.col("pickup_time") < hi)))
    return table.read()


# A trip that was missing from the landed files.
LATE_TRIP = {
    "vendor_id": 3, "pickup_time": "2022-12-01T00:00:00.000Z", "drop_time": "2022-12-01T00:15:34.000Z",
    "passenger_count": 1.0, "trip_distance": 2.9, "rate_code_id": 1.0, "store_and_fwd_flag": "1",
    "pickup_location_id": 170, "drop_location_id": 140, "payment_type": 1, "fare_amount": 13.0, "extra": 0.5,
    "mta_tax": 0.5, "tip_amount": 1.0, "tolls_amount": 0.0, "improvement_surcharge": 0.3, "total_amount": 15.3,
    "congestion_surcharge": 0.0, "airport_fee": 0.0,
}


def trip_table_insert_rows(spark: SparkSession, root: str) -> DataFrame:
    """The trip table after the load and the insert of one literal row as version 1."""
    table = build(spark, root).table
    table.insert_rows([LATE_TRIP])
    return table.read()


def trip_table_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the landed trips that would break each of the table's rules."""
    return violations(as_trip_table_rows(load(spark, root, "yellow_trips")), RULES)


# --- SQL statements of the same results ---------------------------------------------------

_RENAMED = """SELECT vendor_id, timezone('UTC', pickup_datetime) AS pickup_time, timezone('UTC', dropoff_datetime) AS drop_time,
       passenger_count, trip_distance, ratecode_id AS rate_code_id, store_and_fwd_flag,
       pu_location_id AS pickup_location_id, do_location_id AS drop_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee
FROM yellow_trips WHERE pu_location_id IS NOT NULL"""

TRIP_TABLE_BUILD_SQL = _RENAMED

TRIP_TABLE_UPDATE_SQL = f"""
SELECT * REPLACE (CASE WHEN vendor_id = 3 AND pickup_location_id = 249 THEN 2.0 ELSE passenger_count END
                  AS passenger_count)
FROM ({_RENAMED})
"""

TRIP_TABLE_DELETE_SQL = f"""
SELECT * FROM ({_RENAMED}) WHERE NOT COALESCE(vendor_id = 3 AND pickup_location_id = 151, FALSE)
"""

_V2 = f"""SELECT * FROM ({TRIP_TABLE_UPDATE_SQL}) WHERE NOT COALESCE(vendor_id = 3 AND pickup_location_id = 151, FALSE)"""

TRIP_TABLE_AS_OF_SQL = _V2

TRIP_TABLE_RESTORE_SQL = TRIP_TABLE_UPDATE_SQL

TRIP_TABLE_MERGE_SQL = f"""
WITH t AS ({_RENAMED}),
     c AS (SELECT vendor_id, timezone('UTC', pickup_time) AS pickup_time, timezone('UTC', drop_time) AS drop_time,
                  passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pickup_location_id,
                  drop_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                  improvement_surcharge, total_amount, congestion_surcharge, airport_fee FROM trip_changes)
SELECT t.* REPLACE (CASE WHEN c.cv IS NOT NULL THEN c.payment_type ELSE t.payment_type END AS payment_type)
FROM t LEFT JOIN (SELECT vendor_id AS cv, pickup_location_id AS cz, payment_type FROM c) c
  ON t.vendor_id = c.cv AND t.pickup_location_id = c.cz
UNION ALL
SELECT c.* FROM c
WHERE c.pickup_time >= TIMESTAMP '2022-03-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM t WHERE t.vendor_id = c.vendor_id AND t.pickup_location_id = c.pickup_location_id)
"""

TRIP_TABLE_APPEND_SQL = _RENAMED

TRIP_TABLE_OVERWRITE_SQL = f"""
SELECT * FROM ({_RENAMED})
WHERE pickup_time >= TIMESTAMP '2022-10-01 00:00:00' AND pickup_time < TIMESTAMP '2022-11-01 00:00:00'
"""

TRIP_TABLE_INSERT_ROWS_SQL = f"""
{_RENAMED}
UNION ALL
SELECT 3, TIMESTAMP '2022-12-01 00:00:00', TIMESTAMP '2022-12-01 00:15:34', 1.0, 2.9, 1.0, '1', 170, 140, 1, 13.0, 0.5,
       0.5, 1.0, 0.0, 0.3, 15.3, 0.0, 0.0
"""

# Version 3 of the write sequence: the merge applied to version 2.
TRIP_TABLE_MERGE_V3_SQL = TRIP_TABLE_MERGE_SQL.replace(f"WITH t AS ({_RENAMED})", f"WITH t AS ({_V2})")

MERGE_MATCHED_SQL = f"""
SELECT COUNT(*) FROM ({_V2}) t JOIN trip_changes c
  ON t.vendor_id = c.vendor_id AND t.pickup_location_id = c.pickup_location_id
"""

TRIP_TABLE_CHECKS_SQL = """
SELECT 'not_null_pickup_zone' AS rule, COUNT(*) FILTER (WHERE pu_location_id IS NULL) AS violations FROM yellow_trips
UNION ALL
SELECT 'passenger_count_check', COUNT(*) FILTER (WHERE NOT COALESCE(passenger_count <= 5, FALSE)) FROM yellow_trips
UNION ALL
SELECT 'passenger_check', COUNT(*) FILTER (WHERE NOT COALESCE(passenger_count <= 9 OR passenger_count IS NULL, FALSE))
FROM yellow_trips
"""
