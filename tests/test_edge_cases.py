"""Hand-written edge cases for the column functions and row operators."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from flowkit.functions.columns import band, minutes_between, name_case, price_tier, trip_type
from flowkit.functions.udf import apply_udf
from flowkit.operators.clean import dedup, fill, fill_by_type, keep, within
from flowkit.operators.summarise import gap_to_best, most_frequent, top_n
from flowkit.plans.trip_clean import clean_trips
from flowkit.sources.schemas import TRIPS


def test_name_case_splits_at_commas(spark):
    # Made-up registered names.
    rows = [("SMITH,JOHN",), ("VAN DYKE,ANN",), ("",), (None,), ("émile,ÉTIENNE",), ("a,,b",)]
    got = [r.p for r in spark.createDataFrame(rows, "n string").select(name_case("n").alias("p")).collect()]
    assert got == ["Smith,John", "Van dyke,Ann", "", None, "Émile,Étienne", "A,,B"]


def test_python_udf_gives_the_same_names(spark):
    def proper(name):
        if name is None:
            return None
        return ",".join(p[:1].upper() + p[1:].lower() for p in name.split(","))

    rows = [("SMITH,JOHN",), ("VAN DYKE,ANN",), ("",), (None,)]
    df = spark.createDataFrame(rows, "n string")
    out = apply_udf(df, proper, "string", ["n"], "p").withColumn("q", name_case("n"))
    assert all(r.p == r.q for r in out.collect())


def test_rating_bands_are_inclusive_and_keep_null(spark):
    rows = [(9.0,), (8.9,), (8.0,), (5.0,), (4.9,), (None,)]
    got = [r.b for r in spark.createDataFrame(rows, "r double").select(band("r").alias("b")).collect()]
    assert got == ["Amazing", "Good", "Good", "Average", "Bad", None]


def test_minutes_round_half_away_from_zero(spark):
    base = dt.datetime(2022, 10, 1, 12, 0, 0)
    gaps = [29, 30, 150, -30, -29]
    rows = [(base, base + dt.timedelta(seconds=g)) for g in gaps] + [(base, None)]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    got = [r.m for r in df.select(minutes_between("s", "e").alias("m")).collect()]
    assert got == [0.0, 1.0, 3.0, -1.0, 0.0, None]


def test_fractions_of_a_second_are_dropped_before_subtracting(spark):
    s = dt.datetime(2022, 10, 1, 12, 0, 0, 900000)
    e = dt.datetime(2022, 10, 1, 12, 0, 30, 100000)
    got = spark.createDataFrame([(s, e)], "s timestamp, e timestamp").select(minutes_between("s", "e")).first()[0]
    assert got == 1.0


def test_trip_type_and_price_tier(spark):
    df = spark.createDataFrame([(6.0, 70000.0), (1.0, 70001.0), (None, None)], "rc double, price double")
    got = [(r.t, r.p) for r in df.select(trip_type("rc").alias("t"), price_tier("price").alias("p")).collect()]
    assert got == [("SharedTrip", "regular"), ("SoloTrip", "premium"), ("SoloTrip", "regular")]


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([("g", "a", 100.0), ("g", "b", 90.0), ("g", "c", 90.0), ("g", "d", 9.0)],
                               "grp string, item string, revenue double")
    got = sorted((r.item, r.rank) for r in top_n(df, ["grp"], "revenue", 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]
    gaps = {r.item: r.gap for r in gap_to_best(df, ["grp"], "revenue").collect()}
    assert gaps == {"a": 0.0, "b": 10.0, "c": 10.0, "d": 91.0}


def test_most_frequent_breaks_ties_by_key_with_null_first(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "k string")
    got = [(r.k, r["count"]) for r in most_frequent(df, "k", 3).collect()]
    assert got == [("c", 2), (None, 1), ("a", 1)]


def test_null_predicate_drops_row_in_keep(spark):
    df = spark.createDataFrame([(1.0,), (None,), (0.0,)], "x double")
    assert keep(df, F.col("x") != 0).count() == 1


def test_fill_by_type(spark):
    df = spark.createDataFrame([(None, None, None, None)], "s string, i int, d double, t timestamp")
    r = fill_by_type(df).first()
    assert (r.s, r.i, r.d, r.t) == ("", 0, 0.0, None)


def test_within_uses_two_columns(spark):
    lo, hi = "2022-10-01 00:00:00", "2022-11-01 00:00:00"
    rows = [(dt.datetime(2022, 10, 31, 23, 0), dt.datetime(2022, 11, 1, 0, 30)),
            (dt.datetime(2022, 10, 1, 0, 0), dt.datetime(2022, 10, 1, 0, 10)),
            (dt.datetime(2022, 9, 30, 23, 59), dt.datetime(2022, 10, 1, 0, 10))]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    assert within(df, "s", "e", lo, hi).count() == 1


def test_clean_fills_before_dedup(spark):
    t = dt.datetime(2022, 10, 5, 8, 0)
    base = [2, t, t + dt.timedelta(minutes=10), 1.0, 2.5, 1.0, "N", 10, 20]
    money = [10.0, 0.0, 0.5, 1.0, 0.0, 0.3, 11.8, 2.5, 0.0]
    rows = [tuple(base + [None] + money), tuple(base + [5] + money)]
    df = spark.createDataFrame(rows, TRIPS)
    out = clean_trips(df).collect()
    assert len(out) == 1 and out[0].payment_type == 5 and out[0].trip_type == "SoloTrip"


def test_dedup_counts_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    assert dedup(df).count() == 2


def test_fill_casts_to_column_type(spark):
    df = spark.createDataFrame([(None,)], "rc double")
    assert fill(df, {"rc": 1}).first().rc == 1.0


@pytest.mark.parametrize("value,expected", [("true", True), (" FALSE ", False), ("yes", None), (None, None)])
def test_text_to_bool(spark, value, expected):
    from flowkit.functions.columns import text_to_bool

    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(text_to_bool("v")).first()[0] is expected


def test_full_name_is_null_when_a_part_is_null(spark):
    from flowkit.functions.columns import full_name

    df = spark.createDataFrame([("Smith", "John"), ("Smith", None)], "last string, first string")
    assert [r.n for r in df.select(full_name("last", "first").alias("n")).collect()] == ["Smith,John", None]


def test_json_parse_and_explode(spark):
    from flowkit.functions.nested import explode_items, flatten, parse_json

    # Made-up event payloads; the second is deliberately truncated.
    df = spark.createDataFrame([('{"k": 1, "xs": [{"v": 2}, {"v": 3}]}',), ('{"k": ',), ('{"k": 2, "xs": []}',)],
                               "t string")
    parsed = df.select(parse_json("t", "k int, xs array<struct<v:int>>").alias("j"))
    flat = flatten(parsed, {"k": "j.k", "xs": "j.xs"})
    assert sorted(r.k for r in flat.collect() if r.k is not None) == [1, 2]
    assert sorted(r.item.v for r in explode_items(flat, "xs").collect()) == [2, 3]


def test_stack_aligns_typed_and_text_frames(spark):
    from flowkit.operators.relate import stack, union_distinct

    typed = spark.createDataFrame([(1, dt.datetime(2022, 10, 1, 8, 0))], "zone int, at timestamp")
    text = spark.createDataFrame([("2", "2022-10-01 09:00:00"), ("2", "2022-10-01 09:00:00")], "zone string, at string")
    out = stack({"typed": typed, "text": text}, columns={"zone": "int", "at": "timestamp"})
    assert dict(out.dtypes) == {"source": "string", "zone": "int", "at": "timestamp"}
    assert out.count() == 3 and out.where("source = 'text'").count() == 2
    assert union_distinct(typed.select("zone"), text.select(F.col("zone").cast("int"))).count() == 2


def test_an_empty_rerun_empties_its_day_only(spark):
    import datetime as dt

    from flowkit.session import scratch_path
    from flowkit.sources.files import write_dated

    root = scratch_path(spark, "dated")
    rows = spark.range(3)
    for day in (1, 2):
        write_dated(rows, root, dt.date(2024, 5, day))
    write_dated(rows.where("id < 0"), root, dt.date(2024, 5, 1))
    assert {r["day"] for r in spark.read.parquet(root).collect()} == {2}


def test_bucket_files_do_not_grow_with_the_input_tasks(spark):
    from flowkit.session import scratch_path, unique_name
    from flowkit.sources.catalog import BUCKET_WRITERS, save_table

    name = unique_name("bucketed")
    save_table(spark.range(5000).repartition(40), name, bucket_by=["id"], buckets=3, path=scratch_path(spark, name))
    assert len(spark.table(name).inputFiles()) <= 3 * BUCKET_WRITERS
