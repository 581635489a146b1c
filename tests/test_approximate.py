"""Approximate answers stay inside their promised error."""

from __future__ import annotations

import bisect
import math

import pytest

from conftest import data_dir, duck
from flowkit.plans import trips
from flowkit.plans.ride_stream import distinct_cabs
from flowkit.tables import load


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_cabs_within_five_percent_and_exact_when_small(spark, scale):
    root = data_dir(scale)
    got = {r.pickup_location_id: (r.rides, r.cabs) for r in distinct_cabs(load(spark, root, "ride_events")).collect()}
    want = duck(root).sql("SELECT pickup_location_id, COUNT(*), COUNT(DISTINCT cab_license) FROM ride_events "
                          "GROUP BY 1").fetchall()
    assert len(got) == len(want)
    for zone, rides, cabs in want:
        g_rides, g_cabs = got[zone]
        assert g_rides == rides
        if cabs < 100:
            assert g_cabs == cabs
        else:
            assert abs(g_cabs - cabs) <= 0.05 * cabs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_quantiles_rank_error(spark, scale):
    root = data_dir(scale)
    got = trips.trip_duration_quantiles(spark, root).collect()
    rows = duck(root).sql("""
        SELECT z.borough, (epoch_us(t.dropoff_datetime) - epoch_us(t.pickup_datetime)) / 1e6 AS d
        FROM yellow_trips t JOIN taxi_zones z ON t.pu_location_id = z.location_id
        WHERE epoch_us(t.dropoff_datetime) > epoch_us(t.pickup_datetime)""").fetchall()
    by_borough: dict[str, list[float]] = {}
    for b, d in rows:
        by_borough.setdefault(b, []).append(d)
    assert {r.borough for r in got} == set(by_borough)
    for r in got:
        ds = sorted(by_borough[r.borough])
        n = len(ds)
        assert r.trips == n
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            lo, hi = bisect.bisect_left(ds, v - 1e-9) + 1, bisect.bisect_right(ds, v + 1e-9)
            target = math.ceil(q * n)
            assert lo <= hi, f"{v} is not a duration of {r.borough}"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
