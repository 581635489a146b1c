"""The demand forecast beats the plain mean of earlier weeks and does not look ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir, duck
from flowkit.plans import demand
from flowkit.tables import load

START = dt.datetime(2022, 10, 25)

PLAIN_ERROR_SQL = """
WITH h AS (SELECT pu_location_id AS zone, date_trunc('hour', timezone('UTC', pickup_datetime)) AS hour, COUNT(*) AS n
           FROM yellow_trips WHERE pu_location_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL),
     grid AS (SELECT zone, TIMESTAMP '2022-10-25' + INTERVAL 1 HOUR * i AS hour
              FROM (SELECT DISTINCT zone FROM h WHERE hour < TIMESTAMP '2022-10-25'), range(168) r(i))
SELECT COUNT(*), SUM(coalesce(h.n, 0)),
       SUM((coalesce(h.n, 0) - (coalesce(a.n, 0) + coalesce(b.n, 0) + coalesce(c.n, 0)) / 3.0) ** 2)
FROM grid LEFT JOIN h USING (zone, hour)
LEFT JOIN h a ON a.zone = grid.zone AND a.hour = grid.hour - INTERVAL 7 DAY
LEFT JOIN h b ON b.zone = grid.zone AND b.hour = grid.hour - INTERVAL 14 DAY
LEFT JOIN h c ON c.zone = grid.zone AND c.hour = grid.hour - INTERVAL 21 DAY
"""


def test_forecast_beats_the_mean_of_three_weeks(spark):
    for scale in ("sf0.01", "odd", "sf0.1"):
        rows, trips, plain = duck(data_dir(scale)).sql(PLAIN_ERROR_SQL).fetchall()[0]
        got = demand.zone_demand_forecast(spark, data_dir(scale)).agg(
            F.count(F.lit(1)), F.sum("trips"), F.sum((F.col("forecast") - F.col("trips")) ** 2), F.min("forecast"),
            F.count_distinct("pu_location_id", "hour_start")).first()
        assert (got[0], got[1], got[4]) == (rows, trips, rows)
        assert got[2] < 0.95 * float(plain) and got[3] >= 0


def test_later_pickups_change_no_forecast(spark):
    trips = load(spark, data_dir("sf0.001"), "yellow_trips")
    known = trips.where(F.col("pickup_datetime") < F.lit(START))
    rows = [{(r.pu_location_id, r.hour_start): r.forecast for r in demand.forecast_week(df, START).collect()}
            for df in (trips, known)]
    assert rows[0].keys() == rows[1].keys() and all(abs(rows[0][k] - rows[1][k]) < 1e-9 for k in rows[0])


def test_no_trips_give_no_forecast(spark):
    assert demand.forecast_week(load(spark, data_dir("sf0.001"), "yellow_trips").limit(0), START).count() == 0
