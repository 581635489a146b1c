"""Measures of each ticker's whole price history, computed by a Python function of the caller's choice.

Falls from an earlier peak, streaks and the like depend on the order of the
days.  A ticker's history is one row per day, so it fits a task whatever the
number of repeated rows: those go before the rows are brought together.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.session import ship_package
from flowkit.tables import load

Measure = Callable[[np.ndarray, np.ndarray], tuple]


def largest_fall(days: np.ndarray, closes: np.ndarray) -> tuple[float, date | None, date | None]:
    """The largest fall from an earlier peak as a fraction, with the days of the peak and of the low.

    Of equal falls the one that ends first counts, from the last day at its peak.
    Without any fall the result is 0 and no days.
    """
    peaks = np.maximum.accumulate(closes)
    falls = (peaks - closes) / peaks
    low = int(falls.argmax())
    if falls[low] == 0:
        return 0.0, None, None
    peak = int(np.flatnonzero(closes[:low] == peaks[low])[-1])
    return float(falls[low]), days[peak], days[low]


def measure_histories(prices: DataFrame, measure: Measure, returns: str) -> DataFrame:
    """Apply ``measure(days, closes)`` to each ticker; ``returns`` names and types the values it gives.

    Days without a positive closing price are left out.
    """
    ship_package(prices.sparkSession)
    names = ["name", *(field.split()[0] for field in returns.split(","))]

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["day", "close"])
        return pd.DataFrame([(*key, *measure(rows["day"].to_numpy(), rows["close"].to_numpy()))], columns=names)

    history = (prices.where((F.col("close") > 0) & ~F.isnan("close"))
               .select("name", F.to_date("date").alias("day"), "close").distinct())
    return history.groupBy("name").applyInPandas(run, f"name string, {returns}")


STOCK_MAX_DRAWDOWN_SQL = """
WITH history AS (SELECT DISTINCT name, CAST(timezone('UTC', date) AS DATE) AS day, close
                 FROM stock_prices WHERE close > 0 AND NOT isnan(close)),
     falls AS (SELECT *, MAX(close) OVER (PARTITION BY name ORDER BY day, close) AS peak FROM history),
     worst AS (SELECT *, (peak - close) / peak AS fall FROM falls
               QUALIFY ROW_NUMBER() OVER (PARTITION BY name ORDER BY fall DESC, day) = 1)
SELECT w.name, w.fall AS max_drawdown, MAX(h.day) AS peak_date, CASE WHEN w.fall > 0 THEN w.day END AS trough_date
FROM worst w LEFT JOIN history h
  ON h.name IS NOT DISTINCT FROM w.name AND h.close = w.peak AND h.day <= w.day AND w.fall > 0
GROUP BY w.name, w.fall, w.day
"""


def stock_max_drawdown(spark: SparkSession, root: str, measure: Measure = largest_fall) -> DataFrame:
    """Each ticker's largest fall from an earlier peak, with its days."""
    return measure_histories(load(spark, root, "stock_prices"), measure,
                             "max_drawdown double, peak_date date, trough_date date")
