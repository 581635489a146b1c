"""Daily stock prices as a stream: running and windowed mean closing prices.

Means are exact (DECIMAL sum over count), so they do not depend on how the
stream was cut into micro-batches.  Without a watermark every window stays
in state; with 7-day windows over one ticker set that is a few rows per
ticker and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowkit.functions.columns import exact_mean
from flowkit.sources.schemas import STOCKS
from flowkit.streaming.jobs import Work, read_output, run_complete
from flowkit.streaming.sources import stream_csv
from flowkit.streaming.windows import window_agg


def price_stream(spark: SparkSession, drop_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_csv(spark, drop_dir, STOCKS, max_files=max_files)


STOCK_AVG_CLOSE_SQL = """
SELECT name, CAST(SUM(CAST(close AS DECIMAL(28,6))) AS DOUBLE) / COUNT(close) AS avg_close
FROM stock_prices GROUP BY name
"""


def avg_close(prices: DataFrame) -> DataFrame:
    """Exact mean close per ticker."""
    return prices.groupBy("name").agg(exact_mean("close").alias("avg_close"))


def windowed_close(prices: DataFrame, size: str = "7 days", slide: str | None = None) -> DataFrame:
    """Mean close per ticker and window, sorted by window start and ticker."""
    out = window_agg(prices, "date", size, ["name"], [exact_mean("close").alias("avg_close")], slide=slide)
    return out.orderBy("window_start", "name")


_WINDOW_SQL = """
WITH w AS (
  SELECT name, close,
         to_timestamp((epoch(date)::BIGINT // {slide} - k) * {slide}) AS window_start
  FROM stock_prices, range(0, {reach}) AS r(k)
  WHERE epoch(date)::BIGINT < (epoch(date)::BIGINT // {slide} - k) * {slide} + {size})
SELECT timezone('UTC', window_start) AS window_start,
       timezone('UTC', window_start + INTERVAL {size} SECOND) AS window_end, name,
       CAST(SUM(CAST(close AS DECIMAL(28,6))) AS DOUBLE) / COUNT(close) AS avg_close
FROM w GROUP BY ALL ORDER BY window_start, name NULLS FIRST
"""

WEEK_S, THREE_DAYS_S = 7 * 86400, 3 * 86400
STOCK_WEEKLY_CLOSE_SQL = _WINDOW_SQL.format(slide=WEEK_S, size=WEEK_S, reach=1)
STOCK_SLIDING_CLOSE_SQL = _WINDOW_SQL.format(slide=THREE_DAYS_S, size=WEEK_S, reach=3)


def run_avg_close(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Running mean close per ticker (complete mode)."""
    run_complete(avg_close(price_stream(spark, drop_dir)), work, trigger)
    return read_output(spark, work)


def run_windowed_close(spark: SparkSession, drop_dir: str, work: Work, slide: str | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Mean close per ticker and window (complete mode), sorted by window start and ticker."""
    run_complete(windowed_close(price_stream(spark, drop_dir), slide=slide), work, trigger)
    return read_output(spark, work).orderBy("window_start", "name")


def run_weekly_close(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Mean close per ticker in 7-day tumbling windows."""
    return run_windowed_close(spark, drop_dir, work, None, trigger)


def run_sliding_close(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Mean close per ticker in 7-day windows sliding by 3 days."""
    return run_windowed_close(spark, drop_dir, work, "3 days", trigger)
