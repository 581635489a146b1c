"""Store receipts as a stream: rating bands, rating windows and hourly sales.

Receipt time is the landed ``date`` (M/d/yyyy) and ``time`` (H:mm) read
together as a UTC timestamp; receipts whose time does not parse are left out
of the windowed jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.functions.columns import band, exact_mean, exact_sum
from flowkit.sources.schemas import RECEIPTS
from flowkit.streaming.jobs import Work, read_output, run_append, run_complete
from flowkit.streaming.sources import stream_csv
from flowkit.streaming.windows import window_agg


def receipt_stream(spark: SparkSession, drop_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_csv(spark, drop_dir, RECEIPTS, max_files=max_files)


def receipt_time(date_col: str = "date", time_col: str = "time") -> Column:
    return F.try_to_timestamp(F.concat_ws(" ", F.col(date_col), F.col(time_col)), F.lit("M/d/yyyy H:mm"))


SUPERMARKET_RATING_BAND_SQL = """
SELECT branch, city, product_line, rating,
       CASE WHEN rating >= 9 THEN 'Amazing' WHEN rating >= 8 THEN 'Good' WHEN rating >= 5 THEN 'Average'
            WHEN rating IS NOT NULL THEN 'Bad' END AS comments
FROM supermarket_sales
"""


def rating_bands(receipts: DataFrame) -> DataFrame:
    """Each receipt's rating labelled Amazing, Good, Average or Bad (null stays null)."""
    return receipts.select("branch", "city", "product_line", "rating", band("rating").alias("comments"))


def rating_windows(receipts: DataFrame, size: str = "1 minute", slide: str = "30 seconds",
                   watermark: str = "1 minute", time_source: str = "event") -> DataFrame:
    """Mean rating per city and branch in sliding windows, with a watermark.

    ``time_source="event"`` windows on receipt time; ``"arrival"`` windows on
    the time the stream read the row.  Sorted by the mean, then city.
    """
    if time_source == "event":
        timed = receipts.withColumn("_t", receipt_time()).where(F.col("_t").isNotNull())
    elif time_source == "arrival":
        timed = receipts.withColumn("_t", F.current_timestamp())
    else:
        raise ValueError("time_source is 'event' or 'arrival'")
    out = window_agg(timed, "_t", size, ["city", "branch"], [exact_mean("rating").alias("avg_rating")],
                     slide=slide, watermark=watermark)
    return out.orderBy("avg_rating", "city")


def _receipt_time_sql() -> str:
    return "TRY_STRPTIME(date || ' ' || time, '%m/%d/%Y %H:%M')"


SUPERMARKET_RATING_WINDOWS_SQL = f"""
WITH t AS (SELECT city, branch, rating, epoch({_receipt_time_sql()})::BIGINT AS e FROM supermarket_sales
           WHERE {_receipt_time_sql()} IS NOT NULL),
     w AS (SELECT city, branch, rating, (e // 30 - k) * 30 AS s FROM t, range(0, 2) AS r(k)
           WHERE e < (e // 30 - k) * 30 + 60)
SELECT timezone('UTC', to_timestamp(s)) AS window_start, timezone('UTC', to_timestamp(s + 60)) AS window_end,
       city, branch, CAST(SUM(CAST(rating AS DECIMAL(28,6))) AS DOUBLE) / COUNT(rating) AS avg_rating
FROM w GROUP BY ALL ORDER BY avg_rating NULLS FIRST, city NULLS FIRST
"""


def hourly_sales(receipts: DataFrame) -> DataFrame:
    """Receipts, units and exact sales per branch and UTC hour of receipt time."""
    timed = receipts.withColumn("_t", receipt_time()).where(F.col("_t").isNotNull())
    return window_agg(timed, "_t", "1 hour", ["branch"], [
        F.count(F.lit(1)).alias("receipts"), F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        exact_sum("total").alias("sales")])


SUPERMARKET_HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', {_receipt_time_sql()}) AS window_start,
       date_trunc('hour', {_receipt_time_sql()}) + INTERVAL 1 HOUR AS window_end,
       branch, COUNT(*) AS receipts, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(CAST(total AS DECIMAL(28,6))) AS DOUBLE) AS sales
FROM supermarket_sales WHERE {_receipt_time_sql()} IS NOT NULL GROUP BY ALL
"""


def run_rating_bands(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Stream every receipt's rating band into Parquet files."""
    run_append(rating_bands(receipt_stream(spark, drop_dir)), work, trigger=trigger)
    return read_output(spark, work)


def run_rating_windows(spark: SparkSession, drop_dir: str, work: Work, time_source: str = "event",
                       trigger: dict | None = None) -> DataFrame:
    """Mean rating per city and branch in sliding one-minute windows (complete mode)."""
    run_complete(rating_windows(receipt_stream(spark, drop_dir), time_source=time_source), work, trigger)
    return read_output(spark, work).orderBy("avg_rating", "city")


def run_hourly_sales(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Receipts, units and sales per branch and hour (complete mode)."""
    run_complete(hourly_sales(receipt_stream(spark, drop_dir)), work, trigger)
    return read_output(spark, work)
