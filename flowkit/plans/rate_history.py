"""Currency rates as periods of validity, kept up to date by every quote file that lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowkit.sources.schemas import EXCHANGE_RATES
from flowkit.streaming.histories import FOLDER, update_histories
from flowkit.streaming.jobs import Work
from flowkit.streaming.runner import AVAILABLE_NOW, run_together
from flowkit.streaming.sinks import to_batches
from flowkit.streaming.sources import stream_csv

GROUP = ("quote_currency", "provider")
QUOTES = "quote_currency string, provider string, quoted_at timestamp, rate double"
PERIODS = "quote_currency string, provider string, rate double, valid_from timestamp, valid_to timestamp"

RATE_HISTORY_SQL = """
WITH quotes AS (SELECT quote_currency, provider, TRY_STRPTIME(quote_time, '%Y-%m-%d %H:%M:%S') AS quoted_at, MAX(rate) AS rate
                FROM exchange_rates
                WHERE quote_currency IS NOT NULL AND NOT isnan(rate) AND TRY_STRPTIME(quote_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                GROUP BY 1, 2, 3),
     changes AS (SELECT *, LAG(rate) OVER line AS before FROM quotes
                 WINDOW line AS (PARTITION BY quote_currency, provider ORDER BY quoted_at))
SELECT quote_currency, provider, rate, quoted_at AS valid_from,
       LEAD(quoted_at) OVER (PARTITION BY quote_currency, provider ORDER BY quoted_at) AS valid_to
FROM changes WHERE before IS DISTINCT FROM rate
"""


def usable_quotes(landed: DataFrame) -> DataFrame:
    """Quotes with a currency, a rate and a valid time, the largest rate of each group and time."""
    shape = F.when(F.col("quote_time").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), F.col("quote_time"))
    quotes = landed.select(*GROUP, shape.try_cast("timestamp").alias("quoted_at"), "rate")
    quotes = quotes.where("quote_currency IS NOT NULL AND quoted_at IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)")
    return quotes.groupBy(*GROUP, "quoted_at").agg(F.max("rate").alias("rate"))


def validity_periods(quotes: DataFrame) -> DataFrame:
    """One row per unbroken run of equal rates: from its first quote until the next run's."""
    line = Window.partitionBy(*GROUP).orderBy("quoted_at")
    best = quotes.groupBy(*GROUP, "quoted_at").agg(F.max("rate").alias("rate"))
    changes = best.withColumn("before", F.lag("rate").over(line)).where(~F.col("rate").eqNullSafe(F.col("before")))
    return changes.select(*GROUP, "rate", F.col("quoted_at").alias("valid_from"),
                          F.lead("quoted_at").over(line).alias("valid_to"))


def run_rate_history(spark: SparkSession, drop_dir: str, work: Work, max_files: int | None = None,
                     trigger: dict | None = None) -> DataFrame:
    """Bring the stored histories up to date with the quote files that are new, and return all of them."""
    def update(batch: DataFrame, batch_id: int) -> None:
        update_histories(usable_quotes(batch), batch_id, work, GROUP, validity_periods)

    quotes = stream_csv(spark, drop_dir, EXCHANGE_RATES, max_files)
    run_together([to_batches(quotes, update, work.checkpoint, "append", trigger=trigger or AVAILABLE_NOW)])
    return spark.read.schema(PERIODS).parquet(work.out).drop(FOLDER)
