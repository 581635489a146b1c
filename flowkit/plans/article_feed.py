"""Watching the article sales stream: each micro-batch printed, and the rows it read reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowkit.plans.articles import sales_stream
from flowkit.streaming.jobs import Work
from flowkit.streaming.progress import BatchRows, watched
from flowkit.streaming.runner import AVAILABLE_NOW, run_together
from flowkit.streaming.sinks import to_printout

STREAM_CONSOLE_PROGRESS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY month) - 1 AS batch_id, input_rows
FROM (SELECT SUBSTR(date, 1, 6) AS month, COUNT(*) AS input_rows FROM article_sales GROUP BY 1)
"""


def run_printed(spark: SparkSession, drop_dir: str, work: Work, rows: int = 10, trigger: dict | None = None) -> DataFrame:
    """Print each new micro-batch's first ``rows`` rows; return how many rows each one read.

    The report is kept in ``work.out``.  A later run on the same folder goes on
    with the files that have arrived since, and adds its batches.
    """
    with watched(spark, BatchRows()) as seen:
        query = to_printout(sales_stream(spark, drop_dir), work.checkpoint, rows, trigger=trigger or AVAILABLE_NOW)
        run_together([query])
        seen.wait_for(query)
    spark.createDataFrame(seen.counts(query), "batch_id long, input_rows long").write.mode("append").parquet(work.out)
    return spark.read.parquet(work.out)
