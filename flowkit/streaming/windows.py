"""Event-time windows over tables and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_agg(df: DataFrame, ts: str, size: str, keys: Sequence[str], aggs: Sequence[Column],
               slide: str | None = None, watermark: str | None = None) -> DataFrame:
    """Aggregate per time window and key; ``window_start`` and ``window_end`` come out flat.

    Windows are half-open and aligned to the Unix epoch in UTC, so 7-day
    windows start on Thursdays.  With ``slide`` a row falls in every window
    that covers it.  ``watermark`` bounds state: windows older than the
    latest event time minus the delay are finalised and dropped from state
    (in append or update mode).
    """
    src = df.withWatermark(ts, watermark) if watermark else df
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    agg = src.groupBy(w.alias("w"), *keys).agg(*aggs)
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[c for c in agg.columns if c != "w"])
