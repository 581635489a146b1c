"""What running streams report about their progress.

A query itself keeps only its latest reports.  A listener gets every one.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class BatchRows(StreamingQueryListener):
    """The number of rows that each micro-batch of each query has read, two numbers per batch."""

    def __init__(self) -> None:
        self._rows: dict[str, dict[int, int]] = defaultdict(dict)
        self._ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        return None

    def onQueryIdle(self, event) -> None:
        return None

    def onQueryProgress(self, event) -> None:
        report = event.progress
        self._rows[str(report.runId)][report.batchId] = report.numInputRows

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def wait_for(self, query: StreamingQuery, timeout_s: float = 60) -> None:
        """Wait until all reports of a query that has ended are in; they arrive a little later than its end."""
        if not self._ended[str(query.runId)].wait(timeout_s):
            raise TimeoutError("the query's last progress reports did not arrive")

    def counts(self, query: StreamingQuery) -> list[tuple[int, int]]:
        """Batch id and rows read of every batch that read rows, in order."""
        return sorted((batch, rows) for batch, rows in self._rows[str(query.runId)].items() if rows)


@contextmanager
def watched(spark: SparkSession, listener: BatchRows) -> Iterator[BatchRows]:
    """Let ``listener`` hear of every query that runs within the block."""
    spark.streams.addListener(listener)
    try:
        yield listener
    finally:
        spark.streams.removeListener(listener)
