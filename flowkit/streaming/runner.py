"""Running streaming queries to completion or side by side.

Queries that share a source run concurrently; :func:`run_together` watches
all of them and, when one fails, stops the others and raises, so no query is
left running (or silently dead) beside a failed one.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def every(seconds: int) -> dict:
    """A processing-time trigger: a micro-batch every ``seconds``."""
    return {"processingTime": f"{seconds} seconds"}


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        try:
            if q.isActive:
                q.stop()
        except Exception:  # stopping is best effort; the first error is re-raised by the caller
            pass


def run_together(queries: Sequence[StreamingQuery], timeout_s: float | None = None, drain: bool = False) -> None:
    """Wait for every query; if one fails, stop all and raise its error.

    Queries with an ``availableNow`` trigger finish on their own.  With
    ``drain`` the queries run on their own triggers until all input present
    at the call has been processed, and are then stopped.  All queries are
    watched at once, so a failure shows however busy the others are.  There is
    no time limit unless the caller sets one: a long first micro-batch would
    otherwise start over on every run.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    waits = [threading.Thread(target=_processed, args=(q,), daemon=True) for q in queries] if drain else []
    try:
        for w in waits:
            w.start()
        while True:
            for q in queries:
                err = q.exception()
                if err is not None:
                    raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}") from None
            if not any(q.isActive for q in queries) or waits and not any(w.is_alive() for w in waits):
                return
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError("streaming queries did not finish in time")
            time.sleep(0.2)
    finally:
        stop_all(queries)


def _processed(query: StreamingQuery) -> None:
    """Return once the query has worked through its input, or has ended."""
    try:
        query.processAllAvailable()
    except Exception:  # the watcher raises the query's own error
        while query.isActive and query.exception() is None:
            time.sleep(0.2)
