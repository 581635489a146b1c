"""The message log read by partition and offset."""

from __future__ import annotations

import datetime as dt

import pytest

from flowkit.plans.device_log import run_log_copy
from flowkit.session import scratch_path
from flowkit.sources.log_segments import SegmentReader, Span
from flowkit.sources.schemas import LOG_RECORD
from flowkit.streaming.jobs import Work


@pytest.fixture
def log(spark):
    """A log folder, and a function that lands made-up messages of one partition as a segment."""
    root = scratch_path(spark, "segments")

    def land(partition: int, *offsets: int) -> None:
        rows = [(None if n % 2 else b"k", None if n % 5 == 0 else f"é {n}".encode(), "t", partition, n,
                 dt.datetime(2023, 1, 1, 0, 0, n % 60, 123456), 0) for n in offsets]
        spark.createDataFrame(rows, LOG_RECORD).coalesce(1).write.mode("append").parquet(f"{root}/t-{partition}")

    return root, land


def test_restarts_neither_lose_nor_repeat_offsets(spark, log):
    root, land = log
    work = Work(scratch_path(spark, "copy"))

    def copied():
        return sorted((r.partition, r.offset, r.key, r.value, r.timestamp.microsecond) for r in run_log_copy(spark, root, work).collect())

    def expected(*places):
        return [(p, n, None if n % 2 else "k", None if n % 5 == 0 else f"é {n}", 123456) for p, n in places]

    land(0, 7, 8, 12)
    land(1, 0)
    assert copied() == expected((0, 7), (0, 8), (0, 12), (1, 0))
    assert copied() == expected((0, 7), (0, 8), (0, 12), (1, 0))
    land(0, 13, 40)
    land(2, 1000, 1001)  # a partition that is new
    land(1)  # a segment without records
    assert copied() == expected((0, 7), (0, 8), (0, 12), (0, 13), (0, 40), (1, 0), (2, 1000), (2, 1001))


def test_a_batch_ends_where_it_was_planned(spark, log):
    """Segments landed between planning and reading wait for the next batch; a part of a segment can be read."""
    root, land = log
    land(0, *range(10, 20))
    reader = SegmentReader(root)
    end = reader.latestOffset()
    assert end == {"t-0": 20}
    land(0, 20, 21)
    spans = reader.partitions({"t-0": 15}, end)
    assert [(s.start, s.end) for s in spans] == [(15, 20)]
    assert [n for s in spans for batch in reader.read(s) for n in batch["offset"].to_pylist()] == [15, 16, 17, 18, 19]
    assert reader.partitions(end, end) == []
    assert [n for batch in reader.read(Span(spans[0].path, 12, 14)) for n in batch["offset"].to_pylist()] == [12, 13]
