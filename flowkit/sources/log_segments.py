"""Read a message log that is kept as segment files, by partition and offset.

A log folder holds one folder for each partition of a topic, with Parquet files
(segments) of log records in it.  Segments of a partition are landed in order of
their offsets and never change.  Offsets may start anywhere and have gaps.

The position of a stream is the next offset of each partition folder.  Spark saves
it in the query's checkpoint, so a restarted query goes on exactly where the last
finished batch ended.  Only the footers of segments are read to find new offsets;
each segment is then read by a task of its own, batch by batch.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from flowkit.session import local_path, ship_package, use_utc, with_scheme
from flowkit.sources.schemas import LOG_RECORD

RECORD = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("timestamp_type", pa.int32()),
])


@dataclass
class Span(InputPartition):
    """Offsets ``start`` to ``end`` (exclusive) of one segment."""

    path: str
    start: int
    end: int


def offset_bounds(footer: pq.FileMetaData) -> list[tuple[int, int]]:
    """The smallest and largest offset of each row group."""
    column = footer.schema.names.index("offset")
    groups = [footer.row_group(i).column(column).statistics for i in range(footer.num_row_groups)]
    if not all(g is not None and g.has_min_max for g in groups):
        raise ValueError("a log segment lacks the statistics of its offsets")
    return [(g.min, g.max) for g in groups]


class SegmentReader(DataSourceStreamReader):
    def __init__(self, root: str):
        self.root = root
        self.known: dict[str, tuple[int, int] | None] = {}  # first and last offset of each segment

    def files(self) -> tuple[fs.FileSystem, str]:
        path = local_path(self.root)
        return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)

    def segments(self) -> Iterator[tuple[str, str, int, int]]:
        """Partition folder, path, first and last offset of every segment that holds records."""
        files, root = self.files()
        for info in files.get_file_info(fs.FileSelector(root, recursive=True)):
            inner = posixpath.relpath(info.path, root)
            if not inner.endswith(".parquet") or any(part[0] in "._" for part in inner.split("/")):
                continue
            if info.path not in self.known:
                with files.open_input_file(info.path) as file:
                    bounds = offset_bounds(pq.read_metadata(file))
                self.known[info.path] = (min(a for a, _ in bounds), max(b for _, b in bounds)) if bounds else None
            if self.known[info.path]:
                yield posixpath.dirname(inner), info.path, *self.known[info.path]

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        latest: dict[str, int] = {}
        for folder, _, _, last in self.segments():
            latest[folder] = max(last + 1, latest.get(folder, last + 1))
        return dict(sorted(latest.items()))

    def partitions(self, start: dict, end: dict) -> list[Span]:
        return [Span(path, max(first, start.get(folder, first)), min(last + 1, end[folder]))
                for folder, path, first, last in self.segments()
                if folder in end and first < end[folder] and last >= start.get(folder, first)]

    def read(self, partition: Span) -> Iterator[pa.RecordBatch]:
        files, _ = self.files()
        with files.open_input_file(partition.path) as file:
            segment = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
            wanted = [i for i, (a, b) in enumerate(offset_bounds(segment.metadata)) if a < partition.end and b >= partition.start]
            for batch in segment.iter_batches(10_000, row_groups=wanted, columns=RECORD.names):
                offset = pc.field("offset")
                rows = pa.Table.from_batches([batch]).filter((offset >= partition.start) & (offset < partition.end))
                yield from rows.select(RECORD.names).cast(RECORD).to_batches()


class LogSegments(DataSource):
    @classmethod
    def name(cls) -> str:
        return "log_segments"

    def schema(self) -> StructType:
        return LOG_RECORD

    def streamReader(self, schema: StructType) -> SegmentReader:
        return SegmentReader(self.options["path"])


def stream_log_segments(spark: SparkSession, path: str) -> DataFrame:
    """A stream of all records of the log in ``path``, from the earliest offset of every partition.

    Every executor must be able to reach the folder: a mounted one, or one of a
    storage that Arrow can open by its address.
    """
    use_utc(spark)
    ship_package(spark)
    spark.dataSource.register(LogSegments)
    return spark.readStream.format("log_segments").load(with_scheme(spark, path))
