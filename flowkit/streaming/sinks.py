"""Streaming sinks.

All sinks take a checkpoint folder: a restarted query resumes from the
offsets and state saved there, and output already committed is not written
again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowkit.session import local_path, ship_package, with_scheme
from flowkit.sources.files import CSV_WRITE_OPTIONS, TIMESTAMP_FORMAT


def _writer(df: DataFrame, checkpoint: str, mode: str, name: str | None, trigger: dict | None) -> DataStreamWriter:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w


def to_console(df: DataFrame, checkpoint: str, mode: str = "append", rows: int = 20, truncate: bool = False,
               name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch (for watching a stream by eye)."""
    return (_writer(df, checkpoint, mode, name, trigger).format("console")
            .option("numRows", rows).option("truncate", truncate).start())


def to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", name: str | None = None,
             trigger: dict | None = None, **options) -> StreamingQuery:
    """Append each micro-batch's rows as files (exactly once, via the sink's log).

    Text formats keep microsecond timestamps.
    """
    w = _writer(df, checkpoint, "append", name, trigger).format(fmt)
    if fmt in ("csv", "json"):
        w = w.option("timestampFormat", TIMESTAMP_FORMAT)
    if fmt == "csv":
        w = w.options(**CSV_WRITE_OPTIONS)
    for k, v in options.items():
        w = w.option(k, v)
    return w.start(path)


def to_batches(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update",
               name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Hand each micro-batch to ``fn(batch_df, batch_id)`` on the driver.

    ``fn`` must be idempotent per batch id: a batch is replayed after a
    failure between its write and its commit.
    """
    return _writer(df, checkpoint, mode, name, trigger).foreachBatch(fn).start()


def to_printout(df: DataFrame, checkpoint: str, rows: int = 10, name: str | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Print the first rows of each micro-batch.

    Spark's console sink brings every row of a batch to the driver.  Here each
    task hands over at most ``rows``, while the batch is still read whole and once.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch.orderBy(F.monotonically_increasing_id()).limit(rows).show(rows, truncate=False)

    return to_batches(df, show, checkpoint, "append", name, trigger)


def to_snapshot(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                trigger: dict | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Complete-mode output: each micro-batch overwrites ``path`` with the whole current result.

    The result is written by the executors; nothing passes through the
    driver.  A replayed batch writes the same rows again.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(path)

    return to_batches(df, write, checkpoint, "complete", name, trigger)


def to_batch_folders(df: DataFrame, root: str, checkpoint: str, fmt: str = "csv", mode: str = "update",
                     name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Each micro-batch's rows into its own ``batch_id=<n>`` folder.

    In update mode these are the keys whose value changed, with their new
    cumulative value.  A replayed batch overwrites its own folder, so a
    restart never leaves a half-written or duplicated batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            w = w.option("header", True).options(**CSV_WRITE_OPTIONS)
        w.save(f"{root.rstrip('/')}/batch_id={batch_id}")

    return to_batches(df, write, checkpoint, mode, name, trigger)


def key_file_name(key: str | None) -> str:
    """A file name for any key: null, empty text and any characters stay distinct."""
    return "null.json" if key is None else f"k{key.encode('utf-8').hex()}.json"


class KeyFileWriter:
    """Executor-side writer: one small JSON file per key, overwritten with its latest row.

    Used with ``writeStream.foreach``; each task opens the writer for its
    partition, and ``process`` replaces the key's file atomically (write to a
    temporary name, then rename), so a reader always sees a whole file.  The
    folder must be on storage every executor can reach.
    """

    def __init__(self, folder: str, key: str):
        self.folder = local_path(folder)
        self.key = key

    def open(self, partition_id: int, epoch_id: int) -> bool:
        os.makedirs(self.folder, exist_ok=True)
        self.tag = f"{partition_id}-{epoch_id}"
        return True

    def process(self, row) -> None:
        d = row.asDict()
        name = key_file_name(d[self.key])
        final = os.path.join(self.folder, name)
        tmp = os.path.join(self.folder, f".{name}.{self.tag}.tmp")
        with open(tmp, "w", encoding="utf-8") as fh:
            json.dump(d, fh, ensure_ascii=False)
        os.replace(tmp, final)

    def close(self, error) -> None:
        return None


def to_key_files(df: DataFrame, folder: str, key: str, checkpoint: str, mode: str = "update",
                 name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep one file per ``key`` value holding its latest row, written on the executors.

    The writer uses plain file calls, so ``folder`` must be a file system
    mounted on every executor.  Other storage, also as the session's default
    file system, is refused rather than written to a local folder.
    """
    if not with_scheme(df.sparkSession, folder).startswith("file:"):
        raise ValueError(f"per-key files need a mounted shared folder, not {folder}")
    ship_package(df.sparkSession)
    return _writer(df, checkpoint, mode, name, trigger).foreach(KeyFileWriter(folder, key)).start()
