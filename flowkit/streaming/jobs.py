"""Run a streaming transform into a sink and read the sink back.

A job's work folder holds its sink output (``out``) and its checkpoint
(``checkpoint``).  Running the same job again on the same work folder resumes
from the checkpoint: files already read are not read again, state carries
over, and committed output is not repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowkit.sources.files import NULL_MARKER, TIMESTAMP_FORMAT
from flowkit.streaming.runner import AVAILABLE_NOW, run_together
from flowkit.streaming.sinks import to_files, to_snapshot


@dataclass(frozen=True)
class Work:
    """Sink and checkpoint folders of one streaming job."""

    root: str

    @property
    def out(self) -> str:
        return f"{self.root.rstrip('/')}/out"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoint"

    def sub(self, name: str) -> "Work":
        return Work(f"{self.root.rstrip('/')}/{name}")


def run_append(stream: DataFrame, work: Work, fmt: str = "parquet", trigger: dict | None = None,
               name: str | None = None, timeout_s: float | None = None, **options) -> None:
    """Append the stream's rows to files until the available input is consumed."""
    q = to_files(stream, work.out, work.checkpoint, fmt, name, trigger or AVAILABLE_NOW, **options)
    run_together([q], timeout_s)


def run_complete(stream: DataFrame, work: Work, trigger: dict | None = None, name: str | None = None,
                 timeout_s: float | None = None) -> None:
    """Keep the whole aggregate in ``work.out``, rewritten every micro-batch."""
    q = to_snapshot(stream, work.out, work.checkpoint, name, trigger or AVAILABLE_NOW)
    run_together([q], timeout_s)


def read_output(spark: SparkSession, work: Work, fmt: str = "parquet", schema: StructType | str | None = None,
                **options) -> DataFrame:
    """The rows a file sink (or snapshot sink) holds."""
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    if fmt in ("csv", "json"):
        r = r.option("timestampFormat", TIMESTAMP_FORMAT)
    if fmt == "csv":
        r = r.option("nullValue", NULL_MARKER)
    for k, v in options.items():
        r = r.option(k, v)
    return r.load(work.out)
