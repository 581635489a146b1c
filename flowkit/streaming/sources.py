"""Streaming file sources.

Each new file in the watched folder is read exactly once; the checkpoint
records which files were taken.  Every stream has a declared schema (file
streams cannot infer one safely), and ``max_files`` bounds how many new files
one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowkit.session import use_utc
from flowkit.sources.files import NULL_MARKER, TIMESTAMP_FORMAT


def _reader(spark: SparkSession, schema: StructType | str, max_files: int | None):
    use_utc(spark)
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r


def stream_csv(spark: SparkSession, path: str, schema: StructType | str, max_files: int | None = None,
               header: bool = True, sep: str = ",", timestamp_format: str = TIMESTAMP_FORMAT,
               null_value: str = NULL_MARKER) -> DataFrame:
    """CSV files dropped into ``path``; columns bind to ``schema`` by position.

    An unquoted empty field is null and a quoted one is empty text.
    """
    return (_reader(spark, schema, max_files).option("header", header).option("sep", sep)
            .option("nullValue", null_value).option("timestampFormat", timestamp_format).csv(path))


def stream_json(spark: SparkSession, path: str, schema: StructType | str, max_files: int | None = None,
                multiline: bool = False, timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """JSON files dropped into ``path``: one object per line, or whole-file documents."""
    return (_reader(spark, schema, max_files).option("multiLine", multiline)
            .option("timestampFormat", timestamp_format).json(path))


def stream_parquet(spark: SparkSession, path: str, schema: StructType | str,
                   max_files: int | None = None) -> DataFrame:
    """Parquet files dropped into ``path``."""
    return _reader(spark, schema, max_files).parquet(path)
