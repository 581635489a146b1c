"""File readers and writers: CSV, JSON and Parquet.

Readers take a declared schema wherever one is known.  Writers state their
save mode; reruns replace what an earlier run of the same job wrote.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowkit.functions.columns import DECIMAL_NUMBER

# Six fractional digits, so text output keeps microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV null convention: an unquoted empty field (or \N) is null, a quoted empty
# field ("") is empty text.  Spark's default treats both as null.
NULL_MARKER = "\\N"

# Values with quotes, separators or line breaks inside: quotes are doubled, and a value may span lines.  Such a file
# is read by one task, so files should be of modest size.
QUOTED_TEXT = {"multiLine": "true", "escape": '"'}

# Text written to CSV keeps its leading and trailing spaces.
CSV_WRITE_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True,
             sep: str = ",", infer: bool = False, timestamp_format: str | None = TIMESTAMP_FORMAT,
             null_value: str = NULL_MARKER, **options: str) -> DataFrame:
    """Read delimited text.

    With ``schema`` columns bind by position and the header line, if any, is
    skipped.  Without it every column is text (named from the header, or
    ``_c0.._cN`` when ``header`` is false) unless ``infer`` asks for an extra
    pass to guess types.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("nullValue", null_value)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = False,
              on_error: str = "keep", corrupt_col: str = "_corrupt_record",
              timestamp_format: str | None = TIMESTAMP_FORMAT) -> DataFrame:
    """Read JSON documents.

    ``multiline`` reads each file as one document (or one array of
    documents); a file is then parsed by one task, so keep files modest.
    ``on_error``: ``keep`` holds bad lines with their raw text in
    ``corrupt_col``; ``drop`` discards them; ``fail`` aborts the read.
    """
    mode = {"keep": "PERMISSIVE", "drop": "DROPMALFORMED", "fail": "FAILFAST"}[on_error]
    if on_error == "keep" and schema is not None:
        schema = _with_text_field(schema, corrupt_col)
    reader = spark.read.option("multiLine", multiline).option("mode", mode)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if on_error == "keep":
        reader = reader.option("columnNameOfCorruptRecord", corrupt_col)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _with_text_field(schema: StructType | str, name: str) -> StructType | str:
    """The schema with a text field ``name`` added if it lacks one (where bad lines keep their text)."""
    if isinstance(schema, StructType):
        if name in schema.fieldNames():
            return schema
        return StructType(list(schema.fields) + [StructField(name, StringType())])
    if name in schema:
        return schema
    return f"{schema}, `{name}` string"


def filled(c: str) -> Column:
    """Whether a column of any type holds a value that is neither null nor empty text."""
    return F.coalesce(F.col(c).cast("string") != "", F.lit(False))


def narrowest_types(df: DataFrame) -> dict[str, str]:
    """For each text column the first of int, bigint, double, boolean and string that fits all its filled values.

    One aggregate tests every column, whatever the number of files.  A value sets a
    bit for each type it fits, and the bits that all values of a column share tell its types.
    A column without any filled value stays string.
    """
    types, v = ("int", "bigint", "double", "boolean"), F.col("v")
    whole = v.rlike("^[+-]?[0-9]+$")
    fits = F.when(whole & v.try_cast("int").isNotNull(), 7).when(whole & v.try_cast("bigint").isNotNull(), 6).when(
        v.rlike(DECIMAL_NUMBER), 4).when(F.lower(v).isin("true", "false"), 8).otherwise(0)
    values = df.select(F.posexplode(F.array(*df.columns)).alias("i", "v")).where(filled("v"))
    shared = dict(values.groupBy("i").agg(F.bit_and(fits)).collect())
    return {c: next((t for bit, t in enumerate(types) if shared.get(i, 0) >> bit & 1), "string") for i, c in enumerate(df.columns)}


def with_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Text columns cast to ``types``; text that does not fit, empty text included, gives null."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if types.get(c, "string") != "string" else c for c in df.columns])


def column_report(df: DataFrame) -> DataFrame:
    """One row per column: ``position``, ``column_name``, ``data_type``, all ``records`` and the ``filled`` ones."""
    columns = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"))
               for i, (c, t) in enumerate(df.dtypes)]
    values = df.select(F.posexplode(F.array(*[filled(c).cast("int") for c in df.columns])).alias("i", "n"))
    counts = values.groupBy((F.col("i") + 1).alias("position")).agg(F.count("n").alias("records"), F.sum("n").alias("filled"))
    listed = df.sparkSession.range(1).select(F.inline(F.array(*columns)))
    return listed.join(F.broadcast(counts), "position", "left").select(
        "position", "column_name", "data_type", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "filled")])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True,
              timestamp_format: str = TIMESTAMP_FORMAT) -> None:
    """Write CSV with a header and microsecond timestamps; overwrite replaces a previous run."""
    (df.write.mode(mode).option("header", header).option("timestampFormat", timestamp_format)
       .options(**CSV_WRITE_OPTIONS).csv(path))


def write_dated(df: DataFrame, root: str, run_date, fmt: str = "parquet") -> str:
    """Store a day's rows in the ``year=/month=/day=`` folder of ``run_date``.

    The folder is replaced as a whole, so a rerun for the same day is
    idempotent even if it has no rows, and other days stay untouched.
    """
    folder = f"{root.rstrip('/')}/year={run_date.year}/month={run_date.month}/day={run_date.day}"
    df.write.mode("overwrite").format(fmt).save(folder)
    return folder


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet",
                      mode: str = "overwrite") -> None:
    """A folder per partition value; a hot value is spread over several files."""
    from flowkit.operators.layout import rebalance

    rebalance(df, *partition_by).write.mode(mode).partitionBy(*partition_by).format(fmt).save(path)
