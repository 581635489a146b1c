"""Nested data: JSON text, arrays of records and structs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def decode(df: DataFrame, *cols: str) -> DataFrame:
    """Binary message columns (key, value) to UTF-8 text, in place."""
    return df.withColumns({c: F.col(c).cast("string") for c in cols})


def parse_json(text: str | Column, schema: StructType | str, mode: str = "PERMISSIVE",
               corrupt_field: str | None = None) -> Column:
    """JSON text to a struct with the given schema.

    ``mode`` is Spark's parser mode: PERMISSIVE turns text that does not
    parse into a struct of nulls (with the raw text in ``corrupt_field`` if
    the schema carries that field); FAILFAST aborts the job on the first such
    record.
    """
    options = {"mode": mode}
    if corrupt_field:
        options["columnNameOfCorruptRecord"] = corrupt_field
    t = F.col(text) if isinstance(text, str) else text
    return F.from_json(t, schema, options)


def explode_items(df: DataFrame, path: str, alias: str = "item") -> DataFrame:
    """One row per array element; rows with a null or empty array disappear."""
    return df.withColumn(alias, F.explode(F.col(path)))


def flatten(df: DataFrame, fields: Mapping[str, str] | Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Nested fields to top-level columns.

    ``fields`` maps output names to dotted paths, or lists dotted paths whose
    last segment becomes the name.  A null parent gives null fields.
    """
    if not isinstance(fields, Mapping):
        fields = {p.rsplit(".", 1)[-1]: p for p in fields}
    return df.select(*[F.col(k) for k in keep], *[F.col(p).alias(n) for n, p in fields.items()])

