"""Row filters, null handling and de-duplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType,
)


def keep(df: DataFrame, *preds: str | Column) -> DataFrame:
    """Rows for which every predicate is true; a null result drops the row."""
    out = df
    for p in preds:
        out = out.where(F.expr(p) if isinstance(p, str) else p)
    return out


def within(df: DataFrame, start_col: str, end_col: str, lo: datetime | str, hi: datetime | str) -> DataFrame:
    """Rows that start at or after ``lo`` and end before ``hi``.

    The two bounds apply to two different columns, so a trip that starts in
    range but ends after ``hi`` is dropped.
    """
    lo_c = F.lit(lo).cast("timestamp")
    hi_c = F.lit(hi).cast("timestamp")
    return df.where((F.col(start_col) >= lo_c) & (F.col(end_col) < hi_c))


def drop_empty(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows in which every value (of ``subset``) is null."""
    return df.na.drop(how="all", subset=list(subset) if subset else None)


def fill(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column; values are cast to each column's type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})


_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)


def type_defaults(df: DataFrame) -> dict[str, object]:
    """Fill value per column from its type: 0, 0.0 or the empty string."""
    out: dict[str, object] = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, _INTEGRAL):
            out[f.name] = 0
        elif isinstance(f.dataType, _FRACTIONAL):
            out[f.name] = 0.0
        elif isinstance(f.dataType, StringType):
            out[f.name] = ""
    return out


def fill_by_type(df: DataFrame) -> DataFrame:
    """Fill every null of a numeric or text column with its type's zero value."""
    return fill(df, type_defaults(df))


def dedup(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """One copy of each whole row (or of each ``subset`` value); nulls compare equal."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()
