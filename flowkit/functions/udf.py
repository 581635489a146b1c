"""The caller's own Python functions as column operators.

Prefer the built-in expressions in :mod:`flowkit.functions.columns`: they
stay in the JVM.  When a rule truly needs Python, :func:`apply_udf` runs it
Arrow-batched, either as a vectorised pandas function (``vectorized=True``,
the function takes and returns ``pandas.Series``) or as an Arrow-optimised
scalar function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from flowkit.session import ship_package


def python_column(fn: Callable, return_type: DataType | str, *cols: str | Column,
                  vectorized: bool = False) -> Column:
    if vectorized:
        return F.pandas_udf(fn, return_type)(*cols)
    return F.udf(fn, return_type, useArrow=True)(*cols)


def apply_udf(df: DataFrame, fn: Callable, return_type: DataType | str, cols: list[str],
              out: str, vectorized: bool = False) -> DataFrame:
    """Add ``out`` computed by ``fn`` over ``cols``; works on streams too."""
    ship_package(df.sparkSession)
    return df.withColumn(out, python_column(fn, return_type, *cols, vectorized=vectorized))
