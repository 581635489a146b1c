"""Joins and set operations.

Dimension lookups broadcast the dimension only after proving it small: one
aggregate checks both the row count and the size of the rows as text.  A dimension
that fails the check is joined normally and adaptive execution chooses the
strategy at run time (including its skew-join splitting).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension within both limits is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

# Most copies of one row that are listed in memory at once.
COPIES_IN_BLOCK = 10_000


def at_most(df: DataFrame, rows: int, size_bytes: int | None = None) -> bool:
    """True when ``df`` has at most ``rows`` rows (and, if given, ``size_bytes`` of row text).

    Every task counts its own rows, so no rows move.  Row size is measured as
    the length of each row rendered as JSON, which bounds its in-memory size
    from above for text and from near enough for numbers.
    """
    if size_bytes is None:
        return df.count() <= rows
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))).alias("b")).first()
    return stats["n"] <= rows and (stats["b"] or 0) <= size_bytes


def maybe_broadcast(dim: DataFrame, rows: int = BROADCAST_ROW_LIMIT,
                    size_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast if its size is proven bounded, else leave it."""
    return F.broadcast(dim) if at_most(dim, rows, size_bytes) else dim


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner",
           broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Attach dimension columns to each fact row; both key columns stay.

    With a proven-small dimension the fact side is not shuffled at all
    (``BroadcastHashJoin``).
    """
    d = maybe_broadcast(dim, broadcast_rows)
    return fact.join(d, fact[fact_key] == d[dim_key], how)


def semi(df: DataFrame, other: DataFrame, cond: Column | str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` with at least one match in ``other``; never duplicates rows."""
    return df.join(other, cond, "left_semi")


def stack(frames: Mapping[str, DataFrame], tag: str = "source",
          columns: Mapping[str, str] | None = None) -> DataFrame:
    """Stack frames by column name, tagging each row with its frame's label.

    ``columns`` (output name to Spark type) casts every input explicitly so
    that a typed frame and an all-text frame line up.  Duplicates are kept.
    """
    out = None
    for label, df in frames.items():
        cols = [F.lit(label).alias(tag)]
        if columns:
            cols += [F.col(c).cast(t).alias(c) for c, t in columns.items()]
        else:
            cols += [F.col(c) for c in df.columns]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no frames to stack")
    return out


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Set union by position: every distinct row of any frame once."""
    if not frames:
        raise ValueError("no frames")
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out.distinct()


def repeated(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column; rows with 0 go.

    Copies are made in blocks, so a row repeated very often needs little memory.
    """
    n, block = F.col(times).cast("long"), F.lit(COPIES_IN_BLOCK).cast("long")
    starts = df.withColumn("_start", F.explode(F.sequence(F.lit(0).cast("long"), n, block)))
    size = F.least(n - F.col("_start"), block).cast("int")
    return starts.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size))).drop(times, "_start", "_copy")
