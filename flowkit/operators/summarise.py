"""Aggregates, window totals, ranks and top-k.

All aggregates are Spark built-ins, so they split into a map-side partial
aggregate and a final one; a hot key therefore costs one partial row per task,
not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowkit.functions.columns import exact_mean, exact_sum


def row_counts(df: DataFrame, pred: Column, total: str = "total_rows", kept: str = "kept_rows") -> DataFrame:
    """Rows before and after a filter, in one pass; a null predicate counts as false."""
    return df.agg(F.count(F.lit(1)).alias(total), F.count_if(F.coalesce(pred, F.lit(False))).alias(kept))


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample standard deviation, min and max per column.

    One aggregate pass over the data; the wide row is then turned into one
    row per column with ``stack``.  Means are exact; the last digits of a standard
    deviation may differ between runs.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), exact_mean(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{c}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {parts}) AS (column, count, mean, stddev, min, max)")


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; a null key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], value: str, name: str = "revenue",
           count_as: str | None = None) -> DataFrame:
    """Exact sum of ``value`` per key (null if all null), optionally with a row count."""
    aggs = [exact_sum(value).alias(name)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each distinct combination once; null counts as a value."""
    return df.select(*cols).distinct()


def with_total(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "total") -> DataFrame:
    """The sum of ``value`` over the whole frame, or over each ``by`` group, on every row.

    Meant for aggregated input (one row per group): an unpartitioned window
    moves every row to one task, so for the overall total the frame must be
    small, which aggregated output is.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn(name, F.sum(value).over(w))


def share(df: DataFrame, value: str, total: str, name: str = "share_pct", digits: int | None = None) -> DataFrame:
    """``value * 100 / total`` as a double; unrounded unless ``digits`` is given."""
    pct = F.try_divide(F.col(value).cast("double") * 100.0, F.col(total).cast("double"))
    return df.withColumn(name, F.round(pct, digits) if digits is not None else pct)


def top_n(df: DataFrame, by: Sequence[str], order: str, n: int = 2, descending: bool = True,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group; ties share a rank, so more than n can stay.

    Filtering directly on ``rank`` lets Spark insert a per-group limit before
    the shuffle (``WindowGroupLimit``).
    """
    o = F.col(order).desc() if descending else F.col(order).asc()
    w = Window.partitionBy(*by).orderBy(o)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def gap_to_best(df: DataFrame, by: Sequence[str], value: str, best: str = "best", gap: str = "gap") -> DataFrame:
    """The group's maximum and how far each row's value is below it."""
    w = Window.partitionBy(*by)
    return df.withColumn(best, F.max(value).over(w)).withColumn(gap, F.col(best) - F.col(value))


def most_frequent(df: DataFrame, key: str, k: int = 5, name: str = "count") -> DataFrame:
    """The ``k`` commonest values of ``key``, ties broken by the key ascending (nulls first).

    Spark plans this as a per-task top-k followed by a merge
    (``TakeOrderedAndProject``), so nothing is fully sorted.
    """
    counts = count_by(df, [key], name)
    return counts.orderBy(F.col(name).desc(), F.col(key).asc_nulls_first()).limit(k)


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000, count_as: str = "trips") -> DataFrame:
    """Approximate percentiles per group, plus the exact row count.

    ``percentile_approx`` keeps a mergeable sketch per group and task, so a
    hot group is summarised where it lies.  Rank error is at most
    ``1 / accuracy`` of the group's rows.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_as), q.alias("_q"))
    return agg.select(*by, count_as, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def approx_distinct(value: str, lg_k: int = 14) -> Column:
    """Distinct count estimate from a DataSketches HLL sketch.

    The sketch keeps an exact list of hashed values while they are few and
    switches to HLL registers later; with ``lg_k = 14`` the relative standard
    error is about 0.8%.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))
