"""Data rules checked before a write.

A rule is a name and a SQL boolean condition.  A row violates a rule when
the condition is false *or null*, so ``passenger_count <= 5`` is broken by a
null passenger count while ``passenger_count <= 9 OR passenger_count IS
NULL`` is not.  ``NOT NULL`` on a column is the rule ``<col> IS NOT NULL``.

All rules are counted in one aggregate pass over the rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RuleViolation(ValueError):
    """A write (or a new rule) was refused because rows break a rule."""


def not_null_rule(col: str) -> str:
    return f"`{col}` IS NOT NULL"


def breaks(condition: str):
    """True for rows that break ``condition`` (false or null)."""
    return ~F.coalesce(F.expr(condition), F.lit(False))


def violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """One row per rule: ``rule`` and ``violations``, the number of breaking rows (0 when none)."""
    if not rules:
        return df.sparkSession.createDataFrame([], "rule string, violations bigint")
    names = list(rules)
    counts = df.agg(*[F.count_if(breaks(rules[n])).alias(f"v{i}") for i, n in enumerate(names)])
    pairs = ", ".join(f"'{n}', v{i}" for i, n in enumerate(names))
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (rule, violations)")


def require(df: DataFrame, rules: Mapping[str, str]) -> None:
    """Raise :class:`RuleViolation` if any row of ``df`` breaks any rule."""
    if not rules:
        return
    broken = {r.rule: r.violations for r in violations(df, rules).collect() if r.violations}
    if broken:
        raise RuleViolation(f"rows break table rules: {broken}")
