"""Column expressions.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and works on tables and streams
alike.  No Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money and prices carry at most six decimals in the landed data.  Summing them
# as DECIMAL makes totals exact and independent of the order in which partial
# sums are merged; the result is converted back to double at the end.
MONEY = DecimalType(28, 6)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column) -> Column:
    """Exact sum of a double column, without NaN: null when there is nothing to add."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of the values that are neither null nor NaN, as the exact sum over their count."""
    return exact_sum(c) / F.count(_col(c).cast(MONEY)).cast("double")


# A decimal number with an optional exponent.  Casts would also take NaN, Infinity and 10d.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def text_to_double(c: str | Column) -> Column:
    """Text to double; blank, null or non-numeric text, NaN included, gives null (no ANSI error)."""
    v = F.trim(_col(c))
    return F.when(v.rlike(DECIMAL_NUMBER), v.try_cast("double"))


def text_to_int(c: str | Column) -> Column:
    return F.trim(_col(c)).try_cast("int")


def text_to_bool(c: str | Column) -> Column:
    """'true' or 'false' in any case, surrounding blanks ignored; else null."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def full_name(last: str | Column, first: str | Column, sep: str = ",") -> Column:
    """``last<sep>first``; null when either part is null (unlike ``concat_ws``)."""
    return F.concat(_col(last), F.lit(sep), _col(first))


def date_parts(ts: str | Column, prefix: str = "trip_") -> dict[str, Column]:
    """Year, month and day of month of a timestamp, as int columns."""
    t = _col(ts)
    return {
        f"{prefix}year": F.year(t),
        f"{prefix}month": F.month(t),
        f"{prefix}day": F.dayofmonth(t),
    }


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``, over 60.

    Fractions of a second are dropped first; the minutes are rounded half away
    from zero and returned as a double, so 30 s gives 1 and -30 s gives -1.
    Null when either time is null.
    """
    secs = F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))
    return F.round(secs / 60.0).cast("double")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed seconds, microseconds included, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / 1_000_000.0


def trip_type(rate_code: str | Column, shared_code: float = 6) -> Column:
    """'SharedTrip' for the shared-ride rate code; anything else, null too, is solo."""
    return F.when(_col(rate_code) == shared_code, F.lit("SharedTrip")).otherwise(F.lit("SoloTrip"))


def price_tier(price: str | Column, cut: float = 70000) -> Column:
    """'premium' strictly above the cut, else 'regular'; null price gives 'regular'."""
    return F.when(_col(price) > cut, F.lit("premium")).otherwise(F.lit("regular"))


# Rating bands: lower bounds, inclusive, checked from the top.
RATING_BANDS: Sequence[tuple[float, str]] = ((9, "Amazing"), (8, "Good"), (5, "Average"))


def band(value: str | Column, bands: Sequence[tuple[float, str]] = RATING_BANDS,
         below: str = "Bad") -> Column:
    """Label a number by the first band whose lower bound it reaches.

    Null stays null.
    """
    v = _col(value)
    expr = None
    for bound, label in bands:
        expr = F.when(v >= bound, F.lit(label)) if expr is None else expr.when(v >= bound, F.lit(label))
    if expr is None:
        return F.when(v.isNotNull(), F.lit(below))
    return expr.when(v.isNotNull(), F.lit(below))


def name_case(c: str | Column, sep: str = ",") -> Column:
    """Capitalise each ``sep``-separated part: first character upper, rest lower.

    ``initcap`` would capitalise every word and ignore the separator, so the
    text is split, each part rewritten with ``transform`` and joined again.
    Spaces stay where they are; empty parts stay empty; null stays null.
    """
    parts = F.split(_col(c), sep, -1)
    cased = F.transform(
        parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.array_join(cased, sep)

