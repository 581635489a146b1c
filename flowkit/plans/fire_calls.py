"""Reports over fire-department dispatch records.

The records land as text.  :func:`typed_calls` applies the declared types
with tolerant conversions (``try_cast`` after trimming), so one bad value
becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.functions.columns import text_to_bool, text_to_double
from flowkit.operators.summarise import count_by, distinct_values, most_frequent
from flowkit.sources.files import QUOTED_TEXT, column_report, narrowest_types, read_csv, with_types
from flowkit.sources.schemas import FIRE_CALL_COLUMNS, FIRE_CALL_TYPES
from flowkit.tables import load


def calls(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "fire_calls")


def typed_calls(df: DataFrame) -> DataFrame:
    """Apply the declared column types; only the listed columns change."""
    out = []
    for c in FIRE_CALL_COLUMNS:
        t = FIRE_CALL_TYPES.get(c)
        if t is None:
            out.append(F.col(c))
        elif t == "boolean":
            out.append(text_to_bool(c).alias(c))
        else:
            out.append(F.trim(F.col(c)).try_cast(t).alias(c))
    return df.select(*out)


FIRE_CALLS_TYPED_READ_SQL = "SELECT " + ", ".join(
    (f"TRY_CAST(TRIM({c}) AS {'INTEGER' if t == 'int' else 'FLOAT'}) AS {c}" if t in ("int", "float")
     else f"CASE LOWER(TRIM({c})) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS {c}" if t == "boolean"
     else c)
    for c, t in ((c, FIRE_CALL_TYPES.get(c)) for c in FIRE_CALL_COLUMNS)) + " FROM fire_calls"


def fire_calls_typed_read(spark: SparkSession, root: str) -> DataFrame:
    """Dispatch records with their declared column types."""
    return typed_calls(calls(spark, root))


FIRE_CALLS_NON_MEDICAL_SQL = "SELECT * FROM fire_calls WHERE call_type <> 'Medical Incident'"


def fire_calls_non_medical(spark: SparkSession, root: str, excluded: str = "Medical Incident") -> DataFrame:
    """Records whose call type differs from ``excluded``; a null type is dropped."""
    return calls(spark, root).where(F.col("call_type") != excluded)


FIRE_CALLS_FIRE_TYPE_COUNTS_SQL = """
SELECT call_type, COUNT(*) AS count FROM fire_calls WHERE call_type LIKE '%Fire%' GROUP BY call_type
"""


def fire_calls_fire_type_counts(spark: SparkSession, root: str, text: str = "Fire") -> DataFrame:
    """Records per call type among types containing ``text`` (case-sensitive)."""
    return count_by(calls(spark, root).where(F.col("call_type").contains(text)), ["call_type"])


FIRE_CALLS_DISTINCT_TYPES_SQL = "SELECT DISTINCT call_type FROM fire_calls"


def fire_calls_distinct_types(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct call type, compared exactly; null once if present."""
    return distinct_values(calls(spark, root), ["call_type"])


FIRE_CALLS_LONG_DELAYS_SQL = """
SELECT call_number, unit_id, call_type, TRY_CAST(TRIM(delay) AS DOUBLE) AS delay_minutes
FROM fire_calls WHERE isfinite(TRY_CAST(TRIM(delay) AS DOUBLE)) AND TRY_CAST(TRIM(delay) AS DOUBLE) * 60 > 300
"""


def fire_calls_long_delays(spark: SparkSession, root: str, seconds: float = 300) -> DataFrame:
    """Records whose delay (minutes, as text) exceeds ``seconds``; unreadable delays drop."""
    d = text_to_double("delay")
    return (calls(spark, root).select("call_number", "unit_id", "call_type", d.alias("delay_minutes"))
            .where(F.col("delay_minutes") * 60 > seconds))


FIRE_CALLS_TOP_CALL_TYPES_SQL = """
SELECT call_type, COUNT(*) AS count FROM fire_calls GROUP BY call_type
ORDER BY count DESC, call_type ASC NULLS FIRST LIMIT 5
"""


def fire_calls_top_call_types(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` commonest call types, ties broken by type (null first)."""
    return most_frequent(calls(spark, root), "call_type", k)


FIRE_CALLS_ZIP_COUNTS_SQL = """
SELECT TRY_CAST(TRIM(zipcode) AS INTEGER) AS zipcode, COUNT(*) AS count FROM fire_calls
GROUP BY 1 ORDER BY count ASC, zipcode ASC NULLS FIRST
"""


def fire_calls_zip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per zip code (unreadable codes form the null group), rarest first."""
    z = calls(spark, root).select(F.trim("zipcode").try_cast("int").alias("zipcode"))
    return count_by(z, ["zipcode"]).orderBy(F.col("count").asc(), F.col("zipcode").asc())


FIRE_CALLS_MEAN_DELAY_SQL = """
SELECT CAST(SUM(CAST(TRY_CAST(TRIM(delay) AS DOUBLE) AS DECIMAL(38,12))) AS DOUBLE)
         / COUNT(TRY_CAST(TRIM(delay) AS DOUBLE)) AS mean_delay,
       COUNT(TRY_CAST(TRIM(delay) AS DOUBLE)) AS readable
FROM fire_calls
"""


def fire_calls_mean_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the readable delays in minutes and how many were readable.

    The sum is taken exactly (as DECIMAL) so the mean does not depend on
    how partial sums are merged.
    """
    d = text_to_double("delay")
    return calls(spark, root).agg(
        (F.sum(d.cast("decimal(38,12)")).cast("double") / F.count(d)).alias("mean_delay"),
        F.count(d).alias("readable"))


FIRE_CALLS_CSV_MODES_SQL = f"""
WITH raw AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM fire_calls) ON COLUMNS(*) INTO NAME c VALUE v),
     declared AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ({FIRE_CALLS_TYPED_READ_SQL})) ON COLUMNS(*) INTO NAME c VALUE v),
     fits AS (SELECT c, COUNT(*) AS filled,
                     CASE WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) THEN 'int'
                          WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
                          WHEN bool_and(TRY_CAST(v AS DOUBLE) IS NOT NULL) THEN 'double'
                          WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS inferred
              FROM raw WHERE v <> '' GROUP BY c),
     typed AS (SELECT c, COUNT(*) AS filled FROM declared WHERE v <> '' GROUP BY c),
     names AS (SELECT UNNEST({FIRE_CALL_COLUMNS}) AS c, UNNEST({[FIRE_CALL_TYPES.get(c, "string") for c in FIRE_CALL_COLUMNS]}) AS t,
                      UNNEST(range(1, {len(FIRE_CALL_COLUMNS) + 1}))::INTEGER AS position),
     modes AS (SELECT UNNEST(['headerless', 'header', 'tab', 'inferred', 'typed']) AS mode)
SELECT mode, position, CASE mode WHEN 'headerless' THEN '_c' || (position - 1) ELSE names.c END AS column_name,
       CASE mode WHEN 'inferred' THEN coalesce(inferred, 'string') WHEN 'typed' THEN t ELSE 'string' END AS data_type,
       (SELECT COUNT(*) FROM fire_calls) AS records,
       coalesce(CASE mode WHEN 'typed' THEN typed.filled ELSE fits.filled END, 0) AS filled
FROM modes CROSS JOIN names LEFT JOIN fits ON fits.c = names.c LEFT JOIN typed ON typed.c = names.c
"""


def csv_modes(spark: SparkSession, plain_dir: str, header_dir: str, tab_dir: str) -> DataFrame:
    """Columns, types and filled values of dispatch records landed as text, as five ways of reading give them.

    The files under ``plain_dir`` have no header line; those under ``tab_dir`` are separated by tabs.
    """
    named = read_csv(spark, header_dir, **QUOTED_TEXT)
    modes = {"headerless": read_csv(spark, plain_dir, header=False, **QUOTED_TEXT), "header": named,
             "tab": read_csv(spark, tab_dir, sep="\t", **QUOTED_TEXT), "inferred": with_types(named, narrowest_types(named)),
             "typed": typed_calls(named)}
    reports = [column_report(df).select(F.lit(mode).alias("mode"), "position", "column_name", "data_type", "records", "filled")
               for mode, df in modes.items()]
    return reduce(DataFrame.union, reports)
