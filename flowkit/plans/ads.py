"""Used-car advert stream: projections, filters and running aggregates.

The transforms take a DataFrame, streaming or not, so each can be checked on
the landed table in batch and run unchanged on the stream.  ``run_*``
functions read the CSV drop folder as a stream with the declared schema,
write the result to a sink under ``work`` and return it read back.

Running aggregates (complete mode) keep one state row per group; with a few
hundred makes, years or body types the state stays small however many
adverts arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.functions.columns import exact_mean, price_tier
from flowkit.operators.summarise import count_by
from flowkit.streaming.jobs import Work, read_output, run_append, run_complete
from flowkit.streaming.sources import stream_csv
from flowkit.sources.schemas import CAR_ADS

AD_COLUMNS = [f.name for f in CAR_ADS.fields]


def ad_stream(spark: SparkSession, drop_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_csv(spark, drop_dir, CAR_ADS, max_files=max_files)


# --- stateless ---------------------------------------------------------------------

CAR_ADS_RECENT_SQL = "SELECT car AS make, model, price, mileage AS miles, year FROM car_ads WHERE year > 2014"


def recent_ads(ads: DataFrame, after_year: int = 2014) -> DataFrame:
    """Adverts newer than ``after_year``, as make, model, price, miles and year."""
    return (ads.where(F.col("year") > after_year)
               .select(F.col("car").alias("make"), "model", "price", F.col("mileage").alias("miles"), "year"))


CAR_ADS_PRICE_TIER_SQL = """
SELECT car, model, price, mileage, year, CASE WHEN price > 70000 THEN 'premium' ELSE 'regular' END AS price_tier
FROM car_ads WHERE year > 2014 AND price <> 0
"""


def priced_tiers(ads: DataFrame, after_year: int = 2014, cut: float = 70000) -> DataFrame:
    """Recent, priced adverts with a premium/regular tier."""
    return (ads.where((F.col("year") > after_year) & (F.col("price") != 0))
               .select("car", "model", "price", "mileage", "year", price_tier("price", cut).alias("price_tier")))


CAR_ADS_FULL_DRIVE_SQL = "SELECT * FROM car_ads WHERE year > 2013 AND price > 0 AND drive = 'full'"


def full_drive_sql(spark: SparkSession, ads: DataFrame, view: str = "ads_stream") -> DataFrame:
    """Recent priced all-wheel-drive adverts, selected with SQL on a (streaming) view."""
    ads.createOrReplaceTempView(view)
    cols = ", ".join(AD_COLUMNS)
    return spark.sql(f"SELECT {cols} FROM {view} WHERE year > 2013 AND price > 0 AND drive = 'full'")


# --- running aggregates ---------------------------------------------------------------

CAR_ADS_COUNT_BY_MAKE_SQL = "SELECT car, COUNT(*) AS count FROM car_ads GROUP BY car"


def count_by_make(ads: DataFrame) -> DataFrame:
    return count_by(ads, ["car"])


CAR_ADS_COUNT_BY_YEAR_SQL = "SELECT year, COUNT(*) AS count FROM car_ads GROUP BY year ORDER BY year DESC NULLS LAST"


def count_by_year(ads: DataFrame) -> DataFrame:
    """Adverts per model year, newest first (the sort is redone on every complete output)."""
    return count_by(ads, ["year"]).orderBy(F.col("year").desc_nulls_last())


CAR_ADS_AVG_PRICE_YEAR_MAKE_SQL = """
SELECT year, car, CAST(SUM(CAST(price AS DECIMAL(28,6))) AS DOUBLE) / COUNT(price) AS average_price
FROM car_ads GROUP BY year, car ORDER BY year DESC, car DESC
"""


def avg_price_year_make(ads: DataFrame) -> DataFrame:
    return (ads.groupBy("year", "car").agg(exact_mean("price").alias("average_price"))
               .orderBy(F.col("year").desc(), F.col("car").desc()))


CAR_ADS_PRICE_STATS_BY_MAKE_SQL = """
SELECT car AS make, CAST(SUM(CAST(price AS DECIMAL(28,6))) AS DOUBLE) / COUNT(price) AS avg_price,
       MIN(price) AS min_price, MAX(price) AS max_price
FROM car_ads WHERE year > 2013 GROUP BY car
"""


def price_stats_sql(spark: SparkSession, ads: DataFrame, view: str = "ads_stream") -> DataFrame:
    """Mean, min and max price per make after 2013, in SQL over a (streaming) view.

    The make is grouped by its select alias.  The mean is the exact sum over
    the count of non-null prices.
    """
    ads.createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT car AS make,
               CAST(SUM(CAST(price AS DECIMAL(28,6))) AS DOUBLE) / COUNT(price) AS avg_price,
               MIN(price) AS min_price, MAX(price) AS max_price
        FROM {view} WHERE year > 2013 GROUP BY make""")


def last_seen_by_body(ads: DataFrame) -> DataFrame:
    """Mean price and latest micro-batch time per body type, sorted by the mean.

    ``current_timestamp`` is fixed per micro-batch, so it stamps each row
    with the time of the batch that read it.
    """
    stamped = ads.withColumn("seen_at", F.current_timestamp())
    return (stamped.groupBy("body").agg(exact_mean("price").alias("avg_price"), F.max("seen_at").alias("last_seen"))
                   .orderBy(F.col("avg_price").asc()))


# --- runs ---------------------------------------------------------------------------------


def _run_rows(spark: SparkSession, rows: DataFrame, work: Work, trigger: dict | None) -> DataFrame:
    run_append(rows, work, trigger=trigger)
    return read_output(spark, work)


def _run_totals(spark: SparkSession, totals: DataFrame, work: Work, trigger: dict | None) -> DataFrame:
    run_complete(totals, work, trigger=trigger)
    return read_output(spark, work)


def run_recent(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Stream recent adverts as a renamed projection into Parquet files."""
    return _run_rows(spark, recent_ads(ad_stream(spark, drop_dir)), work, trigger)


def run_price_tier(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Stream recent priced adverts with their price tier into Parquet files."""
    return _run_rows(spark, priced_tiers(ad_stream(spark, drop_dir)), work, trigger)


def run_full_drive(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Stream recent priced all-wheel-drive adverts, selected in SQL, into Parquet files."""
    return _run_rows(spark, full_drive_sql(spark, ad_stream(spark, drop_dir)), work, trigger)


def run_count_by_make(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Running count of adverts per make (complete mode)."""
    return _run_totals(spark, count_by_make(ad_stream(spark, drop_dir)), work, trigger)


def run_count_by_year(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Running count of adverts per year, newest first (complete mode)."""
    out = _run_totals(spark, count_by_year(ad_stream(spark, drop_dir)), work, trigger)
    return out.orderBy(F.col("year").desc_nulls_last())


def run_avg_price_year_make(spark: SparkSession, drop_dir: str, work: Work,
                            trigger: dict | None = None) -> DataFrame:
    """Running mean price per year and make, both descending (complete mode)."""
    out = _run_totals(spark, avg_price_year_make(ad_stream(spark, drop_dir)), work, trigger)
    return out.orderBy(F.col("year").desc(), F.col("car").desc())


def run_price_stats(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Running mean, min and max price per make after 2013, in SQL (complete mode)."""
    return _run_totals(spark, price_stats_sql(spark, ad_stream(spark, drop_dir)), work, trigger)


def run_last_seen(spark: SparkSession, drop_dir: str, work: Work, trigger: dict | None = None) -> DataFrame:
    """Running mean price and latest batch time per body type, sorted by the mean."""
    out = _run_totals(spark, last_seen_by_body(ad_stream(spark, drop_dir)), work, trigger)
    return out.orderBy(F.col("avg_price").asc())
