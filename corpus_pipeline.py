"""From raw documents to a mixed, tokenized training corpus, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.  All but the last return the
columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.llm import bpe, mixing, near_copies, quality, secrets
from flowkit.session import ship_package
from flowkit.tables import load, stored


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from every column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality.judge(stored(quality.measure(docs.select("doc_id", "source", "text", F.xxhash64("text").alias(
        "text_hash"))).select("doc_id", "source", "text_hash", *quality.MEASURES), "quality-measures"))
    rejected = judged.where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["_id"])
                     & F.xxhash64(docs["text"]).eqNullSafe(rejected["_hash"]), "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, or any if none has an id.

    Ids may be missing or repeated, so each row gets a key of its own.
    """
    key = unused(docs, "_row")
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    groups = near_copies.near_copies(rows, id_col=key).select(key, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias("first")
    chosen = rows.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(first).select(f"first.{key}")
    return rows.join(chosen, key, "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars``, if there, is brought up to date."""
    ship_package(spark)
    clean = docs.withColumn("text", secrets.redacted(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of the words."""
    return mixing.mix(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encoded(docs)


STAGES = [
    ("quality_rules", good_documents),
    ("near_copies", one_of_each),
    ("secret_scan", without_secrets),
    ("source_mix", mixed_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
