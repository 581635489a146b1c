"""Mix sources to target weights by repeating documents.

The words of each source are summed, each source gets a target from its
weight, and target divided by size is the source's repetition rate.  A
document is taken floor(rate) times, plus once more with the probability of the
rate's fraction: if a number drawn from a hash of its id and the seed lies below
the source's cut.  The cut is the fraction measured in words, the point below
which documents hold that fraction of the source's words, so a few very long
documents do not carry a source far from its target.  Every task decides for
its own rows, and a rerun takes the same documents.

Edge cases: documents without a source form a source of their own; null and
blank texts count no words and are taken like any other text of their source;
rows with the same id share one draw, and rows without an id draw by their
text; a source without words, or one that the weights leave out, is not taken.
An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowkit.llm.words import word_count
from flowkit.operators.relate import maybe_broadcast
from flowkit.tables import load, stored

SHARE = 1.5  # words of the mix, as a multiple of all words
MAX_REPEATS = 2.0  # most times the words of one source are repeated
SEED = 17
STEPS = 4096  # places where a source's cut can lie


def fill_targets(sources: DataFrame, share: float = SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size`` and ``weight``.

    The targets share ``share`` times all words by weight.  None exceeds
    ``max_repeats`` times its source; what a source cannot take is shared
    among the others by weight, until none is above its limit.  Each round
    needs three sums over the sources.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1  # words per unit of weight; number of sources at their limit
    while True:
        above = F.col("weight") * level >= limit
        sums = sources.agg(F.count_if(above).alias("full"), F.sum(F.when(above, limit)).alias("taken"),
                           F.sum(F.when(~above, F.col("weight"))).alias("open")).first()
        if not sums["open"]:
            level = float("inf")
            break
        if sums["full"] == full:
            break
        full, level = sums["full"], (total - (sums["taken"] or 0.0)) / sums["open"]
    target = limit if level == float("inf") else F.least(limit, F.col("weight") * level)
    return sources.withColumn("target", F.when(F.col("weight") > 0, target).otherwise(0.0))


def draw(id_col: str, text: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the document and the seed."""
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_col))
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 40)) / F.lit(float(1 << 40))


def cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``rate`` and ``cut`` to the sources, from rows with ``source``, ``size`` and ``draw``.

    The rows are summed per source and step before they are compared, so a busy
    source costs a few thousand rows.
    """
    steps = sized.groupBy("source", F.floor(F.col("draw") * STEPS).alias("step")).agg(F.sum("size").alias("held"))
    below = steps.select(F.col("source").alias("_s"), ((F.col("step") + 1) / STEPS).alias("cut"),
                         F.sum("held").over(Window.partitionBy("source").orderBy("step")).alias("below"))
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    rated = targets.withColumn("rate", rate)
    wanted = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    near = rated.join(below, rated["source"].eqNullSafe(F.col("_s")), "left").groupBy(
        "source", "source_size", "target", "rate").agg(
        F.min_by("cut", F.abs(F.col("below") - wanted)).alias("cut"), F.min(F.abs(F.col("below") - wanted)).alias("off"))
    return near.withColumn("cut", F.when(F.col("off") < wanted, F.col("cut")).otherwise(0.0)).drop("off")


def copies(drawn: DataFrame, rates: DataFrame, source: str = "source", draws: str = "draw") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that carry their source and their draw."""
    rates = maybe_broadcast(stored(rates.select(F.col("source").alias("_source"), "source_size", "target", "rate", "cut"),
                                   "source-rates"))
    own = [drawn[c] for c in drawn.columns if c not in ("source_size", "target", "copies")]
    return drawn.join(rates, drawn[source].eqNullSafe(F.col("_source")), "left").select(
        *own, "source_size", "target", (F.floor("rate") + (F.col(draws) < F.col("cut")).cast("long")).alias("copies"))


def source_sizes(sized: DataFrame, source: str = "source", size: str = "size") -> DataFrame:
    return stored(sized.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size")), "source-sizes")


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Give the sources, ordered by code point with null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int")))


def mix(docs: DataFrame, weights: DataFrame | None = None, share: float = SHARE, max_repeats: float = MAX_REPEATS,
        seed: int = SEED, id_col: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as it is taken.

    ``weights`` has columns ``source`` and ``weight``; without it the sources
    take the weights 3, 1 and 2 in turn.
    """
    sized = stored(docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                               draw(id_col, F.col(text), seed).alias("draw")), "mix-sizes")
    sizes = source_sizes(sized)
    if weights is None:
        weighted = cycled_weights(sizes)
    else:
        w = weights.select(F.col("source").alias("_w"), F.col("weight").cast("double").alias("weight"))
        weighted = sizes.join(w, sizes["source"].eqNullSafe(w["_w"]), "left").drop("_w").fillna({"weight": 0.0})
    drawn = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(source).alias("source"),
                        draw(id_col, F.col(text), seed).alias("draw"))
    taken = copies(drawn, cuts(sized, fill_targets(weighted, share, max_repeats)))
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, beside its source's size and target."""
    docs = load(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               draw("doc_id", F.col("text"), SEED).alias("draw")), "document-sizes")
    targets = fill_targets(cycled_weights(source_sizes(sized)))
    return copies(sized, cuts(sized, targets)).select("doc_id", "size", "source_size", "target",
                                         (F.col("size") * F.col("copies")).alias("taken"), "copies")
