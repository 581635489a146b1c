"""Score texts for toxicity, learning from toxic examples and unlabelled text.

Confirmed toxic texts are few, and texts nobody marked are not all clean.  The
classifier is therefore trained on positive and unlabelled texts: the loss of
the clean class is estimated on unlabelled texts minus what the toxic share
among them (the class prior) would add.  That difference cannot truly be
negative, so when it drops below zero the step is taken against it instead;
without this guard the classifier would learn its examples by heart.

The classifier is linear over the presence of words.  It is trained with numpy
on a bounded sample of labelled rows; the words it knows are those whose share
among toxic texts differs most from their share among all.  Scoring reads every
text whole, once, and shuffles nothing.

Null and empty texts hold no words and get the score of the intercept.  Scores
depend on the text alone, so equal texts have equal scores.  Without toxic
examples every text gets the score 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.llm.words import word_array
from flowkit.session import ship_package
from flowkit.tables import load, stored

SAMPLE = 20_000  # most labelled rows to learn from, toxic and unlabelled alike
WORDS = 4096  # most words the classifier knows
CLEAR = 4.0  # standard errors by which a word must tell toxic texts from others
ROUNDS = 400
TOKEN = re.compile(r"[^\W\d_]+")
THRESHOLD = 0.3


@dataclass(frozen=True)
class Model:
    """A weight per word and an intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & set(TOKEN.findall((text or "").lower()))
        margin = self.intercept + sum(self.weights[w] for w in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, words: int,
        rounds: int = ROUNDS, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept from the word numbers of each text, with the non-negative risk estimate.

    The loss is logistic: log(1 + exp(-margin)) for the toxic class and
    log(1 + exp(margin)) for the clean one.
    """
    rows = np.repeat(np.arange(len(toxic) + len(unlabelled)), [len(x) for x in (*toxic, *unlabelled)])
    cols = np.concatenate([*toxic, *unlabelled, np.empty(0, np.int64)]).astype(np.int64)
    n = len(toxic)
    w, m, v = np.zeros(words + 1), np.zeros(words + 1), np.zeros(words + 1)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, rounds + 1):
        margin = np.bincount(rows, w[cols], len(toxic) + len(unlabelled)) + w[-1]
        p = sigmoid(margin)
        clean_loss = np.logaddexp(0, margin)
        clean_risk = clean_loss[n:].mean() - prior * clean_loss[:n].mean()
        as_clean = np.concatenate([-prior * p[:n] / n, p[n:] / len(unlabelled)])  # slope of the clean class's risk
        if clean_risk >= 0:
            slope = as_clean
            slope[:n] += prior * (p[:n] - 1) / n
        else:
            slope = -as_clean
        grad = np.append(np.bincount(cols, slope[rows], words), slope.sum())
        grad[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic",
          sample: int = SAMPLE, words: int = WORDS) -> Model:
    """Learn from ``labels`` (id and a 0/1 label; null labels are ignored; an id is toxic if any of its rows is).

    At most ``sample`` labelled rows are used, chosen by a hash of their id.
    Those marked toxic are the examples; all of them together, with the marks
    hidden, are the unlabelled text, and the share of marks is the class prior.
    """
    marked = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")).agg((F.max(label) > 0).alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("id"), "id").limit(sample)
    # at most ``sample`` ids, so the texts need no shuffle to meet them
    texts = docs.select(F.col(id_col).alias("id"), F.transform(word_array(F.lower(text)), lambda w: F.regexp_replace(
        w, r"^[^\p{L}]+|[^\p{L}]+$", "")).alias("words")).join(F.broadcast(chosen), "id")
    rows = stored(texts.select("id", "toxic", F.array_distinct("words").alias("words")), "toxicity-sample")
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("toxic").alias("toxic")).first()
    if not sizes["toxic"]:
        return Model({}, -30.0)
    prior = min(sizes["toxic"] / sizes["n"], 0.99)
    each = rows.select("toxic", F.explode("words").alias("word")).where("word != ''").groupBy("word").agg(
        F.count(F.lit(1)).alias("texts"), (F.count_if("toxic") / sizes["toxic"]).alias("in_toxic"))
    share = F.col("texts") / sizes["n"]
    # standard errors between the two shares; words below the bar would only be learnt by heart
    gap = F.abs(F.col("in_toxic") - share) * F.sqrt(F.lit(float(sizes["toxic"])) / share)
    known = [r["word"] for r in each.where((F.col("texts") >= 3) & (gap >= CLEAR)).orderBy(
        gap.desc(), "word").limit(words).collect()]
    number = {w: i for i, w in enumerate(known)}
    vocabulary = docs.sparkSession.createDataFrame(list(number.items()), "word string, number int")
    used = rows.select("id", "toxic", F.explode_outer("words").alias("word")).join(
        F.broadcast(vocabulary), "word", "left").groupBy("id", "toxic").agg(F.collect_list("number").alias("numbers"))
    table = used.orderBy("id").toArrow()
    numbers = [np.asarray(x, np.int64) for x in table["numbers"].to_pylist()]
    toxic = [x for x, t in zip(numbers, table["toxic"].to_pylist()) if t]
    weights, intercept = fit(toxic, numbers, prior, len(known))
    return Model(dict(zip(known, map(float, weights))), intercept)


def toxicity(model: Model, text: Column) -> Column:
    """Score of each text from 0 to 1."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(t.as_py()) for t in texts), pa.float64())

    return F.arrow_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning to measure it."""
    ship_package(spark)
    docs = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = train(docs, load(spark, tables_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
