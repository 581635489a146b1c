"""Quality rules judged per host.

A single page that breaks a rule may be an accident; a host that keeps
breaking it is a pattern.  Each document is measured and tested against a
few rules.  The failures are counted per host, and each host's failure rate
is shrunk towards the rate of all hosts with a beta prior fitted to them, so
that a host with three documents is not condemned by one.  A host whose shrunk
rate lies well above that of all hosts breaks the rule habitually.  The verdicts are
joined back: on such a host, the documents that break the rule are rejected.  Documents that break no rule are kept wherever they come
from.  Very short and mostly repetitive documents are always rejected.

Everything runs as built-in functions.  Only counts per document are ever
shuffled, never texts, and the counts of a busy host are summed before the
shuffle.

Null and blank texts have no words and are rejected as too short.  Documents
without a host form a host of their own.  Repeated rows are judged like any
other row.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.llm.words import let, word_array
from flowkit.tables import load, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A host breaks a rule habitually if its shrunk failure rate is this many times that of all hosts, and not negligible.
EXCESS = 1.25
HABIT = 0.02
MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def rules() -> dict[str, Column]:
    """Conditions on the measures under which a document breaks each host-level rule."""
    return {
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "capitals": F.col("n_capitals") * 2 > F.col("word_chars"),
        "dup_lines": F.col("n_dup_lines") * 2 > F.col("n_lines"),
        "word_length": (F.col("word_chars") > F.col("n_words") * 15) | (F.col("word_chars") < F.col("n_words") * 2),
    }


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found more than once in ``words``."""

    def covered(windows: Column) -> Column:
        places = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        again = let(places, lambda s: F.transform(
            F.filter(s, lambda e, k: F.coalesce(
                (F.get(s, k - 1)["w"] == e["w"]) | (F.get(s, k + 1)["w"] == e["w"]), F.lit(False))),
            lambda e: e["i"]))
        return let(F.sort_array(again), lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    def from_words(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                              lambda i: F.concat_ws(" ", F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) < 3, 0).otherwise(
            let(windows, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g))))

    return let(words, from_words)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each document; columns of these names are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = let(word_array(F.col(text)), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    out = docs.withColumns({"_words": words, "_lines": line_counts,
                            "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
                            "n_capitals": F.length(F.regexp_replace(body, r"\P{Lu}+", "")).cast("long")})
    return out.withColumns({
        **{m: F.col("_words")[m].cast("long") for m in ("n_words", "word_chars", "n_repeat_words")},
        **{m: F.col("_lines")[m].cast("long") for m in ("n_lines", "n_dup_lines")},
    }).drop("_words", "_lines")


def host_verdicts(measured: DataFrame, host: str = "source", habit: float = HABIT, excess: float = EXCESS) -> DataFrame:
    """One row per host: documents, and for each rule whether the host breaks it habitually.

    The prior of each rule is the beta distribution with the mean and the
    variance of the hosts' own failure rates.
    """
    broken = rules()
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(cond).alias(rule) for rule, cond in broken.items()])
    hosts = stored(hosts, "host-failures")
    spread = hosts.agg(*[f(F.col(rule) / F.col("n")).alias(f"{rule}_{name}") for rule in broken
                         for name, f in (("mean", F.avg), ("var", F.var_pop))]).first()
    verdicts = []
    for rule in broken:
        mean, var = spread[f"{rule}_mean"] or 0.0, spread[f"{rule}_var"] or 0.0
        strength = min(max(mean * (1 - mean) / var - 1, 1.0), 1e6) if var > 0 else 1e6
        rate = (F.col(rule) + mean * strength) / (F.col("n") + strength)
        verdicts.append((rate >= max(habit, excess * mean)).alias(f"bad_{rule}"))
    return hosts.select("host", *verdicts)


def judge(measured: DataFrame, host: str = "source", habit: float = HABIT, excess: float = EXCESS) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    verdicts = host_verdicts(measured, host, habit, excess)
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rejected = F.lit(False)
    for rule, cond in rules().items():
        rejected = rejected | (F.col(f"bad_{rule}") & cond)
    joined = measured.join(verdicts, measured[host].eqNullSafe(verdicts["host"]), "left")
    return joined.withColumns({"base_failed": base, "kept": ~base & ~F.coalesce(rejected, F.lit(False))}).select(
        *[measured[c] for c in measured.columns if c not in ("base_failed", "kept")], "base_failed", "kept")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", "text")
    measured = stored(measure(docs).select("doc_id", "source", *MEASURES), "quality-measures")
    return judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                  "base_failed", "kept")
