"""Quality rules: text measures, and a threshold table compiled into one projection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.text import SPACES, WORDS, matches, whole

SYMBOLS = "#*$%&|<>"
STOP_WORDS = ("the", "and", "of", "to", "in", "that", "der", "die", "und", "das", "zu", "den",
              "de", "la", "le", "et", "les", "un", "que", "el", "y", "en", "los", "se")

# measure, lowest and highest accepted value (None: no bound)
THRESHOLDS = (
    ("mean_word_length", 2.0, 15.0),
    ("symbol_word_ratio", None, 0.1),
    ("stop_word_ratio", 0.01, None),
    ("dup_line_ratio", None, 0.3),
)


def measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds a struct `_m` with the counts of every whole text.

    A null or empty text counts zero everywhere. Other columns pass through.
    Repeated windows are found by sorting 64-bit window hashes, so a text of any
    length costs n log n.
    """
    t = whole(text)
    words = matches(t, WORDS)
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(WORDS))
    df = df.withColumn("_words", words).withColumn("_lines", lines)
    n = F.size("_words")
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.struct(
        F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"),
        i.alias("i")))).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    df = df.withColumn("_sorted", F.sort_array(windows))

    def repeated(x: Column, j: Column) -> Column:
        near = [F.coalesce(F.get("_sorted", k)["h"] == x["h"], F.lit(False)) for k in (j - 1, j + 1)]
        return near[0] | near[1]

    covered = F.flatten(F.transform(F.filter("_sorted", repeated),
                                    lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    stop = F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))
    return df.withColumn("_m", F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.regexp_replace(t, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.size(stop).cast("long").alias("n_stop_words"),
    )).drop("_words", "_lines", "_sorted")


def within(thresholds=THRESHOLDS) -> Column:
    """The threshold table as one Boolean expression over `_m`."""
    m = F.col("_m")
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    ratios = {"mean_word_length": m["word_chars"] / words, "symbol_word_ratio": m["n_symbols"] / words,
              "stop_word_ratio": m["n_stop_words"] / words, "dup_line_ratio": m["n_dup_lines"] / lines}
    tests = [ratios[k] >= low for k, low, _ in thresholds if low is not None]
    tests += [ratios[k] <= high for k, _, high in thresholds if high is not None]
    return reduce(Column.__and__, tests, F.lit(True))


def judge(df: DataFrame, text: str = "text") -> DataFrame:
    """One verdict per row. Texts under 50 words, or mostly repeated windows, fail at once."""
    m = F.col("_m")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return measures(df, text).withColumn("_failed", failed).withColumn("_kept", ~failed & within())


def quality_rules(spark, data_dir: str) -> DataFrame:
    """Every document with its measures and whether the rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select("doc_id", "_m.n_words", "_m.word_chars", "_m.n_symbols", "_m.n_dup_lines",
                              "_m.n_repeat_words", F.col("_failed").alias("base_failed"), F.col("_kept").alias("kept"))
