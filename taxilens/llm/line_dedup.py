"""Lines that many documents share, removed from all of them with DataFrame functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens import config
from taxilens.llm.text import whole

WHITE = " \t\n\x0b\x0c\r"
HOT_LINES = 10_000


def line_keys(text: Column) -> Column:
    """The lines of a text without outer white space, ASCII letters in lower case."""
    low = F.when(F.length(text) == F.octet_length(text), F.lower(text)) \
        .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.transform(F.split(low, "\n"), lambda x: F.btrim(x, F.lit(WHITE)))


def _hashes(line: str) -> list[Column]:
    """96 bits of a line, so that two different lines practically never meet."""
    return [F.xxhash64(line).alias("h"), F.hash(line).alias("g")]


def drop_common_lines(df: DataFrame, min_docs: int = 10, text: str = "text", output: str = "lines") -> DataFrame:
    """Adds a struct `output`: `n_lines` of the text, `n_dropped` of them, and `kept`, the text without
    the dropped ones.

    A line goes if its key (see `line_keys`) is not empty and occurs in at least `min_docs` rows,
    however often in each. A null or empty text is one empty line. Repeated rows count as rows of
    their own. Other columns pass through, whatever their names; one named `output` is replaced.

    Each row's distinct keys are hashed and counted. Of the common lines, those with more than
    1/10,000 of all occurrences number fewer than 10,000; they are broadcast, so that the shuffled
    join with the others meets no hot key. Dropped positions return to their rows by a 128-bit
    hash of the row.
    """
    config.checkpoint_dir(df.sparkSession)
    t = whole(F.col(text))
    counts = df.select(F.explode(F.array_distinct(line_keys(t))).alias("line")).where("line != ''") \
        .groupBy(*_hashes("line")).agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).checkpoint()
    share = (counts.agg(F.sum("n")).first()[0] or 0) / HOT_LINES
    hot = counts.where(F.col("n") > share).select("h", "g", F.lit(True).alias("hot"))
    rest = counts.where(F.col("n") <= share).select("h", "g", F.lit(True).alias("common"))

    others = [F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind and c != text]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns if c.lower() != output.lower()]).alias("row"), t.alias("t"),
                     F.xxhash64(*others, t).alias("a"), F.xxhash64(t, *others).alias("b"))
    found = rows.select("a", "b", F.posexplode(line_keys(F.col("t"))).alias("at", "line")).where("line != ''") \
        .select("a", "b", "at", *_hashes("line")).join(F.broadcast(hot), ["h", "g"], "left")
    # A line known to be hot needs no second look; its row's hash spreads it over the join's tasks.
    dropped = found.withColumn("h", F.when(F.col("hot"), F.col("a")).otherwise(F.col("h"))) \
        .join(rest, ["h", "g"], "left").where("hot or common").groupBy("a", "b").agg(F.collect_set("at").alias("gone"))

    def without(lines: Column, gone: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # The one-element array holds the split text, which is thus split once and not for every line.
    kept = F.when(F.col("gone").isNull(), F.col("t")).otherwise(
        F.get(F.transform(F.array(F.split("t", "\n")), lambda lines: without(lines, F.col("gone"))), 0))
    n_lines = F.length("t") - F.length(F.replace("t", F.lit("\n"), F.lit(""))) + 1
    return rows.join(dropped, ["a", "b"], "left").select("row.*", F.struct(
        n_lines.cast("long").alias("n_lines"), F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        kept.alias("kept")).alias(output))


def common_lines(spark, data_dir: str) -> DataFrame:
    """Every document's lines counted, those in ten or more documents dropped, and the digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "lines.n_lines", "lines.n_dropped",
                                          F.sha2("lines.kept", 256).alias("kept_sha256"))


COMMON_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos FROM documents),
keyed AS (
  SELECT doc_id, pos, line, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
common AS (SELECT key FROM keyed WHERE key != '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE key IN (FROM common)) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE key NOT IN (FROM common)), '')) AS kept_sha256
FROM keyed GROUP BY doc_id
"""
