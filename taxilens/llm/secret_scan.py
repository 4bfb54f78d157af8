"""Secret scan: fixed credential patterns, and high-entropy strings found by a sliding window."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.text import matches, whole

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind, pattern, group whose length counts, least length
PATTERNS = (("assign", ASSIGN, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24))
# A candidate has a digit and is long; longer runs without digits are ordinary words.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
ALLOWED = r"^(?:[0-9]+|[0-9]{4}-[0-9]{2}-.*|(.)\1+|.*(?i:example|placeholder|xxxx).*)$"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"
HEX_BITS, OTHER_BITS = 3.0, 3.6


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches as structs of start, rank of the kind, kind, end and value. The gaps between
    matches, from a split by the same pattern, give the offsets."""
    found = F.arrays_zip(F.split(text, pattern).alias("gap"), matches(text, pattern).alias("all"),
                         matches(text, pattern, group).alias("part"))
    rank = [k for k, *_ in PATTERNS].index(kind) if kind != "entropy" else len(PATTERNS)

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), x["all"].alias("value"))
        keep = F.coalesce(F.length(x["part"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(acc["out"], F.array(span)))
                        .otherwise(acc["out"]).cast(SPANS).alias("out"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out")), step, lambda a: a["out"])


def window_entropy(value: Column) -> Column:
    """Highest Shannon entropy, in bits, of any window of 20 characters.

    One pass keeps a count per character and the sum of c log2 c; each step
    changes only the terms of the entering and the leaving character.
    """
    size = len(ALPHABET) + 1
    term = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    moves = F.filter(F.arrays_zip(codes.alias("new"), F.concat(F.array_repeat(F.lit(0), WINDOW), codes).alias("old")),
                     lambda m: m["new"].isNotNull())
    start = F.struct(F.array_repeat(F.lit(0), size).alias("n"), F.lit(0.0).alias("s"),
                     F.lit(0.0).alias("best"), F.lit(0).alias("i"))

    def step(a: Column, m: Column) -> Column:
        new, old = F.get(a["n"], m["new"]), F.get(a["n"], m["old"])
        changed = F.get(term, new + 1) - F.get(term, new)
        changed += F.when(m["old"] > 0, F.get(term, old - 1 + (m["old"] == m["new"]).cast("int"))
                          - F.get(term, old + (m["old"] == m["new"]).cast("int"))).otherwise(0.0)
        s = a["s"] + changed
        counts = F.transform(a["n"], lambda v, k: v + (k == m["new"]).cast("int")
                             - ((k == m["old"]) & (k > 0)).cast("int"))
        bits = F.when(a["i"] + 1 >= WINDOW, math.log2(WINDOW) - s / WINDOW).otherwise(0.0)
        return F.struct(counts.alias("n"), s.alias("s"), F.greatest(a["best"], bits).alias("best"),
                        (a["i"] + 1).alias("i"))

    return F.aggregate(moves, start, step, lambda a: a["best"])


def scan(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds `_base` and `_spans`: the pattern spans, and these with high-entropy spans.

    Offsets count code points and ends are exclusive. A null text is empty and has
    no span. High-entropy strings that touch a pattern span or match the allow-list
    add nothing.
    """
    t = whole(text)
    base = F.concat(*[F.when(t.rlike(p), _spans(t, k, p, g, n)).otherwise(F.array().cast(SPANS)) for k, p, g, n in PATTERNS])
    found = F.when(t.rlike(CANDIDATE), _spans(t, "entropy", CANDIDATE, 0, WINDOW)).otherwise(F.array().cast(SPANS))
    df = df.withColumn("_base", F.sort_array(base)).withColumn("_found", found)

    def random(x: Column) -> Column:
        limit = F.when(x["value"].rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(OTHER_BITS)
        apart = ~F.exists("_base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
        return apart & ~x["value"].rlike(ALLOWED) & (window_entropy(x["value"]) >= limit)

    return df.withColumn("_spans", F.sort_array(F.concat("_base", F.filter("_found", random)))).drop("_found")


def joined(spans: Column | str) -> Column:
    """Spans as `kind:start:end`, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replaces every span by `[secret]`; all other text and columns stay, also columns named like those of
    `scan`. Null stays null and empty text empty."""
    names = df.columns
    own = {c: f"caller{c}" for c in names if c.lower() in ("_base", "_found", "_spans")}
    df = df.withColumnsRenamed(own)
    at = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(a: Column, x: Column) -> Column:
        # Spans of two kinds may overlap; a span inside one already replaced adds nothing.
        fresh = x["start"] >= a["at"]
        gap = F.substring(F.col(text), a["at"] + 1, F.greatest(x["start"] - a["at"], F.lit(0)))
        return F.struct(F.greatest(x["end"], a["at"]).alias("at"),
                        F.when(fresh, F.concat(a["out"], gap, F.lit("[secret]"))).otherwise(a["out"]).alias("out"))

    clean = F.aggregate("_spans", at, step, lambda a: F.concat(a["out"], F.substring(F.col(text), a["at"] + 1, F.length(text))))
    return scan(df, text).withColumn(text, F.when(F.size("_spans") > 0, clean).otherwise(F.col(text))) \
        .select(*[F.col(f"`{own[c]}`").alias(c) if c in own else c for c in names])


def secret_scan(spark, data_dir: str) -> DataFrame:
    """Every document with its number of secrets of each kind and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("_base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan(docs).select("doc_id", count("assign"), count("access"), count("hex"),
                             F.sha2(joined("_base"), 256).alias("base_sha256"), joined("_spans").alias("spans"))
