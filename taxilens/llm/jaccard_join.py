"""Near-duplicate groups by an exact Jaccard join of word shingles with rare-first prefixes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens import config
from taxilens.llm.text import portions, word_hashes

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)


def shingles(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text the distinct 64-bit hashes of its word shingles, ASCII letters in lower case.
    A shorter text is one shingle; a text without words has none."""
    hashes, ends = word_hashes([(t or "").encode("utf-8", "surrogatepass").lower() for t in texts])
    for h in np.split(hashes, ends)[:len(texts)]:
        n = min(size, len(h))
        out = np.full(len(h) - n + 1 if n else 0, n, dtype=np.uint64)
        for i in range(n):
            out = (out ^ (out >> np.uint64(31))) * _MIX[i % 6] + h[i: len(h) - n + 1 + i]
        out = (out ^ (out >> np.uint64(32))) * _MIX[0]
        yield np.unique(out ^ (out >> np.uint64(29)))


def components(links: DataFrame, steps: int | None = None) -> DataFrame:
    """Smallest id reachable from each id of `a`-`b` links, as (id, component).

    With `steps`, labels are passed on so many times only: equal labels still mean one component.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("c")).checkpoint()
    while steps != 0:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("c").alias("m"))
        lower = labels.join(near, "id").select("id", F.least("c", "m").alias("m"), F.col("c").alias("old"))
        jump = labels.select(F.col("id").alias("m"), F.col("c").alias("further"))
        new = lower.join(jump, "m", "left").select("id", F.least("m", "further").alias("c"), "old").checkpoint()
        labels = new.select("id", "c")
        steps = steps and steps - 1
        if steps is None and not new.where("c != old").limit(1).count():
            break
    return labels.withColumnRenamed("c", "component")


def _sketch(grams: np.ndarray) -> np.ndarray:
    """Parities of the set's members per hash value of 10 bits. Sets differ in at least as many members as
    their sketches do in bits."""
    odd = np.bincount((grams >> np.uint64(20)).astype(np.int64) & 1023, minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _digest(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Every doc_id with `n_shingles` and `component_id`, the smallest doc_id reachable by links.

    Two texts link when 100 * shared shingles >= percent * all their shingles. Texts with equal sets
    count as one, and a null, empty or wordless text has no links. A row with a null id is in the
    result, but stands for itself only. Other columns are not read.

    1. A text without a partner is found by its own shingles: those that sort lowest by hash are
       counted over all texts, and if too many of them occur in no other set, no set shares enough.
    2. The sets that remain are ordered rare-first by exact frequency. Sets that link share a shingle
       within the first few, their prefixes; shingles of one set only need no posting.
    3. Of the sets that share a prefix shingle, each is compared with one of them, the one where it comes
       earliest, as in an original and its copies. Candidates pass the length, positional and suffix filters
       (`_sketch`), and each pair is verified once.
    4. Only sets still in different groups are then compared with one another, so a large group of copies
       is not expanded into pairs, and no link between groups is lost.
    """
    spark = docs.sparkSession
    folder = config.checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spare = F.expr(f"n - ({percent} * n + 99) div 100")  # shingles that need not be shared

    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for place in portions(b["text"]):
                part, rows = b.iloc[place], []
                for x in shingles(part["text"].tolist(), size):
                    first = len(x) + (-percent * len(x) // 100) + max(1, len(x) // 10)
                    rows.append((len(x), _digest(x), x[:first].view(np.int64)))
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n": [r[0] for r in rows], "sig": [r[1] for r in rows], "low": [r[2] for r in rows]})

    path = f"{folder}/sets-{uuid.uuid4().hex}"
    docs.mapInPandas(outline, "doc_id long, n int, sig long, low array<long>").write.parquet(path)
    sets = spark.read.parquet(path)
    lone = sets.select("sig", F.explode("low").alias("gram")).groupBy("gram").agg(F.min("sig").alias("sig"), F.max("sig").alias("other")) \
        .where("sig = other").groupBy("sig").agg(F.count("*").alias("lone"))
    classes = sets.where("n > 0").groupBy("n", "sig").agg(F.min("doc_id").alias("rep"))
    # The lowest shingles of a slightly smaller partner may end one earlier.
    open_ = classes.join(lone, "sig", "left").where(F.coalesce("lone", F.lit(0)) <= spare + 1).select(F.col("rep").alias("doc_id"), "sig").checkpoint()

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for place in portions(b["text"]):
                part = b.iloc[place]
                rows = [(i, len(x), x.view(np.int64), _sketch(x)) for i, sig, x in
                        zip(part["doc_id"], part["sig"], shingles(part["text"].tolist(), size), strict=True) if _digest(x) == sig]
                yield pd.DataFrame(rows, columns=["doc_id", "n", "grams", "sketch"])

    path = f"{folder}/members-{uuid.uuid4().hex}"
    docs.join(open_, "doc_id").mapInPandas(members, "doc_id long, n int, grams array<long>, sketch array<long>").write.parquet(path)
    full = spark.read.parquet(path)
    grams = full.select("doc_id", "n", F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("f")).where("f > 1")
    order = F.sort_array(F.collect_set(F.struct("f", "gram")))
    lone = F.col("n") - F.size("g")
    # Dealing the rows out first ships them bare; partial lists of one shingle each would take three times the room.
    posts = grams.join(common, "gram").repartition("doc_id").groupBy("doc_id", "n").agg(order.alias("g")).where(lone <= spare) \
        .select("doc_id", "n", lone.alias("lone"), F.posexplode(F.slice("g", F.lit(1), (spare + 1 - lone).cast("int"))).alias("i", "p")) \
        .select("doc_id", "n", (F.col("lone") + F.col("i")).alias("i"), "p.gram").checkpoint()
    hubs = posts.groupBy("gram").agg(F.count("*").alias("k"), F.min(F.struct("i", "doc_id", "n")).alias("hub")).where("k > 1")

    def could(n, i, m, j):
        """The length and positional filters for sets of n and m shingles, of which one is the i-th and j-th."""
        most = F.least(i, j) + F.least(n - i, m - j)
        return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * most >= percent * (n + m))

    def close(n, p, m, q):
        """The suffix filter over whole sets."""
        apart = F.aggregate(F.zip_with(p, q, lambda s, t: F.bit_count(s.bitwiseXOR(t))), F.lit(0), lambda total, d: total + d)
        return (100 + percent) * apart <= (100 - percent) * (n + m)

    def side(key: str, **columns: str) -> DataFrame:
        return full.select(F.col("doc_id").alias(key), *(F.col(c).alias(name) for name, c in columns.items()))

    def verified(pairs: DataFrame) -> DataFrame:
        def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(b["s"], b["t"], strict=True)]
                yield b.loc[[100 * k >= percent * (len(x) + len(y) - k) for k, x, y in zip(both, b["s"], b["t"], strict=True)], ["a", "b"]]

        return pairs.join(side("a", s="grams"), "a").join(side("b", t="grams"), "b").select("a", "b", "s", "t") \
            .mapInPandas(check, "a long, b long").checkpoint()

    h = F.col("hub")
    stars = posts.join(hubs, "gram").where((F.col("doc_id") != h["doc_id"]) & could(F.col("n"), F.col("i"), h["n"], h["i"])) \
        .select(F.least(h["doc_id"], "doc_id").alias("a"), F.greatest(h["doc_id"], "doc_id").alias("b")).distinct() \
        .join(side("a", n="n", p="sketch"), "a").join(side("b", m="n", q="sketch"), "b").where(close(*map(F.col, "npmq"))).select("a", "b").checkpoint()
    links = verified(stars)
    known = components(links)
    marked = posts.join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .withColumn("c", F.coalesce("component", "doc_id")).drop("component")
    mixed = marked.groupBy("gram").agg(F.min("c").alias("lo"), F.max("c").alias("hi"), F.count("*").alias("k")).where("lo < hi and k > 2")
    left = marked.join(mixed.select("gram"), "gram").join(side("doc_id", sketch="sketch"), "doc_id")
    x, y = left.alias("x"), left.alias("y")
    rest = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.c") != F.col("y.c"))
                  & could(*map(F.col, ("x.n", "x.i", "y.n", "y.i"))) & close(*map(F.col, ("x.n", "x.sketch", "y.n", "y.sketch")))) \
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct().join(stars, ["a", "b"], "left_anti")
    more = verified(rest)
    final = components(links.union(more)) if more.limit(1).count() else known
    top = classes.join(final.withColumnRenamed("id", "rep"), "rep", "left") \
        .select("n", "sig", F.coalesce("component", "rep").alias("component_id"))
    return sets.select("doc_id", "n", "sig").join(top, ["n", "sig"], "left") \
        .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Every document with its shingle count and the smallest doc_id of its group (4 words, 85 %)."""
    return group(spark.read.parquet(f"{data_dir}/documents.parquet"), size=4, percent=85)
