"""Quality classifier: n-gram indicators scaled by naive Bayes log-count ratios, and a linear
hinge-loss model fitted by dual coordinate descent."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 18
SAMPLE_ROWS = 8_000
KEEP_FROM = 0.3
CACHE_WORDS = 500_000


def _word(word: str) -> tuple[int, int]:
    """Hashes of a word and of its shape: letter cases, digits and signs, runs as one."""
    shape = re.sub(r"(.)\1+", r"\1", "".join(
        "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word[:40]))
    return crc32(word.encode("utf-8", "surrogatepass")), crc32(shape.encode("utf-8", "surrogatepass")) | 1 << 33


def indicators(text: str | None, cache: dict) -> np.ndarray:
    """Hashed n-grams present in the whole text: words (1-2), and word shapes (1-4), in which
    a word equal to the one before has a shape of its own. Empty for null and empty texts."""
    words = (text or "").split()
    if not words:
        return np.empty(0, dtype=np.int32)
    if len(cache) > CACHE_WORDS:
        cache.clear()
    for w in set(words):
        if w not in cache:
            cache[w] = _word(w)
    ids, shapes = np.array([cache[w] for w in words], dtype=np.uint64).T
    shapes = shapes.copy()
    shapes[1:][ids[1:] == ids[:-1]] = 12345
    found, step = [], np.uint64(0x9E3779B97F4A7C15)
    for stream, most in ((ids, 2), (shapes, 4)):
        gram = stream * step
        found.append(gram)
        for n in range(1, most):
            gram = (gram[:-1] ^ (gram[:-1] >> np.uint64(29))) * step + stream[n:] * step
            found.append(gram)
    return np.unique((np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int32))


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    scale: float
    shift: float

    def margin(self, x: np.ndarray) -> float:
        return float(self.weights[x].sum() / max(1.0, np.sqrt(len(x))) + self.bias)

    def score(self, x: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale * self.margin(x) + self.shift, -30, 30))))


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 12, cost: float = 1.0, seed: int = 7) -> Model:
    """Fits ratios and weights on four fifths of the rows and the score's scale on the rest.

    Without rows of both classes every score is the share of class 1 (0.5 without rows).
    """
    y = np.where(labels == 1, 1.0, -1.0)
    if len(set(y)) < 2:
        share = float(np.clip((y > 0).mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
        return Model(np.zeros(1 << BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5:]
    counts = {s: np.ones(1 << BITS) for s in (1.0, -1.0)}
    for i in used:
        counts[y[i]][rows[i]] += 1
    ratio = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())
    w, bias, alpha = np.zeros(1 << BITS), 0.0, np.zeros(len(rows))
    share = {s: max(1, (y[used] == s).sum()) / len(used) for s in (1.0, -1.0)}
    for _ in range(epochs):
        for i in rng.permutation(used):
            x = ratio[rows[i]] / max(1.0, np.sqrt(len(rows[i])))
            gradient = y[i] * (w[rows[i]] @ x + bias) - 1
            new = min(max(alpha[i] - gradient / (x @ x + 1), 0.0), cost * 0.5 / share[y[i]])
            if new != alpha[i]:
                change = (new - alpha[i]) * y[i]
                w[rows[i]] += change * x
                bias += change
                alpha[i] = new
    model = Model((w * ratio).astype(np.float32), float(bias), 1.0, 0.0)
    m, t = np.array([model.margin(rows[i]) for i in held]), (y[held] > 0).astype(float)
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps of a logistic regression with a light penalty
        p = 1 / (1 + np.exp(-np.clip(a * m + b, -30, 30)))
        g = np.array([((p - t) * m).sum() + 0.1 * (a - 1), (p - t).sum() + 0.1 * b])
        q = p * (1 - p)
        h = np.array([[(q * m * m).sum() + 0.1, (q * m).sum()], [(q * m).sum(), q.sum() + 0.1]])
        a, b = np.array([a, b]) - np.clip(np.linalg.solve(h, g), -2, 2)
    return Model(model.weights, model.bias, float(max(a, 0.0)), float(b))


def held_out(key: Column) -> Column:
    """Whether a row's label is kept from training: every fifth key by checksum."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> Model:
    """Fits on at most `rows` labelled rows, those first by hash. This bound is what makes the
    broadcast of their keys and the fit on the driver safe."""
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .select("doc_id", F.col(label).alias("_label")).orderBy(F.xxhash64("doc_id"), "_label").limit(rows)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict = {}
        for b in batches:
            yield pd.DataFrame({"x": [indicators(t, cache).tobytes() for t in b["text"]], "y": b["_label"], "k": b["doc_id"]})

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "_label") \
        .mapInPandas(features, "x binary, y int, k long").toPandas().sort_values(["k", "y"])
    return fit([np.frombuffer(x, dtype=np.int32) for x in found["x"]], found["y"].to_numpy())


def with_score(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Adds `_score`, from 0 to 1, for every whole text."""
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict = {}
        for b in batches:
            yield pd.Series([model.score(indicators(t, cache)) for t in b], dtype="float64")

    return df.withColumn("_score", run(F.col(text)))


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Every document with its quality score and class."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("_score").alias("score"),
                                          (F.col("_score") >= KEEP_FROM).cast("int").alias("predicted"))
