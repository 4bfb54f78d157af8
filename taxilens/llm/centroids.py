"""Exact k-means over Hilbert-ordered blocks of vectors whose boxes rule out far centroids."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens import config

SCALE = 1024
LIMIT = 1 << 27
BLOCK = 4096
CURVE_DIMS, CURVE_BITS = 10, 6


@dataclass
class Clusters:
    """`centroids` (k x dims) and `vectors`: id, cluster and squared distance of each kept vector."""

    centroids: np.ndarray
    vectors: DataFrame


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of small non-negative integers on the Hilbert curve through its
    dimensions. Neighbours on the curve differ by one step in one dimension."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    out = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            out = out << 1 | ((x[i] ^ turn) >> b & 1)
    return out


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids that may be nearest to some point of the box: those whose least distance to it does
    not exceed the smallest of all greatest distances."""
    least = (np.maximum(0, np.maximum(low - centroids, centroids - high)) ** 2).sum(1)
    most = (np.maximum(abs(centroids - low), abs(centroids - high)) ** 2).sum(1)
    return np.flatnonzero(least <= most.min())


def nearest(points: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance to it for each point, both exact."""
    which = candidates(low, high, centroids)
    c = centroids[which]
    if max(abs(low).max(), abs(high).max(), abs(c).max()) < 1 << 22:  # every sum below fits a double's 53 bits
        p, q = points.astype(np.float64), c.astype(np.float64)
        far = ((p * p).sum(1)[:, None] - 2 * (p @ q.T) + (q * q).sum(1)).astype(np.int64)
    else:
        far = np.stack([((points - x) ** 2).sum(1) for x in c], axis=1)
    best = far.argmin(1)
    return which[best], far[np.arange(len(far)), best]


def _blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """Stores the vectors in blocks along the Hilbert curve through their widest dimensions, each
    with its box and its sum, and returns the stored table."""
    spread = vectors.select(F.posexplode("v").alias("dim", "x")).groupBy("dim") \
        .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.stddev_pop("x").alias("s")).toPandas()
    wide = spread.sort_values(["s", "dim"], ascending=[False, True]).head(CURVE_DIMS)
    axes, low = wide["dim"].to_numpy(dtype=np.int64), wide["low"].to_numpy(dtype=np.float64)
    step = np.maximum(wide["high"].to_numpy(dtype=np.float64) - low, 1) / ((1 << CURVE_BITS) - 1)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = b["v"].flatten().to_numpy().reshape(-1, dims)
            place = ((v[:, axes] - low) / step).astype(np.int64)
            data = v.astype("<i4")
            yield pa.RecordBatch.from_arrays([pa.array(hilbert_index(place, CURVE_BITS)), b["id"], pa.array([x.tobytes() for x in data], pa.binary())],
                                             ["place", "id", "v"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, BLOCK):
                part = b.slice(at, BLOCK)
                v = np.frombuffer(b"".join(part["v"].to_pylist()), dtype="<i4").reshape(-1, dims)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["id"].to_pylist()], pa.list_(pa.int64())), pa.array([v.tobytes()], pa.binary()),
                     pa.array([np.stack([v.min(0), v.max(0), v.sum(0, dtype=np.int64)]).astype("<i8").tobytes()], pa.binary())],
                    ["ids", "points", "box"])

    path = f"{config.checkpoint_dir(vectors.sparkSession)}/vectors-{uuid.uuid4().hex}"
    # The id splits runs of equal vectors over several tasks.
    vectors.mapInArrow(keys, "place long, id long, v binary").repartitionByRange("place", "id").sortWithinPartitions("place", "id") \
        .mapInArrow(pack, "ids array<long>, points binary, box binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def cluster(df: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dims: int = 64,
            id: str = "vec_id", vector: str = "embedding") -> Clusters:
    """k-means of integer vectors, exact and the same on every run.

    Kept are vectors of `dims` components, none null, NaN or infinite; each component x becomes
    floor(1024 * x). Those of 131,072 and more, whose distances could exceed 64 bits, are left out
    too. The first centroids are the kept vectors with the smallest SHA-256 of `seed:id`, fewer if
    there are fewer vectors. Each round assigns all vectors to their nearest centroid (ties: the
    smaller number) and moves every centroid that has vectors to their floored mean. Then all are
    assigned once more. Null and repeated ids are kept as they are; other columns are not read.

    Vectors are stored once, in blocks along a Hilbert curve. A block compares its vectors only with
    centroids that its box cannot rule out; a block left with one passes on its stored sum.
    """
    spark = df.sparkSession
    v = F.col(f"`{vector}`").cast("array<double>")
    fits = F.forall("v", lambda x: F.coalesce(F.abs(x) < LIMIT // SCALE, F.lit(False)))
    kept = df.select(F.col(f"`{id}`").cast("long").alias("id"), v.alias("v")).where((F.size("v") == dims) & fits) \
        .select("id", F.transform("v", lambda x: F.floor(x * SCALE)).alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "v").limit(k).collect()
    centroids = np.array([r.v for r in first], dtype=np.int64).reshape(-1, dims)
    empty = "id long, cluster int, distance long"
    if not len(centroids):
        return Clusters(centroids, spark.createDataFrame([], empty))
    blocks = _blocks(kept, dims)

    def read(b: pa.RecordBatch) -> Iterator[tuple]:
        for ids, points, box in zip(b["ids"], b["points"], b["box"], strict=True):
            yield (ids.values, np.frombuffer(points.as_py(), dtype="<i4").reshape(-1, dims).astype(np.int64),
                   np.frombuffer(box.as_py(), dtype="<i8").reshape(3, dims))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), dims + 1), dtype=np.int64)
        for b in batches:
            for _, points, (low, high, whole) in read(b):
                which = candidates(low, high, centroids)
                if len(which) == 1:
                    total[which[0]] += np.append(whole, len(points))
                    continue
                to = nearest(points, low, high, centroids)[0]
                for c in which:
                    mine = points[to == c]
                    total[c] += np.append(mine.sum(0), len(mine))
        c, d = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (c, d, total >> 32, total & 0xFFFFFFFF)], ["c", "d", "high", "low"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, points, (low, high, _) in read(b):
                to, far = nearest(points, low, high, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(to.astype(np.int32)), pa.array(far)], ["id", "cluster", "distance"])

    for _ in range(rounds):
        # Halves of 32 bits keep the sums exact over any number of tasks.
        rows = blocks.mapInArrow(sums, "c long, d long, high long, low long").groupBy("c", "d").agg(F.sum("high"), F.sum("low")).collect()
        total = {(r[0], r[1]): (r[2] << 32) + r[3] for r in rows}
        centroids = np.array([[total[c, d] // total[c, dims] if total[c, dims] else int(centroids[c, d]) for d in range(dims)]
                              for c in range(len(centroids))], dtype=np.int64)
    path = f"{config.checkpoint_dir(spark)}/clusters-{uuid.uuid4().hex}"
    blocks.mapInArrow(assign, empty).write.parquet(path)
    return Clusters(centroids, spark.read.parquet(path))


def embedding_clusters(spark, data_dir: str) -> DataFrame:
    """Cluster and squared distance of every embedding, the inertia of its cluster and of all, and its centroid's digest."""
    found = cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(found.centroids.tolist())]
    per = {r[0]: int(r[1]) for r in found.vectors.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    facts = spark.createDataFrame([(i, per.get(i, 0), sum(per.values()), x) for i, x in digests],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.vectors.join(F.broadcast(facts), "cluster") \
        .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
