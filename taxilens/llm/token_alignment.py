"""Alignment of two tokenizers' tokens by sparse products of token, byte and group incidence matrices."""

from __future__ import annotations

import functools
import json
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain, compress, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from taxilens import config
from taxilens.llm.text import portions

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# No token of either vocabulary goes on after a space that stands alone between two words.
CUT = re.compile(r"(?<=\S) (?=\S)")
# How a byte-level BPE splits a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS, KNOWN_CHARS = 250_000, 10_000_000
HOT_PAIRS = 100_000

# A sparse matrix in CSR form: row starts, column numbers, values.
Csr = tuple[np.ndarray, np.ndarray, np.ndarray]


def merged(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int) -> Csr:
    """The matrix with these entries; those of one place are added up."""
    width = int(columns.max()) + 1 if len(columns) else 1
    place = rows * width + columns
    order = place.argsort()
    place = place[order]
    new = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
    found = place[new]
    return (np.searchsorted(found, np.arange(n_rows + 1) * width), found % width,
            np.add.reduceat(values[order], new) if len(new) else values)


def counted(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> Csr:
    """How often each (row, column) pair occurs."""
    return merged(rows, columns, np.ones(len(rows), dtype=np.int64), n_rows)


def product(a: Csr, b: Csr) -> Csr:
    """A·B by Gustavson's rule: row i of the product is the sum of B's rows at the columns of A's row i,
    each times A's value there."""
    size = np.diff(b[0])[a[1]]
    start = np.append(0, size.cumsum())
    take = np.repeat(b[0][a[1]] - start[:-1], size) + np.arange(start[-1])
    rows = np.repeat(np.repeat(np.arange(len(a[0]) - 1), np.diff(a[0])), size)
    return merged(rows, b[1][take], np.repeat(a[2], size) * b[2][take], len(a[0]) - 1)


class Aligner:
    """Both tokenizers, and the alignments of the words seen so far."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        tokens = vocabulary["model"]["vocab"] | {x["content"]: x["id"] for x in vocabulary["added_tokens"]}
        special = {x["content"] for x in vocabulary["added_tokens"]}
        # Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        spelled = {x: x.encode() if x in special else bytes(byte[c] for c in x) for x in tokens}
        # Such a vocabulary lists its tokens in the order in which they are merged.
        self.a = Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks={spelled[x]: i for x, i in tokens.items() if x not in special},
                          special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_path)
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.a_bytes = [spelled[x] for x in sorted(tokens, key=tokens.get)]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        self.a_size, self.b_size = (np.array([len(x) for x in v], dtype=np.int64) for v in (self.a_bytes, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        """Numbers of known words, and by word: counts of A tokens, B tokens, groups and overlaps; groups as
        text; linked id pairs."""
        self.known: dict[str, int] = {}
        self.kept = 0
        self.used = np.zeros(0, dtype=np.int64)
        self.counts = np.zeros((0, 4), dtype=np.int64)
        self.shown: list[str] = []
        self.pairs: Csr = (np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))

    def forget_rare(self) -> None:
        """Makes room by forgetting words met once only, or all if that does not help."""
        keep = np.flatnonzero(self.used > 1)
        words = [w for w, i in self.known.items() if i >= 0 and self.used[i] > 1]
        shown, counts = [self.shown[i] for i in keep.tolist()], self.counts[keep]
        pairs = product((np.arange(len(keep) + 1), keep, np.ones(len(keep), dtype=np.int64)), self.pairs)
        self.forget()
        if len(words) < KNOWN_WORDS // 2 and sum(map(len, words)) < KNOWN_CHARS // 2:
            self.known, self.kept = dict(zip(words, range(len(words)))), sum(map(len, words))
            self.shown, self.counts, self.pairs, self.used = shown, counts, pairs, np.ones(len(words), dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        """Aligns new words. A word whose tokens do not spell it gets -1 as its number."""
        b_ids, data = self.b.encode(words, num_threads=1), [(" " + w).encode() for w in words]
        spelled = [x == b"".join(map(self.b_bytes.__getitem__, y)) for x, y in zip(data, b_ids, strict=True)]
        if not all(spelled):
            self.known.update((w, -1) for w, ok in zip(words, spelled, strict=True) if not ok)
            words, data, b_ids = (list(compress(v, spelled)) for v in (words, data, b_ids))
        if not words:
            return
        n_b, n_bytes = (np.fromiter(map(len, v), dtype=np.int64, count=len(words)) for v in (b_ids, data))
        b = np.fromiter(chain.from_iterable(b_ids), dtype=np.int64, count=n_b.sum())
        a = np.array(self.a.encode_ordinary(" " + " ".join(words)), dtype=np.int64)
        n_a = np.diff(np.append(0, np.searchsorted(self.a_size[a].cumsum(), n_bytes.cumsum()) + 1))
        a_word, b_word = (np.repeat(np.arange(len(words)), n) for n in (n_a, n_b))

        # All words lie one after another on one axis of bytes. Rows of the incidence matrices are tokens.
        a_end, b_end = self.a_size[a].cumsum(), self.b_size[b].cumsum()
        places, one = np.arange(a_end[-1] + 1), np.ones(a_end[-1], dtype=np.int64)
        overlaps = product((np.append(0, a_end), places[:-1], one), (places, np.repeat(np.arange(len(b)), self.b_size[b]), one))
        # Groups end where a token of each side ends, thus at every word's end at the latest.
        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)
        row, at = np.unique(a_word * len(self.a_size) + a, return_inverse=True)
        links = product(counted(at, a_group, len(row)), counted(b_group, b, len(ends)))
        start = links[0][np.searchsorted(row // len(self.a_size), np.arange(len(words) + 1))]

        a_last, b_last = (np.append(g[1:] != g[:-1], True) for g in (a_group, b_group))
        signs = np.append(np.where(a_last, 1, 0), np.where(np.append(b_word[1:] != b_word[:-1], True), 3, np.where(b_last, 2, 0)))
        order = np.append(2 * a_group, 2 * b_group + 1).argsort(kind="stable")
        text = "".join(chain.from_iterable(zip(map(str, np.append(a, b)[order].tolist()), map(",|;\n".__getitem__, signs[order].tolist()))))

        self.known.update(zip(words, range(len(self.shown), len(self.shown) + len(words))))
        self.kept += sum(map(len, words))
        self.shown += text.split("\n")[:-1]
        first, last = n_a.cumsum() - n_a, n_a.cumsum()
        self.counts = np.vstack([self.counts, np.stack(
            [n_a, n_b, np.diff(np.append(-1, a_group[last - 1])), overlaps[0][last] - overlaps[0][first]], axis=1)])
        pair = np.repeat(row % len(self.a_size), np.diff(links[0])) * len(self.b_size) + links[1]
        self.pairs = (np.append(self.pairs[0], start[1:] + self.pairs[0][-1]), np.append(self.pairs[1], pair), np.append(self.pairs[2], links[2]))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], Csr]:
        """Per text the numbers of A tokens, B tokens, groups and overlaps, the groups as text, and the
        linked id pairs with their numbers of links."""
        if len(self.known) > KNOWN_WORDS or self.kept > KNOWN_CHARS:
            self.forget_rare()
        split = [CUT.split(t) if t else [] for t in texts]
        fresh = list(set(filterfalse(self.known.__contains__, chain.from_iterable(split))))
        if fresh:
            self.learn(fresh)
        numbers = [list(map(self.known.__getitem__, x)) for x in split]
        numbers = [[] if -1 in x else x for x in numbers]
        sizes = np.fromiter(map(len, numbers), dtype=np.int64, count=len(texts))
        words = np.fromiter(chain.from_iterable(numbers), dtype=np.int64, count=sizes.sum())
        self.used = np.bincount(words, minlength=len(self.shown)) + np.append(self.used, np.zeros(len(self.shown) - len(self.used), dtype=np.int64))
        end = sizes.cumsum()
        totals = np.vstack([np.zeros((1, 4), dtype=np.int64), self.counts[words].cumsum(0)])
        links = product(counted(np.repeat(np.arange(len(texts)), sizes), words, len(texts)), self.pairs)
        return totals[end] - totals[end - sizes], [";".join(map(self.shown.__getitem__, x)) for x in numbers], links


@functools.lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner for the life of a worker, so that later tasks know the words of earlier ones."""
    return Aligner(byte_path, piece_path)


def align(df: DataFrame, byte_path: str, piece_path: str, text: str = "text", output: str = "alignment") -> DataFrame:
    """Adds a struct `output` that aligns the tokens of a byte-level BPE (A) and a SentencePiece model (B).

    A encodes a space and the text, B the text, before which it puts a space itself. Byte offsets where
    tokens of both end cut the tokens into groups; A and B tokens of one group are linked. Fields:
    `n_a`, `n_b`, `n_groups`, `n_overlaps` (token pairs that share bytes), `n_links`, `groups` (such as
    `a1,a2|b1;a3|b2,b3`), `pairs` (distinct linked ids as A id x size of B's vocabulary + B id) and `times`
    (links of each pair). Texts that are null, empty or not spelled by their tokens have zeros and empty
    lists. Other columns pass through; one named `output` is replaced.

    Each distinct word between single spaces is aligned once and reused, so long texts cost no more per
    word than short ones.
    """
    kind = "n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups string, pairs array<long>, times array<int>"
    others = [f for f in df.schema.fields if f.name.lower() != output.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(byte_path, piece_path)
        for batch in batches:
            texts = batch[at].to_pylist()
            for place in portions(texts):
                counts, groups, (start, pairs, times) = known.align([t or "" for t in texts[place]])
                total = np.append(0, times.cumsum())
                columns = [*counts.T, total[start[1:]] - total[start[:-1]]]
                lists = [pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(x, form)) for x, form in ((pairs, pa.int64()), (times, pa.int32()))]
                found = pa.StructArray.from_arrays([*(pa.array(np.ascontiguousarray(c)) for c in columns), pa.array(groups, pa.string()), *lists],
                                                   ["n_a", "n_b", "n_groups", "n_overlaps", "n_links", "groups", "pairs", "times"])
                part = batch.slice(place.start, place.stop - place.start)
                yield pa.RecordBatch.from_arrays([*(part[i] for i in passed), found], [*(f.name for f in others), output])

    at = df.columns.index(text)
    passed = [df.columns.index(f.name) for f in others]
    return df.mapInArrow(run, StructType([*others, StructField(output, StructType.fromDDL(kind))]))


def score_links(df: DataFrame, b_size: int, pairs: str = "pairs", times: str = "times") -> DataFrame:
    """Replaces `pairs` and `times` of each row by `n_best` and `count_sum`.

    A pair's count is the number of rows that hold it. `count_sum` adds it up over all links of a row;
    `n_best` is the number of links whose count no other pair of their A id exceeds in the whole table.
    Rows without pairs have zeros. `df` should be a stored table, since it is read several times.

    Pairs with more than 1/100,000 of all occurrences are fewer than 100,000. Tasks look them up in a
    broadcast table, and only the rest is shuffled, so no hot pair meets in one task.
    """
    spark = df.sparkSession
    path = f"{config.checkpoint_dir(spark)}/links-{uuid.uuid4().hex}"
    df.withColumn("_link_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    counts = rows.select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count("*").alias("n")) \
        .withColumn("a", F.floor(F.col("pair") / b_size)).checkpoint()
    tops = counts.groupBy("a").agg(F.max("n").alias("top"))
    judged = counts.join(tops, "a").select("pair", "n", (F.col("n") == F.col("top")).alias("best")).checkpoint()
    share = (judged.agg(F.sum("n")).first()[0] or 0) / HOT_PAIRS
    hot = judged.where(F.col("n") > share).orderBy("pair").toPandas()
    table = spark.sparkContext.broadcast((hot["pair"].to_numpy(np.int64), hot["n"].to_numpy(np.int64), hot["best"].to_numpy(np.int64)))

    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint,pairs:array<bigint>,times:array<int>>")
    def look_up(p: pa.Array, t: pa.Array) -> pa.Array:
        known, n, best = table.value
        start = np.append(0, np.cumsum(p.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64))
        pair, time = p.flatten().to_numpy(), t.flatten().to_numpy()
        at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
        hit = known[at] == pair if len(known) else np.zeros(len(pair), dtype=bool)
        sums = []
        for value in (best, n):
            total = np.append(0, np.where(hit, value[at] * time, 0).cumsum()) if len(known) else np.zeros(len(pair) + 1, dtype=np.int64)
            sums.append(pa.array(total[start[1:]] - total[start[:-1]]))
        rest = pa.array(np.append(0, (~hit).cumsum())[start], pa.int32())
        return pa.StructArray.from_arrays([*sums, *(pa.ListArray.from_arrays(rest, pa.array(x[~hit])) for x in (pair, time))],
                                          ["n_best", "count_sum", "pairs", "times"])

    looked = rows.select("_link_row", look_up(pairs, times).alias("s"))
    rare = looked.select("_link_row", F.explode(F.arrays_zip("s.pairs", "s.times")).alias("p")) \
        .select("_link_row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("t")).join(judged, "pair") \
        .select("_link_row", (F.col("best").cast("long") * F.col("t")).alias("n_best"), (F.col("n") * F.col("t")).alias("count_sum"))
    sums = looked.select("_link_row", "s.n_best", "s.count_sum").union(rare) \
        .groupBy("_link_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop(pairs, times).join(sums, "_link_row").drop("_link_row")


def token_links(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token, group and link counts of every document, with the digest of its groups."""
    from sentencepiece import SentencePieceProcessor

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    byte_path, piece_path = (os.path.join(folder, f) for f in (BYTE_FILE, PIECE_FILE))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    aligned = align(docs, byte_path, piece_path).select("doc_id", "alignment.*") \
        .withColumn("groups_sha256", F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))).drop("groups", "n_overlaps")
    return score_links(aligned, SentencePieceProcessor(model_file=piece_path).get_piece_size()) \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
