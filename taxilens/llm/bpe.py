"""BPE encoding and decoding of whole texts; long runs without white space are encoded as a tree of pieces."""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.text import WORDS, portions

LEAF_CHARS = 10_000
CACHE_WORDS = 400_000
CACHE_CHARS = 20_000_000
FILE = "word_bpe_49k.json"
THREADS = "TOKENIZERS_PARALLELISM"
WORD_END = "</w>"


def load(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Coder:
    """A tokenizer with word ends, and the words it has encoded so far."""

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith(WORD_END) for i in range(self.tokenizer.get_vocab_size())])
        self.known: dict[str, tuple[int, bytes, str]] = {}
        self.kept = 0

    def _pieces(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and end offsets of the tokens of each text, encoded in parallel."""
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [(np.array(x.ids, dtype=np.int64), np.array([e for _, e in x.offsets], dtype=np.int64)) for x in found]

    def _join(self, text: str, at: int, left: tuple, right: tuple) -> tuple:
        """Joins the tokens of text[:at] and text[at:].

        The window around the join doubles until it shares a word end with each half, at least a few
        letters away from where a text was cut. Splitting into words starts afresh at such an end, so
        the left half is right before the first, the window between them and the right half after.
        """
        width = 64
        while True:
            a, b = max(0, at - width), min(len(text), at + width)
            ids, stops = self._pieces([text[a:b]])[0]
            stops = stops + a
            word = stops[self.ends[ids]]
            p, q = 0, len(text)
            if a > 0:
                both = np.intersect1d(left[1][self.ends[left[0]]], word)
                p = max(both[both < at - 4], default=None)
            if b < len(text):
                both = np.intersect1d(right[1][self.ends[right[0]]], word)
                q = min(both[(both > at) & (both < b - 4)], default=None)
            if p is not None and q is not None:
                i, j, k, m = (np.searchsorted(s, x, side="right") for s, x in ((left[1], p), (stops, p), (stops, q), (right[1], q)))
                i, j = (i, j) if a > 0 else (0, 0)
                return tuple(np.concatenate(x) for x in ((left[0][:i], ids[j:k], right[0][m:]), (left[1][:i], stops[j:k], right[1][m:])))
            width *= 2

    def encode(self, text: str, leaf: int = LEAF_CHARS) -> np.ndarray:
        """Token ids of the whole text, equal to one call of the tokenizer."""
        os.environ[THREADS] = "true"
        edges = list(range(0, len(text), leaf)) or [0]
        parts = self._pieces([text[a:a + leaf] for a in edges])
        while len(parts) > 1:
            stops = [*edges[2::2], len(text)]
            joined = []
            for i in range(0, len(parts) - 1, 2):
                start, mid, stop = edges[i], edges[i + 1], stops[i // 2]
                joined.append(self._join(text[start:stop], mid - start, parts[i], (parts[i + 1][0], parts[i + 1][1] + mid - start)))
            parts, edges = joined + parts[len(joined) * 2:], edges[::2]
        return parts[0][0]

    def words(self, texts: list[str]) -> list[list[tuple[int, bytes, str]]]:
        """Number of tokens, ids as little-endian 32-bit integers and decoded text of each word of each text.

        No token of such a vocabulary crosses white space, so every distinct word is encoded once.
        """
        if len(self.known) > CACHE_WORDS or self.kept > CACHE_CHARS:
            self.known, self.kept = {}, 0
        split = [re.findall(WORDS, x) for x in texts]
        fresh = list(set(filterfalse(self.known.__contains__, chain.from_iterable(split))))
        short = [w for w in fresh if len(w) <= LEAF_CHARS]
        os.environ[THREADS] = "false"  # every core has a task of its own already
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(short, add_special_tokens=False)]
        long = [w for w in fresh if len(w) > LEAF_CHARS]
        ids += [self.encode(w).tolist() for w in long]
        decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        self.known.update((w, (len(x), np.array(x, dtype="<u4").tobytes(), y)) for w, x, y in zip(short + long, ids, decoded, strict=True))
        self.kept += sum(map(len, fresh))
        return [list(map(self.known.__getitem__, x)) for x in split]


@functools.lru_cache(maxsize=1)
def coder(path: str) -> Coder:
    """One coder for the life of a worker, so that later tasks know the words of earlier ones."""
    return Coder(path)


def with_tokens(df: DataFrame, path: str, text: str = "text", ids: bool = True) -> DataFrame:
    """Adds `_bpe`: the ids (unless `ids` is false), their number and digest, and the digest
    of the decoded text. A null text is encoded as the empty one."""
    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * ids

    @F.pandas_udf(kind)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = coder(path)
        for batch in batches:
            rows = []
            for place in portions(batch):
                for words in known.words([x or "" for x in batch.iloc[place]]):
                    data = b"".join([w[1] for w in words])
                    # Decoding puts a space between any two tokens.
                    decoded = " ".join([w[2] for w in words if w[0]])
                    rows.append((len(data) // 4, hashlib.sha256(data).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(),
                                 *([np.frombuffer(data, dtype="<u4").astype(np.int32)] if ids else [])))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * ids])

    return df.withColumn("_bpe", run(F.col(text)))


def bpe_round_trip(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], FILE)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_tokens(docs, path, ids=False).select("doc_id", "_bpe.*")
