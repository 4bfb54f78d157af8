"""Unigram token counts: pre-tokens in sorted order share the forward scores of their prefixes."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE = "piece_bpe_32k.model"
MARK = "▁"
CACHE_WORDS = 500_000


def piece_scores(path: str) -> dict[str, float]:
    """Log-probabilities of a vocabulary stored in order of frequency, by Zipf's law."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    norm = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    return {p: -math.log(i + 1) - norm for i, p in enumerate(pieces)}


def count_words(words: Iterable[str], scores: dict[str, float], longest: int, fallback: float) -> dict[str, int]:
    """Tokens of the best segmentation of each distinct word.

    Walks the words' trie depth first: of a sorted list, each word keeps the forward states of
    the prefix it shares with the one before. A state is the best score and, between equal
    scores, the fewest tokens. A character without a piece costs one token per UTF-8 byte.
    """
    out, path, before = {}, [(0.0, 0)], ""
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix((before, word)))
        del path[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            score, n = path[end - 1]
            best = (score + size * fallback, n - size) if word[end - 1] not in scores else (-math.inf, 0)
            for start in range(max(0, end - longest), end):
                piece = scores.get(word[start:end])
                if piece is not None:
                    score, n = path[start]
                    best = max(best, (score + piece, n - 1))
            path.append(best)
        out[word] = -path[-1][1]
        before = word
    return out


def with_counts(df: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Adds `_n_tokens` for whole texts; 0 for null and empty ones. Nothing is shuffled."""
    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = piece_scores(path)
        longest, fallback = max(map(len, scores)), min(scores.values()) - 10
        known: dict[str, int] = {}
        for batch in batches:
            out = []
            for at in range(0, len(batch), 500):
                texts = [(x or "").split() for x in batch.iloc[at:at + 500]]
                if len(known) > CACHE_WORDS:
                    known.clear()
                fresh = {w for x in texts for w in x} - known.keys()
                known.update((w[1:], n) for w, n in count_words((MARK + w for w in fresh), scores, longest, fallback).items())
                out += [sum(map(known.__getitem__, x)) for x in texts]
            yield pd.Series(out, dtype="int64")

    return df.withColumn("_n_tokens", run(F.col(text)))


def token_counts(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with the number of unigram tokens of its text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], FILE)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_counts(docs, path).select("doc_id", F.col("_n_tokens").alias("n_tokens"))
