"""Join helpers that broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.config import broadcast_max_rows

# Rows of a hash filter, 64 bits each: about 25 MB to broadcast when all are in use.
FILTER_WORDS = 1 << 20


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """`df` with a broadcast hint when it has at most `max_rows` rows.

    The row count is measured (one small job over the dimension), so the hint
    is never given to a side that grew; above the bound the join is left to a
    shuffle join, which adaptive execution can still split when skewed.
    """
    limit = broadcast_max_rows(df.sparkSession) if max_rows is None else max_rows
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def hash_filter(hashes: DataFrame, column: str) -> tuple[DataFrame, Column]:
    """A Bloom filter of 64-bit hashes as a table to broadcast, and the condition to join rows with it.

    Rows whose `column` holds one of `hashes` always match; others match now and then: about 1 in 100
    with 5 million hashes, more with more of them. The table never exceeds `FILTER_WORDS` rows, so
    it can be broadcast whatever the number of hashes.
    """
    value = F.col(column)
    word = value.bitwiseAND(F.lit(FILTER_WORDS - 1))
    # Three bits of the word, each chosen by six bits of the hash that the word's number leaves unused.
    first, second, third = (F.expr(f"shiftleft(1L, CAST(shiftright(`{column}`, {s}) & 63 AS INT))") for s in (24, 34, 44))
    mask = first.bitwiseOR(second).bitwiseOR(third)
    table = hashes.groupBy(word.alias("__word")).agg(F.bit_or(mask).alias("__bits"))
    return F.broadcast(table), (word == F.col("__word")) & (F.col("__bits").bitwiseAND(mask) == mask)


def exclude_rows(df: DataFrame, flagged: DataFrame, keys) -> DataFrame:
    """Rows of `df` whose key does not occur in `flagged` (null equal to null).

    A left anti join: the flagged side is broadcast when its size is
    bounded, else both sides are shuffled on the key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    side = bounded_broadcast(flagged.select(*[F.col(k).alias(f"__x{i}") for i, k in enumerate(keys)])
                             .distinct())
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(F.col(f"__x{i}"))
        cond = c if cond is None else cond & c
    return df.join(side, cond, "left_anti")
