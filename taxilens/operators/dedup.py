"""Duplicate detection and removal.

All of these aggregate on the duplicate key. The aggregation is partial on
the map side, so a group of copies holding a large share of all rows
collapses to one row per task before the shuffle. Where the first row of a
key is kept, only rows whose key may repeat are shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.operators.joins import hash_filter
from taxilens.schemas import data_columns


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keeps one copy of each distinct row (null equals null)."""
    return df.dropDuplicates(data_columns(df.schema))


def duplicate_report(df: DataFrame, copies_column: str = "extra_copies") -> DataFrame:
    """Each row occurring k >= 2 times, with k - 1 surplus copies."""
    cols = data_columns(df.schema)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__k"))
            .filter(F.col("__k") > 1)
            .select(*cols, (F.col("__k") - 1).alias(copies_column)))


def sign_free_key(df: DataFrame) -> list:
    """Grouping key under which a refund equals its charge: floating-point
    columns by absolute value, all other columns as they are."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return [F.abs(F.col(c)).alias(c) if c in doubles else F.col(c) for c in data_columns(df.schema)]


def first_per_key(df: DataFrame, key: list[Column], order: str) -> DataFrame:
    """The first row by `order` of each key (null equals null), data columns only.

    Keys are first counted by a hash, one number per row. The hashes that occur more than once go into
    a filter of bounded size. A row that the filter does not know has no partner and passes as it is.
    The others, few as a rule, are grouped by the key itself, so two keys that share a hash or a place
    in the filter stay apart. Their first row is picked with `min_by`, a partial aggregate, instead of
    a window, so a large group never has to sit in one task.
    """
    cols = data_columns(df.schema)
    hashed = df.withColumn("__hash", F.xxhash64(*key))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    known, may_repeat = hash_filter(repeated, "__hash")
    first = hashed.join(known, may_repeat, "left_semi") \
        .groupBy(*[k.alias(f"__key{i}") for i, k in enumerate(key)]) \
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("__kept"))
    return hashed.join(known, may_repeat, "left_anti").select(*cols) \
        .union(first.select(*[F.col("__kept")[c].alias(c) for c in cols]))


def drop_refund_mirrors(df: DataFrame, order: str) -> DataFrame:
    """Among rows equal up to the sign of their numbers, keeps the first by
    `order`, with its own signs.

    A charge and its refund do not cancel: whichever comes first stays, even
    the refund. Exact repeats share the key too, so they go as well.
    """
    return first_per_key(df, sign_free_key(df), order)


def drop_key_duplicates(df: DataFrame, keys, order: str | None = None) -> DataFrame:
    """Keeps one whole row per key (null equals null).

    With `order`, the kept row is the first by that column, so reruns keep
    the same rows (and everything fitted on them stays the same). Without
    it, which row is kept is left to the engine.
    """
    keys = list(keys)
    return df.dropDuplicates(keys) if order is None else first_per_key(df, [F.col(k) for k in keys], order)


def key_duplicate_count(df: DataFrame, keys) -> DataFrame:
    """total_rows, distinct_keys and duplicate_rows = total_rows - distinct_keys."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return (per_key.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
                        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"))
            .withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_keys")))
