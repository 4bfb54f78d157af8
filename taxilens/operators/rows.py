"""Row deletion, conditional updates and ranked selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _mask(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Removes rows where `predicate` is true; a comparison meeting a null keeps the row."""
    return df.filter(~_mask(predicate))


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Sets columns on rows where `predicate` is true, in one projection.

    The predicate and every new value are computed from the row's values
    before any of them changes.
    """
    mask = _mask(predicate)
    return df.withColumns({name: F.when(mask, value).otherwise(F.col(name))
                           for name, value in assignments.items()})


def ranking_order(metric: str, keys, descending: bool = True) -> list[Column]:
    """Metric first (nulls last), then the keys ascending with nulls last."""
    first = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    return [first] + [F.col(k).asc_nulls_last() for k in keys]


def top_groups(grouped: DataFrame, metric: str, keys, k: int, descending: bool = True) -> DataFrame:
    """The k groups with the largest (or smallest) metric; ties by key.

    `orderBy` next to `limit` plans as a top-k (TakeOrderedAndProject):
    each task keeps k rows, so nothing is fully sorted.
    """
    if isinstance(keys, str):
        keys = [keys]
    return grouped.orderBy(*ranking_order(metric, keys, descending)).limit(k)


def extreme_group(grouped: DataFrame, metric: str, keys, descending: bool = True) -> DataFrame:
    """The single highest (or lowest) group."""
    return top_groups(grouped, metric, keys, 1, descending)


def gap_free_index(df: DataFrame, order, name: str = "index") -> DataFrame:
    """Adds `name` = 0..n-1 without gaps, following `order` (ascending).

    The rows are range-partitioned and sorted by `order`, then written to the
    reliable checkpoint folder so that partition contents are fixed. One
    small job counts rows per partition; the index is the partition's offset
    plus the row's position inside it. No step gathers rows in one task.
    """
    from taxilens import config

    spark = df.sparkSession
    config.checkpoint_dir(spark)
    order = [order] if isinstance(order, (str, Column)) else list(order)
    # A last key unique per row lets range partitioning split runs of equal
    # sort keys, so many equal rows never land in one partition.
    ordered = df.withColumn("__tie", F.monotonically_increasing_id()) \
        .orderBy(*order, "__tie").drop("__tie").checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("__pid"),
                            F.monotonically_increasing_id().alias("__mid"))
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["__pid"]):
        offsets.append((row["__pid"], running))
        running += row["__n"]
    table = spark.createDataFrame(offsets or [(0, 0)], "__pid int, __offset bigint")
    # monotonically_increasing_id puts the partition id in the upper 31 bits;
    # the offsets table has one row per partition, so it is broadcast.
    position = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return tagged.join(F.broadcast(table), "__pid", "inner") \
        .select((F.col("__offset") + position).cast("bigint").alias(name), *ordered.columns)


def position_index(df: DataFrame, scan: DataFrame, order: str, name: str = "index") -> DataFrame:
    """Adds `name` = 0..n-1 in stored order, without sorting or storing any row.

    `order` is the struct of file path and row position that `scan` captured from its files. `df` holds
    each row of `scan` once, with further columns at will. A row's number is its position in the file
    plus the rows of all files before it, so only one count per file is put in order.
    """
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = scan.groupBy(F.col(f"{order}.file").alias("__file")).agg(F.count("*").alias("__n")) \
        .select("__file", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row per file; joined by a shuffle, all rows of a file would meet in one task.
    return df.join(F.broadcast(offsets), df[order]["file"] == F.col("__file")) \
        .select((F.col("__offset") + df[order]["row"]).alias(name), *[df[c] for c in df.columns])
