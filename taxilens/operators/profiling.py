"""Table profiles. Each profile is a fixed number of aggregations over the
table, however many columns it covers: columns are aggregated side by side in
one pass, or stacked into (column_name, value) pairs and aggregated once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.operators.encoding import long_values, value_counts
from taxilens.schemas import data_columns


def _rows(frame: DataFrame, structs) -> DataFrame:
    return frame.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame) -> DataFrame:
    """(column_name, data_type, non_null_count, null_count, row_count) per column."""
    fields = [f for f in df.schema.fields if f.name in set(data_columns(df.schema))]
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f.name)).alias(f"__n{i}") for i, f in enumerate(fields)])
    rows = _rows(counts, [F.struct(
        F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
        F.col(f"__n{i}").cast("bigint").alias("non_null_count"),
        (F.col("__rows") - F.col(f"__n{i}")).cast("bigint").alias("null_count"),
        F.col("__rows").cast("bigint").alias("row_count")) for i, f in enumerate(fields)])
    return rows


def missing_percentage(df: DataFrame) -> DataFrame:
    """(column, percentage_missing): 100 x missing rows / all rows, missing
    meaning null, or the empty string in text columns; null for an empty table."""
    fields = [f for f in df.schema.fields if f.name in set(data_columns(df.schema))]

    def missing(f):
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.count_if(c.isNull() | (c == F.lit("")))
        return F.count_if(c.isNull())

    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[missing(f).alias(f"__m{i}") for i, f in enumerate(fields)])
    return _rows(counts, [F.struct(
        F.lit(f.name).alias("column"),
        F.try_divide(F.col(f"__m{i}") * F.lit(100.0), F.col("__rows")).cast("double")
        .alias("percentage_missing")) for i, f in enumerate(fields)])


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75 and max per column; exact,
    interpolated quartiles. A column without values has count 0, the rest null.

    The moments come from one aggregate over the table; the quartiles from
    `quantiles_by_column`, which never merges per-partition maps in one task.
    """
    from taxilens.operators.fitting import quantiles_by_column

    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [F.count(x).alias(f"__n{i}"), F.avg(x).alias(f"__mean{i}"),
                 F.stddev_samp(x).alias(f"__std{i}"), F.min(x).alias(f"__min{i}"),
                 F.max(x).alias(f"__max{i}")]
    stats = _rows(df.agg(*aggs), [F.struct(
        F.lit(c).alias("column_name"), F.lit(i).alias("__pos"),
        F.col(f"__n{i}").cast("bigint").alias("count"),
        F.col(f"__mean{i}").cast("double").alias("mean"),
        F.when(F.col(f"__n{i}") >= 2, F.col(f"__std{i}")).cast("double").alias("std"),
        F.col(f"__min{i}").cast("double").alias("min"),
        F.col(f"__max{i}").cast("double").alias("max")) for i, c in enumerate(columns)])
    quartiles = quantiles_by_column(df, columns, (0.25, 0.5, 0.75))
    q = F.col("quantiles")
    return stats.join(F.broadcast(quartiles), "column_name", "left").orderBy("__pos").select(
        "column_name", "count", "mean", "std", "min", q[0].cast("double").alias("p25"),
        q[1].cast("double").alias("p50"), q[2].cast("double").alias("p75"), "max")


def describe_categorical(df: DataFrame, columns) -> DataFrame:
    """count, unique, top and freq per text column over non-null values; the
    top value is the most frequent, a tie going to the smaller text."""
    counts = value_counts(df, columns)
    summary = counts.groupBy("column_name").agg(
        F.sum("trip_count").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by(F.col("value"), F.struct(-F.col("trip_count"), F.col("value"))).alias("top"),
        F.max("trip_count").cast("bigint").alias("freq"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                            "column_name string, __pos int")
    return (names.join(F.broadcast(summary), "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"), "top", "freq"))


def missingness_breakdown(df: DataFrame, pairs) -> DataFrame:
    """(missing_column, by_column, value, trip_count): among rows where the
    missing column is null, the frequency of each non-null value of the other
    column. All pairs in one scan and one aggregation."""
    items = F.array(*[F.when(F.col(m).isNull(), F.struct(
        F.lit(m).alias("missing_column"), F.lit(b).alias("by_column"),
        F.col(b).cast("string").alias("value"))) for m, b in pairs])
    stacked = df.select(F.explode(items).alias("__p")).filter(F.col("__p").isNotNull()) \
        .select("__p.*").filter(F.col("value").isNotNull())
    return stacked.groupBy("missing_column", "by_column", "value") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"))


def skewness_report(df: DataFrame, columns) -> DataFrame:
    """(column_name, skewness): bias-adjusted sample skewness
    sqrt(n(n-1))/(n-2) x m3/m2^1.5; null when n < 3, 0 for a constant column."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(F.col(c)).alias(f"__n{i}"), F.skewness(F.col(c)).alias(f"__g{i}"),
                 F.var_pop(F.col(c)).alias(f"__v{i}")]
    stats = df.agg(*aggs)

    def adjusted(i):
        n = F.col(f"__n{i}").cast("double")
        return (F.when(n < 3, F.lit(None).cast("double"))
                .when(F.col(f"__v{i}") == 0, F.lit(0.0))
                .otherwise(F.col(f"__g{i}") * F.sqrt(n * (n - 1)) / (n - 2)))

    return _rows(stats, [F.struct(F.lit(c).alias("column_name"), adjusted(i).alias("skewness"))
                         for i, c in enumerate(columns)])


def top_per_group(counts: DataFrame, group: str, metric: str, key: str, k: int) -> DataFrame:
    """The k rows with the largest metric within each group, ties by key.
    Meant for aggregated input, where groups are small."""
    w = Window.partitionBy(group).orderBy(F.col(metric).desc(), F.col(key).asc_nulls_last())
    return counts.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") <= k) \
        .drop("__rank")


def counts_by(df: DataFrame, column: str, name: str = "trip_count", drop_nulls: bool = True) -> DataFrame:
    """Frequency table of one column; nulls left out unless asked for."""
    base = df.filter(F.col(column).isNotNull()) if drop_nulls else df
    return base.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def partition_profile(df: DataFrame) -> DataFrame:
    """(partition_id, rows) for each non-empty partition: a skew check."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))




def table_shape(df: DataFrame) -> DataFrame:
    """(rows, columns) of a table, data columns only."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")) \
        .withColumn("columns", F.lit(len(data_columns(df.schema))).cast("int"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, null included."""
    return df.select(column).distinct()


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Exact number of distinct values, null counted as one value."""
    return df.agg(F.count_distinct(F.struct(F.col(column))).cast("bigint").alias("distinct_values"))


def column_cardinality(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, row_count, column_count, distinct_count) per data column.

    Distinct counts are exact; null counts as one value, and -0.0 equals 0.0. All columns are stacked
    and counted per value in one scan; a second aggregation adds up the values of each column.
    """
    fields = [f for f in df.schema.fields if f.name in set(data_columns(df.schema))]
    plain = df.select(*[(F.col(f.name) + 0.0).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
                        for f in fields])
    names = [f.name for f in fields]
    sizes = value_counts(plain, names, keep_nulls=True).groupBy("column_name") \
        .agg(F.sum("trip_count").alias("rows"), F.count(F.lit(1)).alias("values"))
    table = df.sparkSession.createDataFrame([(table_name, n) for n in names], "table_name string, column_name string")
    return table.join(F.broadcast(sizes), "column_name", "left").select(
        "table_name", "column_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(len(names)).alias("column_count"), F.coalesce("values", F.lit(0)).cast("bigint").alias("distinct_count"))
