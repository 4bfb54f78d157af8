"""Categorical encodings and the lookup tables that decode them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.config import vocabulary_max_values
from taxilens.functions.names import quoted
from taxilens.operators.joins import bounded_broadcast


def long_values(df: DataFrame, columns) -> DataFrame:
    """(column_name, value) for every row and named column: a stacked view
    that lets one aggregation serve all columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def value_counts(df: DataFrame, columns, keep_nulls: bool = False) -> DataFrame:
    """(column_name, value, trip_count) for every distinct value of each column,
    in one aggregation (partial on the map side)."""
    counts = long_values(df, columns).groupBy("column_name", "value") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"))
    return counts if keep_nulls else counts.filter(F.col("value").isNotNull())


def fit_vocabularies(df: DataFrame, columns, max_values: int | None = None) -> dict[str, list[str]]:
    """Sorted distinct non-null values per column, for encodings whose output
    columns depend on the data. Refuses vocabularies above `max_values`."""
    return vocabularies_from_counts(value_counts(df, columns), columns, max_values)


def vocabularies_from_counts(counts: DataFrame, columns, max_values: int | None = None) -> dict[str, list[str]]:
    """`fit_vocabularies` from an existing `value_counts` table, so one
    aggregation can serve several encodings."""
    limit = vocabulary_max_values(counts.sparkSession) if max_values is None else max_values
    rows = counts.filter(F.col("column_name").isin(*columns) & F.col("value").isNotNull()) \
        .select("column_name", "value").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"vocabulary of {list(columns)} exceeds {limit} values; "
                         f"declare the vocabulary or raise {limit}")
    vocab = {c: [] for c in columns}
    for r in rows:
        vocab[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in vocab.items()}


def one_hot_name(column: str, value: str) -> str:
    return f"{column}_{value}"


def one_hot(df: DataFrame, vocabularies: dict[str, list[str]]) -> DataFrame:
    """Replaces each encoded column by one boolean column per value, named
    `<column>_<value>` with the value verbatim. Flags follow the remaining
    columns, column by column in vocabulary order and values sorted; no level
    is dropped, a null sets every flag false, and a value outside the
    vocabulary sets none. A name already taken, letter case aside, gets the
    first free suffix `_2`, `_3` and so on."""
    keep = [F.col(quoted(c)) for c in df.columns if c not in vocabularies]
    taken = {c.lower() for c in df.columns}
    flags = []
    for c, values in vocabularies.items():
        for v in sorted(values):
            name, n = one_hot_name(c, v), 1
            while name.lower() in taken:
                n += 1
                name = f"{one_hot_name(c, v)}_{n}"
            taken.add(name.lower())
            flags.append(F.col(quoted(c)).eqNullSafe(F.lit(v)).alias(name))
    return df.select(*keep, *flags)


def sorted_codes(df: DataFrame, columns) -> DataFrame:
    """(column_name, original_value, imputed_value): each distinct non-null
    value of each column with its 0-based position in ascending code-point
    order, fitted per column. Ranking runs over distinct values only."""
    return sorted_codes_from_counts(value_counts(df, columns), columns)


def sorted_codes_from_counts(counts: DataFrame, columns) -> DataFrame:
    """`sorted_codes` from an existing `value_counts` table."""
    distinct = counts.filter(F.col("column_name").isin(*columns) & F.col("value").isNotNull()) \
        .select("column_name", F.col("value").alias("original_value"))
    ranked = rank_within_column(distinct, [F.col("original_value").asc()], "imputed_value")
    return ranked.select("column_name", "original_value", F.col("imputed_value").cast("int"))


def frequency_codes(df: DataFrame, columns) -> DataFrame:
    """(column_name, value, code, trip_count): values ranked by descending
    count, ties by ascending text, from 0.0; a null value, when present,
    gets the number of distinct non-null values."""
    counts = value_counts(df, columns, keep_nulls=True)
    order = [F.col("value").isNull().asc(), F.col("trip_count").desc(), F.col("value").asc()]
    ranked = rank_within_column(counts, order, "code")
    return ranked.select("column_name", "value", F.col("code").cast("double"), "trip_count")


def rank_within_column(table: DataFrame, order, name: str, window_max_rows: int | None = None) -> DataFrame:
    """Adds `name` = 0-based position of each row within its `column_name`,
    following `order`.

    A vocabulary table is small as a rule, and then one window per column
    ranks it. When the table is larger than `window_max_rows` (the
    vocabulary bound), no column may be ranked in a single task: the rows
    get a global gap-free index by (column_name, order) instead, and each
    column's first index is subtracted.
    """
    from taxilens.operators.rows import gap_free_index

    limit = vocabulary_max_values(table.sparkSession) if window_max_rows is None else window_max_rows
    if table.limit(limit + 1).count() <= limit:
        w = Window.partitionBy("column_name").orderBy(*order)
        return table.withColumn(name, (F.row_number().over(w) - 1).cast("long"))
    indexed = gap_free_index(table, [F.col("column_name").asc()] + list(order), "__g")
    starts = indexed.groupBy("column_name").agg(F.min("__g").alias("__start"))
    return indexed.join(F.broadcast(starts), "column_name") \
        .withColumn(name, F.col("__g") - F.col("__start")).drop("__g", "__start")


def apply_codes(df: DataFrame, codes: DataFrame, column: str, output: str,
                value_col: str = "value", code_col: str = "code",
                missing_code=None) -> DataFrame:
    """Adds `output` = the code of `column`'s value from a (value, code) table.

    Null matches a null value row; values absent from the table get
    `missing_code`. The code table is broadcast when its size is bounded.
    """
    table = codes.select(F.col(value_col).alias("__v"), F.col(code_col).alias("__c"))
    table = bounded_broadcast(table)
    joined = df.join(table, F.col(column).eqNullSafe(F.col("__v")), "left")
    code = F.col("__c") if missing_code is None else F.coalesce(F.col("__c"), F.lit(missing_code))
    return joined.withColumn(output, code).drop("__v", "__c")


def apply_frequency_codes(df: DataFrame, codes: DataFrame, columns, suffix: str = "_indexed") -> DataFrame:
    """Adds `<column>_indexed` for each column from `frequency_codes` output.
    A value unseen when fitting gets the same code as null.

    One small job counts the distinct values of every column; each column
    then joins its slice of the code table.
    """
    distinct = {r["column_name"]: r["n"] for r in codes.groupBy("column_name").agg(
        F.count("value").alias("n")).collect()}
    out = df
    for c in columns:
        per_column = codes.filter(F.col("column_name") == c)
        out = apply_codes(out, per_column, c, c + suffix, missing_code=float(distinct.get(c, 0)))
    return out


def wide_lookup(df: DataFrame, pairs) -> DataFrame:
    """Distinct combinations of (value, code) column pairs, computed and
    written by executors; it can grow with the product of the vocabularies."""
    cols = [c for pair in pairs for c in pair]
    return df.select(*cols).distinct()
