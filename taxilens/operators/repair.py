"""Consistency repairs of negative fares and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxilens.functions.money import row_sum
from taxilens.schemas import MONEY_COMPONENTS, TOTAL, data_columns, double_columns

# Payment types the repair rules treat as paid, spelled as the rules
# write them ('Credit Card' with a capital C, so 'Credit card' rows are not paid).
PAID_TYPES = ("Cash", "Credit Card")
NO_CHARGE = "No charge"
DISPUTE = "Dispute"


def negative_fare_changes(schema: StructType, paid_types=PAID_TYPES, fare: str = "fare_amount",
                          distance: str = "trip_distance", payment: str = "payment_type",
                          zeroed=MONEY_COMPONENTS + (TOTAL,)) -> tuple[Column, dict[str, Column]]:
    """The four rules for rows with a negative fare, as the rows to delete and the new values of the
    others. All are tested on the row's own values:

    * paid, zero distance: deleted;
    * paid, distance not zero (null counts as not zero): every floating-point
      column made absolute;
    * 'No charge', zero distance: `zeroed` amounts set to 0, null ones too;
    * 'Dispute', zero distance: deleted.
    """
    negative = F.coalesce(F.col(fare) < 0, F.lit(False))
    zero_distance = F.coalesce(F.col(distance) == 0, F.lit(False))
    paid = F.coalesce(F.col(payment).isin(*paid_types), F.lit(False))

    def is_type(name: str):
        return F.coalesce(F.col(payment) == name, F.lit(False))

    delete = negative & zero_distance & (paid | is_type(DISPUTE))
    flip = negative & paid & ~F.col(distance).eqNullSafe(0)
    zero = negative & zero_distance & is_type(NO_CHARGE)
    values = {c: F.when(flip, F.abs(F.col(c))).otherwise(F.col(c)) for c in double_columns(schema)}
    for c in zeroed:
        values[c] = F.when(zero, F.lit(0.0)).otherwise(values.get(c, F.col(c)))
    return delete, values


def repair_negative_fares(df: DataFrame, **options) -> DataFrame:
    """Applies `negative_fare_changes` in one filter and one projection."""
    delete, values = negative_fare_changes(df.schema, **options)
    return df.filter(~delete).withColumns(values)


def reconcile_total(df: DataFrame, parts=MONEY_COMPONENTS, total: str = TOTAL) -> DataFrame:
    """Raises the total to the sum of its parts when that sum is larger.

    Compared exactly; a null total stays null and no total is ever lowered.
    """
    s = row_sum(parts)
    return df.withColumn(total, F.when(s > F.col(total), s).otherwise(F.col(total)))


def recompute_total(df: DataFrame, parts=MONEY_COMPONENTS, total: str = TOTAL) -> DataFrame:
    """Sets the total to the sum of its parts (null parts count 0) on every row."""
    return df.withColumn(total, row_sum(parts))


def empty_column_flags(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, dropped): dropped is true when the column
    holds no non-null value. One aggregate over all columns."""
    cols = data_columns(df.schema)
    counts = df.agg(*[F.count(F.col(c)).alias(f"__n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                              (F.col(f"__n{i}") == 0).alias("dropped"))
                     for i, c in enumerate(cols)])
    return counts.select(F.inline(rows))


def find_empty_columns(df: DataFrame) -> list[str]:
    """Names of the columns that hold no value at all."""
    return [r["column_name"] for r in empty_column_flags(df, "t").collect() if r["dropped"]]


def drop_empty_columns(df: DataFrame, columns=None) -> DataFrame:
    """Drops the named columns, or, when none are named, those found empty."""
    columns = find_empty_columns(df) if columns is None else list(columns)
    return df.drop(*columns)
