"""Missing-value imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.operators.fitting import fit_quantiles

# Pickup-hour bands and the extra charged in them: (first hour, last hour, extra).
EXTRA_BY_HOUR = ((16, 19, 1.0), (20, 23, 0.5))
# Amounts subtracted from the total to recover a missing extra, as the
# cleaning rules compute it (fare and MTA tax are not subtracted).
EXTRA_RESIDUAL_SUBTRACT = ("improvement_surcharge", "tolls_amount", "tip_amount")


def fit_median(df: DataFrame, column: str):
    """Exact median of the non-null values (mean of the two middle ones),
    from counts per distinct value."""
    found = fit_quantiles(df, [column], [0.5])[column]
    return None if found is None else found[0]


def fit_mode(df: DataFrame, column: str):
    """Most frequent non-null value; a tie goes to the smallest.

    Rows are counted per value with partial aggregation; only the counted
    values are ranked, as a top-1 that keeps one row per task.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    top = counts.orderBy(F.col("__n").desc(), F.col(column).asc()).limit(1).collect()
    return top[0][column] if top else None


def fill_with(df: DataFrame, values: dict) -> DataFrame:
    """Replaces nulls of each named column by its fitted value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()
                           if v is not None})


def extra_from_hour_or_residual(extra: Column, hour: Column, total: Column, subtract,
                                bands=EXTRA_BY_HOUR) -> Column:
    """Fill for a missing extra: the band's value for its pickup hour, else the
    total minus `subtract` (null if any of them is null). With an unknown
    pickup hour it stays null."""
    fill = None
    for first, last, value in bands:
        cond = hour.between(first, last)
        fill = F.when(cond, F.lit(value)) if fill is None else fill.when(cond, F.lit(value))
    residual = total
    for c in subtract:
        residual = residual - F.col(c)
    fill = fill.when(hour.isNotNull(), residual) if fill is not None else residual
    return F.coalesce(extra, fill)


def fit_green_imputation(df: DataFrame, passengers: str = "passenger_count",
                         payment: str = "payment_type") -> dict:
    """Median passenger count and modal payment type."""
    return {passengers: fit_median(df, passengers), payment: fit_mode(df, payment)}


def green_fills(fitted: dict, hour: Column, passengers: str = "passenger_count", payment: str = "payment_type",
                extra: str = "extra", total: str = "total_amount", subtract=EXTRA_RESIDUAL_SUBTRACT) -> dict[str, Column]:
    """The filled columns: passengers by median, extra by hour or residual, payment type by mode.
    Where nothing was fitted, nulls stay."""
    filled = {c: F.coalesce(F.col(c), F.lit(fitted[c])) for c in (passengers, payment) if fitted.get(c) is not None}
    return {extra: extra_from_hour_or_residual(F.col(extra), hour, F.col(total), subtract)} | filled


def impute_green(df: DataFrame, fitted: dict, hour: Column, **columns) -> DataFrame:
    """Applies `green_fills` in one projection."""
    return df.withColumns(green_fills(fitted, hour, **columns))


def impute_constants(df: DataFrame, values: dict) -> DataFrame:
    """Fills nulls with fixed values; empty strings and other values stay."""
    return df.fillna(values)


def coordinates_sentinel(column: Column, sentinel: float = -1.0) -> Column:
    """A null coordinate pair becomes (sentinel, sentinel)."""
    return F.coalesce(column, F.struct(F.lit(sentinel).alias("latitude"),
                                       F.lit(sentinel).alias("longitude")))
