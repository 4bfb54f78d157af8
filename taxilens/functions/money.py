"""Arithmetic over the money columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_sum(columns) -> Column:
    """Left-to-right sum of the columns with null counted as 0; all null gives 0."""
    terms = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0.0)) for c in columns]
    return reduce(lambda a, b: a + b, terms)


def money_label(amount: Column) -> Column:
    """'$' and the amount rounded to the nearest cent, e.g. '$5.76'.

    The amount is first snapped to 9 decimals, so a mean that should be a
    half cent but carries summation noise (2.35499999... or 2.35500...01)
    always rounds half up, to '$2.36', whatever the order of summation.
    """
    return F.format_string("$%.2f", F.round(F.round(amount, 9), 2))
