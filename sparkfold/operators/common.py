"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` is a global aggregate, so its size is fixed at one row; it is
    broadcast and joined on a constant key.
    """
    left = df.withColumn("_one", F.lit(1))
    right = one_row.withColumn("_one", F.lit(1))
    return left.join(F.broadcast(right), on="_one", how="left").drop("_one")


def ceil_div(num: Column, den: Column) -> Column:
    """Integer ceiling of num / den for positive integers.

    The quotient of two integers below 2^52 is correctly rounded in double
    precision, so flooring it is exact.
    """
    return F.floor((num + den - F.lit(1)) / den).cast("long")


def round_half_up(x: Column) -> Column:
    """Round a double to the nearest integer, halves away from zero."""
    return F.round(x, 0).cast("long")
