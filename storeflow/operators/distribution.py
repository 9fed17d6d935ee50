"""Exact ranks and medians over tables of any size.

Both count the rows of each distinct value first, so a value held by a large
share of all rows is one row from then on. Running totals over range partitions
then give each value's place, without a task that sees a whole table or group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.operators.ordering import with_running_total


def _null_safe(left: DataFrame, right: DataFrame, columns: Sequence[str], prefix: str):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[prefix + c]) for c in columns], F.lit(True))


def with_number_below(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: how many rows have a smaller value of ``column``. NULL is the smallest.

    Equal values get equal numbers.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("__n"))
    below = with_running_total(counts, [column], "__n", name).select(F.col(column).alias(f"__{column}"), name)
    return df.join(below, _null_safe(df, below, [column], "__"), "left").drop(f"__{column}")


def exact_medians(df: DataFrame, group_by: Sequence[str], column: str, name: str = "median") -> DataFrame:
    """The exact median of ``column`` per group: of an even number of values, the mean of the middle two.

    NULL values are ignored, and groups without any other value have no row.
    NULL group keys form one group.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(*group_by, column).agg(F.count("*").alias("__n"))
    placed = with_running_total(counts, [*group_by, column], "__n", "__before")
    groups = placed.groupBy(*[F.col(g).alias(f"__g_{g}") for g in group_by]).agg(
        F.min("__before").alias("__start"), F.sum("__n").alias("__size"))
    values = placed.join(groups, _null_safe(placed, groups, group_by, "__g_"))

    def at(position):
        """The group's value at a position counted from 0."""
        here = position - (F.col("__before") - F.col("__start"))
        return F.max(F.when((here >= 0) & (here < F.col("__n")), F.col(column)))

    return values.groupBy(*group_by).agg(
        ((at(F.expr("(__size - 1) div 2")) + at(F.expr("__size div 2"))) / 2).alias(name))
