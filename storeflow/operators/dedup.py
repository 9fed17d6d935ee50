"""Keep the first whole row per key.

Planned as ``row_number() = 1`` over a window, which Spark turns into a
partial top-1 per key before the shuffle (``WindowGroupLimit``) and a final
one after it. A key that holds a third of the table is therefore reduced to
one row per input partition before any data moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, partition_by: Sequence[str | Column],
                order_by: Sequence[Column]) -> DataFrame:
    """One row per ``partition_by`` key: the first in ``order_by`` order.

    NULL keys form one group. Give a total order (a unique tie-breaker last)
    for a repeatable choice.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    rn = "__row_number"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)
