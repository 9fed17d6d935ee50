"""Global row numbers and neighbour rows without funnelling a table through one task.

``row_number()`` over a window without partitioning moves every row to a
single task. Here the table is range-partitioned and sorted instead; each
partition's row count gives the offset of its first row (a table with one
row per partition), and a row's number is that offset plus its position
inside the partition. The numbering follows the sort order, so it does not
depend on how the input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow.workspace import cut_lineage

_LOW_BITS = (1 << 33) - 1


def with_row_index(df: DataFrame, order_by: Sequence[str], name: str = "row_index",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0-based position of each row in ``order_by`` order.

    Give a total order (a unique tie-breaker last) for a repeatable result.
    The numbered table is checkpointed so that a retried task cannot see
    different positions.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *order_by).sortWithinPartitions(*order_by)
    tagged = cut_lineage(ranged.withColumn("__mono", F.monotonically_increasing_id()))
    part = (F.col("__mono") / F.lit(1 << 33)).cast("long")
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    offsets = F.broadcast(offsets.fillna(0, ["__offset"]))
    local = F.col("__mono").bitwiseAND(F.lit(_LOW_BITS))
    return (tagged.withColumn("__part", part).join(offsets, "__part")
            .withColumn(name, F.col("__offset") + local)
            .drop("__mono", "__part", "__offset"))


def with_neighbours(df: DataFrame, partition_by: Sequence[str], order_by: Sequence,
                    previous: dict[str, str] | None = None, following: dict[str, str] | None = None,
                    has_next: str | None = None, partitions: int | None = None) -> DataFrame:
    """Previous and next rows' values within each group, without one task per group.

    ``order_by`` holds sort expressions (Columns such as
    ``F.col("x").asc_nulls_last()``) that, after the group columns, order
    every row of a group totally. ``previous`` maps output names to columns
    taken from the row before, ``following`` to columns of the row after;
    ``has_next`` names a flag set when a following row exists.

    The table is range-partitioned on (group, order), so a group larger than
    a task spreads over several partitions and each partition is sorted
    once. Inside a partition, ``lag``/``lead`` run per (partition, group).
    The rows at partition edges take their neighbour from the last (or
    first) row of the nearest non-empty partition before (or after) it, read
    from a table with one row per partition that is broadcast. The
    range-partitioned rows are checkpointed once so that every branch sees
    the same partition numbers, also after a retried task.
    """
    previous = previous or {}
    following = following or {}
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(g) for g in partition_by]
    ranged = df.repartitionByRange(partitions, *[g.asc_nulls_first() for g in groups], *order_by)
    # Spark seeds its range sampling per execution, so the partition numbers are
    # fixed once by a checkpoint that both the rows and the edge table read.
    tagged = cut_lineage(ranged.withColumn("__part", F.spark_partition_id()))
    w = Window.partitionBy("__part", *partition_by).orderBy(*order_by)
    cols = sorted(set(previous.values()) | set(following.values()))
    inner = tagged.select(
        "*",
        *[F.lag(F.col(src)).over(w).alias(f"__p_{out}") for out, src in previous.items()],
        *[F.lead(F.col(src)).over(w).alias(f"__n_{out}") for out, src in following.items()],
        F.lag(F.lit(1)).over(w).isNull().alias("__first_in_part"),
        F.lead(F.lit(1)).over(w).isNull().alias("__last_in_part"))
    group_key = F.struct(*groups) if groups else F.lit(0)
    payload = F.struct(group_key.alias("g"), *[F.col(c).alias(f"v_{c}") for c in cols])
    firsts = (inner.filter("__first_in_part").groupBy("__part")
              .agg(F.min_by(payload, group_key).alias("first")))
    lasts = (inner.filter("__last_in_part").groupBy("__part")
             .agg(F.max_by(payload, group_key).alias("last")))
    parts = Window.orderBy("__part")
    edges = firsts.join(lasts, "__part").select(
        "__part", F.col("first.g").alias("__first_g"), F.col("last.g").alias("__last_g"),
        F.lag("last").over(parts).alias("__prev_last"),
        F.lead("first").over(parts).alias("__next_first"))
    joined = inner.join(F.broadcast(edges), "__part")
    here = group_key
    from_prev = (F.col("__first_in_part") & here.eqNullSafe(F.col("__first_g"))
                 & here.eqNullSafe(F.col("__prev_last.g")))
    from_next = (F.col("__last_in_part") & here.eqNullSafe(F.col("__last_g"))
                 & here.eqNullSafe(F.col("__next_first.g")))
    out = [F.col(f"`{c}`") for c in df.columns]
    for name, src in previous.items():
        out.append(F.when(from_prev, F.col(f"__prev_last.v_{src}"))
                   .otherwise(F.col(f"__p_{name}")).alias(name))
    for name, src in following.items():
        out.append(F.when(from_next, F.col(f"__next_first.v_{src}"))
                   .otherwise(F.col(f"__n_{name}")).alias(name))
    if has_next:
        out.append((~F.col("__last_in_part") | from_next).alias(has_next))
    return joined.select(*out)


def with_running_total(df: DataFrame, order_by: Sequence[str], amount: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows before this one in ``order_by`` order.

    NULLs sort first. Each range partition is summed on its own, and a table with
    one row per partition gives what lies before it. Give a total order for a
    repeatable result.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = cut_lineage(df.repartitionByRange(partitions, *order_by).withColumn("__part", F.spark_partition_id()))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("__part").agg(F.sum(amount).alias("__sum")).select(
        "__part", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.withColumn(name, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(F.broadcast(offsets), "__part").withColumn(name, F.col(name) + F.col("__offset"))
            .drop("__part", "__offset"))
