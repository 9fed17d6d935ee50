"""Point-in-time lookup: the period that was valid on a given day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_period_on(rows: DataFrame, periods: DataFrame, key: str, day: str, valid_from: str, valid_to: str,
                   tie_breaker: str, columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` of the period of the same ``key`` that covers each row's ``day``.

    A period covers the days from ``valid_from`` up to, but not including,
    ``valid_to``; a NULL end means that it is still open, and without a start it
    covers nothing. Of several periods the one that started last counts, then the
    one with the greatest ``tie_breaker``. Rows without a period, key or day stay,
    with NULLs.

    Only the distinct pairs of key and day look for a period, month by month, so a
    key that holds a large share of all rows has at most one pair per day, and all
    joins are on equal keys.
    """
    days = rows.select(F.col(key).alias("__key"), F.col(day).alias("__day")).where(
        "__key is not null and __day is not null").distinct().withColumn("__month", F.trunc("__day", "month"))
    first, last = days.agg(F.min("__month"), F.max("__day")).first()
    # Days beyond the rows' own span need no month.
    begin = F.greatest(F.trunc(valid_from, "month"), F.lit(first))
    end = F.least(F.coalesce(F.date_sub(valid_to, 1), F.lit(last)), F.lit(last))
    by_month = periods.where(F.col(valid_from).isNotNull() & (begin <= end)).select(
        F.col(key).alias("__key"), F.col(valid_from).alias("__from"), F.col(valid_to).alias("__to"),
        F.struct(valid_from, tie_breaker).alias("__order"), F.struct(*columns).alias("__period"),
        F.explode(F.sequence(begin, end, F.expr("interval 1 month"))).alias("__month"))
    found = (
        days.join(by_month, ["__key", "__month"])
        .where("__from <= __day and (__to is null or __day < __to)")
        .groupBy("__key", "__day").agg(F.max_by("__period", "__order").alias("__period")))
    return (rows.join(found, (rows[key] == found["__key"]) & (rows[day] == found["__day"]), "left")
            .select(*[rows[c] for c in rows.columns], *[F.col(f"__period.{c}").alias(c) for c in columns]))
