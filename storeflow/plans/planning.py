"""Daily order backlog, and a forecast of the units that each product will need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeflow.functions.business import cast_money
from storeflow.plans import readers
from storeflow.plans.checks import NEWEST_ORDER_VERSIONS_SQL
from storeflow.sources import tables
from storeflow.sources.collections import read_table
from storeflow.sources.generate import day_calendar
from storeflow.workspace import run_folder

CLOSED_STATUSES = ["completed", "cancelled", "refunded"]
FORECAST_WEEKS = 4
HISTORY_WEEKS = 8


def backlog_by_day(docs: DataFrame) -> DataFrame:
    """Orders opened, closed and still open per calendar day, and what the open ones are worth.

    An order opens when it was first created and closes with its first closed
    status, but not before it opened. It counts with the amount of its newest
    version. Rows without an order id or creation time are left out, and repeated
    rows change nothing. All versions of an order are reduced to one row, and
    orders to one row per day, before running totals are taken over the days.
    """
    closing = F.lower(F.trim("status")).isin(CLOSED_STATUSES) & F.col("created_at").isNotNull()
    orders = docs.where("order_id is not null").groupBy("order_id").agg(
        F.min("created_at").alias("opened"),
        F.min(F.when(closing, F.coalesce("updated_at", "created_at"))).alias("closed"),
        F.max_by(cast_money("total_amount"), F.struct("updated_at", "_extracted_at", "_id")).alias("amount")
    ).where("opened is not null").withColumn("amount", F.coalesce("amount", F.lit(0)))

    def event(time, opened: int, closed: int, sign: int):
        return F.struct(F.to_date(time).alias("day"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"),
                        (F.col("amount") * F.lit(sign)).alias("amount"))

    left = F.when(F.col("closed").isNotNull(), F.greatest("opened", "closed"))
    changes = (orders.select(F.explode(F.array(event("opened", 1, 0, 1), event(left, 0, 1, -1))).alias("x")).select("x.*")
               .where("day is not null").groupBy("day")
               .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.sum("amount").alias("amount")))
    days = day_calendar(changes.agg(F.min("day").alias("start"), F.date_add(F.max("day"), 1).alias("end")), "start", "end", "day")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, "day", "left").fillna(0, ["opened", "closed"]).select(
        "day", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_orders"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(22,2)").alias("open_amount"))


def order_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backlog of all landed orders."""
    return backlog_by_day(readers.order_docs(spark, data_dir))


ORDER_BACKLOG_BY_DAY_SQL = """
WITH o AS (
  SELECT order_id, min(created_at) AS opened,
         min(CASE WHEN lower(trim(status)) IN ('completed', 'cancelled', 'refunded') THEN coalesce(updated_at, created_at) END) AS closed
  FROM order_docs WHERE order_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1),
x AS (
  SELECT CAST(opened AS DATE) AS od, CASE WHEN closed IS NOT NULL THEN CAST(greatest(opened, closed) AS DATE) END AS cd,
         coalesce(CAST(CAST(n.total_amount AS VARCHAR) AS DECIMAL(12,2)), 0) AS amount
  FROM o JOIN (""" + NEWEST_ORDER_VERSIONS_SQL + """) n USING (order_id)),
d AS (SELECT CAST(unnest(generate_series(min(od), greatest(max(od), max(cd)), INTERVAL 1 DAY)) AS DATE) AS day FROM x)
SELECT day, count(*) FILTER (WHERE od = day) AS opened, count(*) FILTER (WHERE cd = day) AS closed,
       count(*) FILTER (WHERE od <= day AND (cd IS NULL OR cd > day)) AS open_orders,
       CAST(coalesce(sum(amount) FILTER (WHERE od <= day AND (cd IS NULL OR cd > day)), 0) AS DECIMAL(22,2)) AS open_amount
FROM d, x GROUP BY day
"""


def weekly_units(orders: DataFrame) -> DataFrame:
    """Units ordered per product and week (its Monday); entries without quantity or time are left out."""
    return (orders.select(F.to_date(F.date_trunc("week", "created_at")).alias("week_start"), F.explode("items").alias("item"))
            .where("week_start is not null and item.qty is not null and item.product_id is not null")
            .groupBy(F.col("item.product_id").alias("product_id"), "week_start").agg(F.sum("item.qty").alias("units")))


def forecast_units(weekly: DataFrame, products: DataFrame, first_week: dt.date, weeks: int = FORECAST_WEEKS,
                   history_weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Forecast each product's units for ``weeks`` weeks from the Monday ``first_week`` on.

    The forecast is the product's mean over the ``history_weeks`` weeks before, quiet
    weeks included; where sales began later than that, over the weeks since. Nothing
    from ``first_week`` on is used. A product without sales gets 0.
    """
    before = weekly.where(F.col("week_start").between(
        first_week - dt.timedelta(weeks=history_weeks), first_week - dt.timedelta(days=1)))
    began = weekly.agg(F.min("week_start")).first()[0] or first_week
    known = max(1, min(history_weeks, (first_week - began).days // 7))
    means = before.groupBy("product_id").agg((F.sum("units") / F.lit(known)).alias("mean"))
    ahead = F.array(*[F.lit(first_week + dt.timedelta(weeks=i)) for i in range(weeks)])
    return (products.where("product_id is not null").select("product_id").distinct().join(means, "product_id", "left")
            .select("product_id", F.explode(ahead).alias("week_start"),
                    F.greatest(F.coalesce("mean", F.lit(0.0)), F.lit(0.0)).alias("forecast_units")))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast for the four weeks after the last whole one, and return the
    forecast of the last four whole weeks beside what was really ordered."""
    orders = readers.newest_order_versions(readers.order_docs(spark, data_dir))
    products = read_table(spark, data_dir, "products")
    root = run_folder(spark, "forecast")
    tables.publish_table(weekly_units(orders), root, "weekly_units")
    weekly = tables.read_published(spark, root, "weekly_units")
    sold = orders.where(F.exists("items", lambda item: item.qty.isNotNull()))
    latest = sold.agg(F.to_date(F.max("created_at"))).first()[0] or dt.date(1970, 1, 4)
    next_week = latest + dt.timedelta(days=1) - dt.timedelta(days=(latest.weekday() + 1) % 7)
    tables.publish_table(forecast_units(weekly, products, next_week), root, "next_weeks")
    past = forecast_units(weekly, products, next_week - dt.timedelta(weeks=FORECAST_WEEKS))
    return past.join(weekly, ["product_id", "week_start"], "left").select(
        "product_id", "week_start", "forecast_units", F.coalesce("units", F.lit(0)).cast("long").alias("actual_units"))
