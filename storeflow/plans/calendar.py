"""Calendar-based jobs: the order-day calendar and daily revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.plans import readers
from storeflow.plans.core import STAGED_ORDERS_SQL
from storeflow.sources.generate import day_calendar


def _order_day_bounds(orders: DataFrame, column: str) -> DataFrame:
    day = F.to_date(F.col(column))
    return orders.agg(F.min(day).alias("start"), F.date_add(F.max(day), 1).alias("end"))


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first to the last order creation day, days without
    orders included."""
    docs = readers.order_docs(spark, data_dir)
    return day_calendar(_order_day_bounds(docs, "created_at"), "start", "end", "date_day")


ORDER_CALENDAR_SQL = """
SELECT CAST(d AS DATE) AS date_day
FROM (SELECT min(CAST(created_at AS DATE)) AS s, max(CAST(created_at AS DATE)) AS e
      FROM order_docs) b,
     LATERAL (SELECT unnest(generate_series(b.s, b.e, INTERVAL 1 DAY)) AS d)
WHERE b.s IS NOT NULL
"""


def daily_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows and completed revenue for every day of the order period.

    Orders are aggregated per day first (partial aggregation), then the
    per-day totals, one row per day, are joined to the calendar.
    """
    stg = readers.staged_orders(spark, data_dir).select(
        "order_status", "total_amount", F.to_date("order_created_at").alias("order_date"))
    stg = stg.filter(F.col("order_date").isNotNull())
    daily = stg.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum(F.when(F.col("order_status") == F.lit("completed"), F.col("total_amount")))
        .alias("completed_revenue"))
    bounds = daily.agg(F.min("order_date").alias("start"),
                       F.date_add(F.max("order_date"), 1).alias("end"))
    days = day_calendar(bounds, "start", "end", "order_date")
    return days.join(daily, "order_date", "left").select(
        "order_date",
        F.coalesce(F.col("order_rows"), F.lit(0).cast("bigint")).alias("order_rows"),
        F.coalesce(F.col("completed_revenue"), F.lit(0)).cast("decimal(22,2)")
        .alias("completed_revenue"))


DAILY_ORDER_REVENUE_SQL = "WITH o AS (" + STAGED_ORDERS_SQL + ")" + """
, d AS (SELECT CAST(order_created_at AS DATE) AS order_date, COUNT(*) AS order_rows,
               SUM(CASE WHEN order_status = 'completed' THEN total_amount END) AS rev
        FROM o WHERE order_created_at IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(x AS DATE) AS order_date
      FROM (SELECT min(order_date) AS s, max(order_date) AS e FROM d) b,
           LATERAL (SELECT unnest(generate_series(b.s, b.e, INTERVAL 1 DAY)) AS x)
      WHERE b.s IS NOT NULL)
SELECT c.order_date, COALESCE(d.order_rows, 0) AS order_rows,
       CAST(COALESCE(d.rev, 0) AS DECIMAL(22,2)) AS completed_revenue
FROM c LEFT JOIN d ON c.order_date = d.order_date
"""
