"""Customers over time: segment at each purchase, RFM scores, retention and how long orders take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeflow.functions.business import cast_money, hours_between
from storeflow.operators.distribution import exact_medians, with_number_below
from storeflow.operators.periods import with_period_on
from storeflow.plans import readers
from storeflow.plans.checks import NEWEST_ORDER_VERSIONS_SQL
from storeflow.sources.collections import read_table
from storeflow.workspace import cut_lineage


def _latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.newest_order_versions(readers.order_docs(spark, data_dir))


def segment_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment each customer belonged to on the day of each order (newest versions)."""
    orders = _latest_orders(spark, data_dir).select(
        "order_id", "customer_id", "created_at", F.to_date("created_at").alias("order_day"))
    history = read_table(spark, data_dir, "segment_history")
    return with_period_on(orders, history, "customer_id", "order_day", "valid_from", "valid_to", "period_id",
                          ["period_id", "segment"]).drop("order_day")


SEGMENT_AT_PURCHASE_SQL = """
WITH l AS (""" + NEWEST_ORDER_VERSIONS_SQL + """),
j AS (SELECT l.order_id, l.customer_id, l.created_at, h.period_id, h.segment,
             row_number() OVER (PARTITION BY l.order_id
                                ORDER BY h.valid_from DESC NULLS LAST, h.period_id DESC NULLS LAST) AS rn
      FROM l LEFT JOIN segment_history h
        ON h.customer_id = l.customer_id AND h.valid_from <= CAST(l.created_at AS DATE)
       AND (h.valid_to IS NULL OR CAST(l.created_at AS DATE) < h.valid_to))
SELECT order_id, customer_id, created_at, period_id, segment FROM j WHERE rn = 1
"""

# Scores go from 1 to this number.
SCORES = 5


def score_customers(orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary score of each customer in ``orders``
    (``customer_id``, ``created_at`` and ``total_amount`` of completed orders).

    A score is 1 plus the share of customers with a strictly worse value, in
    fifths, so equal values always score the same. No last order is the worst.
    """
    customers = cut_lineage(orders.where("customer_id is not null").groupBy("customer_id").agg(
        F.max("created_at").alias("last_order_at"), F.count("*").alias("orders"),
        F.coalesce(F.sum(cast_money("total_amount")), F.lit(0)).cast("decimal(22,2)").alias("revenue")))
    n = max(customers.count(), 1)
    scored = customers
    for column in ("last_order_at", "orders", "revenue"):
        scored = with_number_below(scored, column, f"below_{column}")
    return scored.select(*customers.columns, *[
        F.expr(f"int(1 + {SCORES} * below_{column} div {n})").alias(name) for column, name in (
            ("last_order_at", "recency_score"), ("orders", "frequency_score"), ("revenue", "monetary_score"))])


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores of all customers with a completed order (newest versions)."""
    return score_customers(_latest_orders(spark, data_dir).where("status = 'completed'"))


RFM_SCORES_SQL = """
WITH c AS (SELECT customer_id, max(created_at) AS last_order_at, count(*) AS orders,
                  CAST(coalesce(sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS revenue
           FROM (""" + NEWEST_ORDER_VERSIONS_SQL + """)
           WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at NULLS FIRST) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INT) AS monetary_score
FROM c
"""


def retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month.

    Each customer is reduced to the set of months with an order, which combines
    before the shuffle, so a customer with very many orders costs no more than others.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    customers = _latest_orders(spark, data_dir).where("customer_id is not null and created_at is not null").groupBy(
        "customer_id").agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("months"))
    active = customers.select("cohort_month", F.explode("months").alias("month")).select(
        "cohort_month", F.expr("(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)")
        .alias("months_since"))
    counts = active.groupBy("cohort_month", "months_since").agg(F.count("*").alias("customers"))
    # One row per month and offset is left here. Everyone orders in their first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


RETENTION_BY_COHORT_SQL = """
WITH o AS (SELECT customer_id, date_trunc('month', created_at) AS m FROM (""" + NEWEST_ORDER_VERSIONS_SQL + """)
           WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS c FROM o),
s AS (SELECT c, count(DISTINCT customer_id) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(f.c AS DATE) AS cohort_month, CAST(datediff('month', f.c, f.m) AS INT) AS months_since,
       count(DISTINCT customer_id) AS customers, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention
FROM f JOIN s ON s.c = f.c GROUP BY 1, 2
"""

# States with a column of their own; the others share one.
STATE_COLUMNS = ["SP", "RJ", "MG", "RS", "PR", "SC", "BA", "PE", "CE", "GO", "DF", "ES"]
OTHER_STATES = "other"


def processing_hours_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median processing hours of completed orders (newest versions) per month and shipping state."""
    orders = _latest_orders(spark, data_dir).where("status = 'completed' and created_at is not null").select(
        F.trunc(F.to_date("created_at"), "month").alias("order_month"),
        F.when(F.col("shipping_address.state").isin(STATE_COLUMNS), F.col("shipping_address.state"))
        .otherwise(OTHER_STATES).alias("state"),
        hours_between("created_at", "updated_at").alias("hours"))
    medians = exact_medians(orders, ["order_month", "state"], "hours").groupBy("order_month").pivot(
        "state", [*STATE_COLUMNS, OTHER_STATES]).agg(F.first("median"))
    return orders.select("order_month").distinct().join(medians, "order_month", "left")


PROCESSING_HOURS_BY_STATE_SQL = """
WITH o AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS order_month, shipping_address.state AS s,
                  CAST(epoch_us(updated_at) - epoch_us(created_at) AS DOUBLE) / 3600000000 AS h
           FROM (""" + NEWEST_ORDER_VERSIONS_SQL + """) WHERE status = 'completed' AND created_at IS NOT NULL)
SELECT order_month, """ + ", ".join(f"median(h) FILTER (WHERE s = '{s}') AS {s}" for s in STATE_COLUMNS) + """,
       median(h) FILTER (WHERE s IS NULL OR s NOT IN (""" + ", ".join(f"'{s}'" for s in STATE_COLUMNS) + """)) AS other
FROM o GROUP BY 1
"""
