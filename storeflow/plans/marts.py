"""Curated tables: enriched orders and the customer summary.

``curated_orders`` is a left equi-join of staged orders to staged customers
on ``customer_id`` (exact text). Both sides grow with the data, so no side is
broadcast by force: Spark picks a sort-merge join, and adaptive execution
splits the partition of a bulk account that places a large share of all
orders. Only the columns the output needs are read, so the scan of orders
never touches the item arrays.

``customer_summary`` aggregates orders per customer first (one partial and
one final hash aggregate, so a hot customer is combined map-side) and then
joins the small per-customer result to customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.functions.business import (
    VIP_AMOUNT,
    conversion_rate_pct,
    hours_between,
    ticket_band,
    value_segment,
)
from storeflow.operators.joins import hot_keys, skew_aware_join
from storeflow.plans.params import run_ts_column

CURATED_ORDERS_COLUMNS = [
    "order_id", "customer_id", "order_status", "total_amount", "currency",
    "shipping_city", "shipping_state", "shipping_zip", "order_created_at",
    "order_updated_at", "customer_name", "customer_email", "customer_phone",
    "customer_segment", "customer_created_at", "ticket_categoria", "is_completed",
    "is_cancelled", "is_premium_customer", "is_vip_order", "processing_hours",
    "_extracted_at", "_transformed_at",
]

SUMMARY_COLUMNS = [
    "customer_id", "customer_name", "customer_email", "phone", "segment",
    "customer_created_at", "total_orders", "completed_orders", "cancelled_orders",
    "lifetime_value", "avg_order_value", "max_order_value", "first_order_at",
    "last_order_at", "conversion_rate_pct", "rfm_segment", "_transformed_at",
]


def curated_orders(orders: DataFrame, customers: DataFrame, run_ts=None,
                   hot_key_share: float | None = None,
                   hot_key_source: DataFrame | None = None) -> DataFrame:
    """Staged orders enriched with their customer, value band, flags and hours.

    Each order row pairs with every customer row of the same id (so repeated
    customer ids multiply orders) or, without a match, appears once with NULL
    customer columns. The flags are three-valued: NULL inputs give NULL.

    With ``hot_key_share``, customers placing at least that share of all
    orders are joined map-side from a broadcast of their own customer rows
    (see :func:`skew_aware_join`), so a bulk account never becomes one huge
    shuffle partition; other orders take the ordinary shuffle join. Hot
    customers are found in ``hot_key_source`` (a cheap scan with a
    ``customer_id`` column, such as the raw orders) when given.
    """
    o = orders.select(
        "order_id", "customer_id", "order_status", "total_amount", "currency",
        "shipping_city", "shipping_state", "shipping_zip", "order_created_at",
        "order_updated_at", "_extracted_at")
    c = customers.select(
        F.col("customer_id").alias("__cust_key"),
        F.col("customer_name"), F.col("customer_email"),
        F.col("phone").alias("customer_phone"),
        F.col("segment").alias("customer_segment"),
        F.col("customer_created_at"))
    if hot_key_share:
        hot = hot_keys(hot_key_source if hot_key_source is not None else o, "customer_id",
                       hot_key_share)
        joined = skew_aware_join(o, c, "customer_id", "__cust_key", "left", hot=hot)
    else:
        joined = o.join(c, o["customer_id"] == c["__cust_key"], "left")
    is_premium = F.col("customer_segment") == F.lit("premium")
    return joined.select(
        "order_id", "customer_id", "order_status", "total_amount", "currency",
        "shipping_city", "shipping_state", "shipping_zip", "order_created_at",
        "order_updated_at", "customer_name", "customer_email", "customer_phone",
        "customer_segment", "customer_created_at",
        ticket_band("total_amount").alias("ticket_categoria"),
        (F.col("order_status") == F.lit("completed")).alias("is_completed"),
        (F.col("order_status") == F.lit("cancelled")).alias("is_cancelled"),
        is_premium.alias("is_premium_customer"),
        ((F.col("total_amount") >= F.lit(VIP_AMOUNT)) & is_premium).alias("is_vip_order"),
        hours_between("order_created_at", "order_updated_at").alias("processing_hours"),
        F.col("_extracted_at"),
        run_ts_column(run_ts).alias("_transformed_at"),
    )


def customer_metrics(orders: DataFrame) -> DataFrame:
    """Per customer id: order counts, completed revenue and order span.

    Sum and average are over completed orders only; maximum amount and first
    and last order time are over all orders. Currency is not considered.
    """
    status = F.col("order_status")
    completed = status == F.lit("completed")
    amount = F.col("total_amount")
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(completed).alias("completed_orders"),
        F.count_if(status == F.lit("cancelled")).alias("cancelled_orders"),
        F.sum(F.when(completed, amount)).alias("completed_revenue"),
        F.avg(F.when(completed, amount)).alias("avg_order_value"),
        F.max(amount).alias("max_order_value"),
        F.min("order_created_at").alias("first_order_at"),
        F.max("order_created_at").alias("last_order_at"),
    )


def customer_summary(orders: DataFrame, customers: DataFrame, run_ts=None) -> DataFrame:
    """One row per staged customer row with order metrics and value segment.

    Customers without orders get counts and lifetime value 0 and NULL for the
    average, maximum and dates. Orders of unknown customers are ignored.
    """
    m = customer_metrics(orders).withColumnRenamed("customer_id", "__metric_key")
    c = customers.select("customer_id", "customer_name", "customer_email", "phone",
                         "segment", "customer_created_at")
    joined = c.join(m, c["customer_id"] == m["__metric_key"], "left")
    zero = F.lit(0).cast("bigint")
    total = F.coalesce(F.col("total_orders"), zero)
    completed = F.coalesce(F.col("completed_orders"), zero)
    lifetime = F.coalesce(F.col("completed_revenue"), F.lit(0)).cast("decimal(22,2)")
    return joined.select(
        "customer_id", "customer_name", "customer_email", "phone", "segment",
        "customer_created_at",
        total.alias("total_orders"),
        completed.alias("completed_orders"),
        F.coalesce(F.col("cancelled_orders"), zero).alias("cancelled_orders"),
        lifetime.alias("lifetime_value"),
        F.col("avg_order_value").cast("decimal(16,6)").alias("avg_order_value"),
        F.col("max_order_value").cast("decimal(12,2)").alias("max_order_value"),
        "first_order_at", "last_order_at",
        conversion_rate_pct(completed, total).alias("conversion_rate_pct"),
        value_segment(lifetime).alias("rfm_segment"),
        run_ts_column(run_ts).alias("_transformed_at"),
    )


def preview_orders(staged: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` staged orders in order id order (NULL ids last), with
    customer name, status and amount; planned as a bounded top-n."""
    return (staged.select("order_id", "customer_name", "order_status", "total_amount")
            .orderBy(F.col("order_id").asc_nulls_last()).limit(n))


def report_orders(curated: DataFrame) -> DataFrame:
    """Every curated order with customer name, value band and VIP flag."""
    return curated.select("order_id", "customer_name", "ticket_categoria", "is_vip_order")


def report_customers(summary: DataFrame) -> DataFrame:
    """Every customer summary row with name, orders, lifetime value and segment."""
    return summary.select("customer_name", "total_orders", "lifetime_value", "rfm_segment")
