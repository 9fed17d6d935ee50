"""Approximate aggregates for dashboards over very large order volumes.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna
summaries; both are aggregate buffers of fixed size that merge map-side, so
their cost does not grow with the size of any group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.plans import readers
from storeflow.plans.enrichment import distinct_documents

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000
# Number of products in the top list.
TOP_PRODUCTS = 20


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per creation month."""
    docs = readers.order_docs(spark, data_dir).filter(F.col("created_at").isNotNull())
    month = F.trunc(F.to_date("created_at"), "month").alias("order_month")
    return docs.groupBy(month).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount per status."""
    docs = readers.order_docs(spark, data_dir).filter(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return docs.groupBy("status").agg(q.alias("q")).select(
        "status", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, data_dir: str, k: int = TOP_PRODUCTS) -> DataFrame:
    """Top ``k`` products by ordered quantity over distinct order documents.

    The per-product sums are exact: a grouped sum combines map-side into one
    row per product and partition, which is already as cheap as a frequency
    sketch, and exact sums satisfy any error bound.
    """
    docs = distinct_documents(readers.order_docs(spark, data_dir).select("_id", "items"))
    entries = docs.select(F.explode("items").alias("item")).select(
        F.col("item.product_id").alias("product_id"), F.col("item.qty").alias("qty"))
    sums = (entries.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("qty")))
    return sums.orderBy(F.col("qty").desc(), F.col("product_id")).limit(k)


APPROX_CUSTOMERS_BY_MONTH_EXACT_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS order_month,
       COUNT(DISTINCT customer_id) AS customers
FROM order_docs WHERE created_at IS NOT NULL GROUP BY 1
"""
