"""A star schema for reporting tools: order items, customers, products and days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators.quality import relationships_where, unique
from storeflow.plans import readers
from storeflow.plans.checks import NEWEST_ORDER_VERSIONS_SQL
from storeflow.sources import tables
from storeflow.sources.collections import read_table
from storeflow.sources.generate import day_calendar
from storeflow.workspace import run_folder

UNKNOWN = "unknown"

# Fact column, dimension table and the dimension's key.
REFERENCES = [("customer_key", "customers", "customer_key"), ("product_key", "products", "product_key"),
              ("order_date", "days", "day")]


def _key(column: str) -> Column:
    return F.coalesce(F.md5(column), F.lit(UNKNOWN))


def order_facts(orders: DataFrame) -> DataFrame:
    """One row per item entry, with its place in the order and the keys of its dimensions."""
    return orders.select(
        "order_id", "customer_id", "created_at", "status", F.posexplode("items").alias("at", "item")).select(
        "order_id", (F.col("at") + 1).alias("position"), _key("customer_id").alias("customer_key"),
        _key("item.product_id").alias("product_key"), F.to_date("created_at").alias("order_date"),
        F.col("status").alias("order_status"), "item.qty", "item.price", (F.col("item.qty") * F.col("item.price")).alias("line_amount"))


def dimension(known: DataFrame, used: DataFrame, id_col: str, key: str) -> DataFrame:
    """One row per id of either table under its hashed key, and one for the unknown id.

    ``known`` has one row per id, with the attributes; ids that only ``used``
    mentions have none.
    """
    ids = used.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    rows = known.where(F.col(id_col).isNotNull()).join(ids, id_col, "full").select(F.md5(id_col).alias(key), "*")
    unknown = known.sparkSession.createDataFrame([(UNKNOWN,)], f"{key} string")
    return rows.unionByName(unknown, allowMissingColumns=True)


def build_star(orders: DataFrame, customers: DataFrame, products: DataFrame, root: str) -> None:
    """Write the fact table and its dimensions under ``root``.

    The fact table is committed last, and only if each of its keys is found exactly
    once in its dimension; otherwise the job fails and readers keep the facts they had.
    """
    spark = orders.sparkSession
    bought = orders.select(F.explode("items.product_id").alias("product_id"))
    bounds = orders.agg(F.to_date(F.min("created_at")).alias("start"), F.date_add(F.to_date(F.max("created_at")), 1).alias("end"))
    dimensions = {
        "customers": dimension(customers.select("customer_id", "name", "email", "phone", "segment", "created_at"),
                               orders, "customer_id", "customer_key"),
        "products": dimension(products.select("product_id", "name", "category", "list_price", "active"),
                              bought, "product_id", "product_key"),
        "days": day_calendar(bounds, "start", "end", "day").select(
            "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"), F.month("day").alias("month"),
            F.weekofyear("day").alias("week"), (F.weekday("day") + 1).alias("weekday")),
    }
    for name, rows in dimensions.items():
        tables.publish_table(rows, root, name)
    facts = order_facts(orders)
    for column, name, key in REFERENCES:
        rows = tables.read_published(spark, root, name)
        # Each key once is enough to see whether it has its row.
        keys = facts.select(column).distinct()
        if not unique(rows, key).isEmpty() or not relationships_where(keys, column, rows, key).isEmpty():
            raise ValueError(f"{column} does not find exactly one row in {name}")
    tables.publish_table(facts, root, "order_items")


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the newest versions and return its fact table."""
    root = run_folder(spark, "star")
    tables.publish_table(readers.newest_order_versions(readers.order_docs(spark, data_dir)), root, "orders")
    customers = readers.newest_customer_versions(readers.customer_docs(spark, data_dir))
    build_star(tables.read_published(spark, root, "orders"), customers, read_table(spark, data_dir, "products"), root)
    return tables.read_published(spark, root, "order_items")


SALES_STAR_SCHEMA_SQL = """
WITH e AS (SELECT *, unnest(items) AS i, generate_subscripts(items, 1) AS place FROM (""" + NEWEST_ORDER_VERSIONS_SQL + """))
SELECT order_id, CAST(place AS INT) AS position, coalesce(md5(customer_id), 'unknown') AS customer_key,
       coalesce(md5(i.product_id), 'unknown') AS product_key, CAST(created_at AS DATE) AS order_date,
       status AS order_status, i.qty AS qty, i.price AS price, i.qty * i.price AS line_amount
FROM e
"""
