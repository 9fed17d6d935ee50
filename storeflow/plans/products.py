"""Product sales: a summary beside the catalogue, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.plans import readers
from storeflow.plans.checks import NEWEST_ORDER_VERSIONS_SQL
from storeflow.sources import tables
from storeflow.sources.collections import read_table
from storeflow.workspace import cut_lineage, run_folder


def summarise_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units, revenue and average price paid per product of ``orders``, beside ``products``.

    Products never sold and sold ones missing from the catalogue both appear. An
    order that lists a product twice counts once, with both entries' units. Amounts
    are added as decimals, so the sum is the same however the work is divided.
    """
    ids = F.col("items.product_id")
    lines = orders.select(ids.alias("ids"), F.posexplode("items").alias("at", "item")).select(
        F.col("item.product_id").alias("product_id"), F.col("item.qty").cast("long").alias("qty"),
        (F.col("item.qty") * F.col("item.price").cast("decimal(20,6)")).alias("amount"),
        (F.array_position("ids", F.col("item.product_id")) == F.col("at") + 1).alias("first_entry")).where("product_id is not null")
    sales = lines.groupBy("product_id").agg(
        F.count_if("first_entry").alias("orders"), F.sum("qty").alias("units"), F.sum("amount").cast("double").alias("revenue"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("qty"))).alias("priced_units"))
    catalogue = products.select("product_id", "name", "category", "list_price")
    zero = F.lit(0).cast("long")
    return catalogue.join(sales, "product_id", "full").select(
        "product_id", "name", "category", "list_price", F.coalesce("orders", zero).alias("orders"),
        F.coalesce("units", zero).alias("units"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.try_divide("revenue", "priced_units").alias("avg_price"))


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product summary of completed orders (newest versions) and return it."""
    orders = readers.newest_order_versions(readers.order_docs(spark, data_dir)).where("status = 'completed'")
    root = run_folder(spark, "products")
    tables.publish_table(summarise_products(orders, read_table(spark, data_dir, "products")), root, "product_sales_summary")
    return tables.read_published(spark, root, "product_sales_summary")


PRODUCT_SALES_SUMMARY_SQL = """
WITH e AS (SELECT order_id, unnest(items) AS i FROM (""" + NEWEST_ORDER_VERSIONS_SQL + """) WHERE status = 'completed'),
s AS (SELECT i.product_id AS product_id, count(DISTINCT coalesce(order_id, '')) AS orders,
             coalesce(sum(i.qty), 0) AS units, CAST(coalesce(sum(i.qty * CAST(i.price AS DECIMAL(20,6))), 0) AS DOUBLE) AS revenue,
             sum(i.qty) FILTER (WHERE i.price IS NOT NULL) AS priced
      FROM e WHERE i.product_id IS NOT NULL GROUP BY 1)
SELECT coalesce(p.product_id, s.product_id) AS product_id, p.name, p.category, p.list_price,
       coalesce(orders, 0) AS orders, CAST(coalesce(units, 0) AS BIGINT) AS units, coalesce(revenue, 0) AS revenue,
       CASE WHEN priced <> 0 THEN revenue / priced END AS avg_price
FROM products p FULL JOIN s ON p.product_id = s.product_id
"""


def pair_lift(baskets: DataFrame, basket: str) -> DataFrame:
    """How often two products lie in one basket, and how much more often than chance.

    ``basket`` is an array column of distinct products. Baskets, products and pairs
    are counted in a single aggregation that combines before the shuffle; after it
    there is one row per product or pair, and no item lines are joined.
    """
    products = F.array_sort(basket)
    single = F.transform(products, lambda a: F.struct(a.alias("a"), F.lit(None).cast("string").alias("b")))
    pairs = F.flatten(F.transform(products, lambda a, i: F.transform(
        F.slice(products, i + 2, F.size(products)), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counted = cut_lineage(
        baskets.where(F.size(basket) > 0).select(F.explode(F.concat(whole, single, pairs)).alias("x"))
        .groupBy("x.a", "x.b").agg(F.count("*").alias("n")))
    total = counted.where("a is null").first()
    sold = counted.where("a is not null and b is null").select(F.col("a").alias("product"), F.col("n").cast("double").alias("sold"))
    sold_a, sold_b = sold.toDF("product_a", "sold_a"), sold.toDF("product_b", "sold_b")
    return (counted.where("b is not null").toDF("product_a", "product_b", "orders_together")
            .join(sold_a, "product_a").join(sold_b, "product_b")
            .select("product_a", "product_b", "orders_together",
                    (F.col("orders_together") * F.lit(total["n"] if total else 0) / (F.col("sold_a") * F.col("sold_b"))).alias("lift")))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of products that shares an order (newest versions), with its lift."""
    orders = readers.newest_order_versions(readers.order_docs(spark, data_dir))
    return pair_lift(orders.select(F.array_distinct(F.array_compact("items.product_id")).alias("basket")), "basket")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT row_number() OVER () AS basket, items FROM (""" + NEWEST_ORDER_VERSIONS_SQL + """)),
e AS (SELECT DISTINCT basket, i.product_id AS p FROM (SELECT basket, unnest(items) AS i FROM o) WHERE i.product_id IS NOT NULL),
s AS (SELECT p, count(*) AS n FROM e GROUP BY 1),
t AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM e x JOIN e y ON x.basket = y.basket AND x.p < y.p GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, t.n AS orders_together,
       t.n * (SELECT count(DISTINCT basket) FROM e) / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM t JOIN s sa ON sa.p = a JOIN s sb ON sb.p = b
"""
