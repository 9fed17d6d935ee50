"""Enrichment jobs: item lines, amount reconciliation, histograms, URLs,
shipping distances and campaign attribution.

Per-row work is written with built-in expressions (higher-order array
functions, string functions, trigonometry), so it runs in generated code
without Python. Exact copies of a document share its ``_id`` (or a hit its
``hit_id``) and are removed with a distinct on that id, which Spark plans as
a partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.business import ticket_band
from storeflow.functions.safe import safe_divide, width_bucket
from storeflow.functions.urls import url_host, url_parameter, url_path
from storeflow.operators.nearest import nearest_site
from storeflow.plans import readers
from storeflow.plans.checks import NEWEST_ORDER_VERSIONS_SQL
from storeflow.plans.core import STAGED_ORDERS_SQL
from storeflow.sources.collections import read_table

# Histogram of order amounts: range and bucket count.
HISTOGRAM_MIN, HISTOGRAM_MAX, HISTOGRAM_BUCKETS = 0, 5000, 10

# Query parameters extracted from page-view URLs.
URL_PARAMETERS = ["utm_source", "utm_medium", "page", "ref"]


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per ``_id`` (exact copies share it)."""
    return docs.dropDuplicates(["_id"])


def order_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item entry of each distinct order document, with a stable
    MD5 line key of ``_id-position`` and the line amount."""
    docs = distinct_documents(readers.order_docs(spark, data_dir).select("_id", "order_id", "items"))
    lines = docs.select("_id", "order_id", F.posexplode("items").alias("pos", "item"))
    position = (F.col("pos") + 1).cast("int")
    return lines.select(
        F.md5(F.concat_ws("-", F.col("_id"), position.cast("string"))).alias("line_key"),
        "_id", "order_id", position.alias("position"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.name").alias("product_name"),
        F.col("item.qty").alias("qty"),
        F.col("item.price").alias("price"),
        (F.col("item.qty") * F.col("item.price")).alias("line_amount"))


ORDER_ITEM_LINES_SQL = """
WITH d AS (SELECT DISTINCT ON (_id) _id, order_id, items FROM order_docs),
l AS (SELECT _id, order_id, unnest(items) AS item,
             unnest(generate_series(1, len(items))) AS position
      FROM d WHERE items IS NOT NULL AND len(items) > 0)
SELECT md5(_id || '-' || CAST(position AS VARCHAR)) AS line_key, _id, order_id,
       CAST(position AS INTEGER) AS position,
       item.product_id AS product_id, item.name AS product_name, item.qty AS qty,
       item.price AS price, item.qty * item.price AS line_amount
FROM l
"""


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated total against the sum of item lines, with NULL-safe difference and ratio."""
    items_total = F.aggregate(
        F.coalesce(F.col("items"), F.array()), F.lit(0.0),
        lambda acc, x: acc + F.coalesce(x["qty"] * x["price"], F.lit(0.0)))
    # Added up before copies are removed, so that no item arrays are shuffled.
    out = distinct_documents(readers.order_docs(spark, data_dir).select(
        "_id", "order_id", "total_amount", items_total.alias("items_total")))
    total = F.col("total_amount")
    return out.select(
        "_id", "order_id", "total_amount", "items_total",
        (F.coalesce(total, F.lit(0.0)) - F.col("items_total")).alias("difference"),
        F.when(F.col("items_total") != 0, safe_divide(total, F.col("items_total")))
        .alias("ratio"))


ORDER_AMOUNT_RECONCILIATION_SQL = """
WITH d AS (SELECT DISTINCT ON (_id) _id, order_id, total_amount, items FROM order_docs),
t AS (SELECT _id, order_id, total_amount,
             list_reduce(list_prepend(CAST(0.0 AS DOUBLE),
                 list_transform(COALESCE(items, []),
                     lambda x: COALESCE(x.qty * x.price, CAST(0.0 AS DOUBLE)))),
                 lambda a, b: a + b) AS items_total
      FROM d)
SELECT _id, order_id, total_amount, items_total,
       COALESCE(total_amount, 0) - items_total AS difference,
       CASE WHEN items_total <> 0 THEN total_amount / items_total END AS ratio
FROM t
"""


def order_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order rows per 500-wide amount bucket over 0 to 5000, with
    underflow bucket 0 and overflow bucket 11."""
    stg = readers.staged_orders(spark, data_dir)
    bucket = width_bucket(F.col("total_amount").cast("double"), HISTOGRAM_MIN, HISTOGRAM_MAX,
                          HISTOGRAM_BUCKETS).cast("int")
    return stg.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("order_rows"))


ORDER_AMOUNT_HISTOGRAM_SQL = "WITH o AS (" + STAGED_ORDERS_SQL + ") " + """
SELECT CAST(CASE WHEN total_amount IS NULL THEN NULL
                 WHEN total_amount < 0 THEN 0
                 WHEN total_amount >= 5000 THEN 11
                 ELSE floor(total_amount / 500) + 1 END AS INTEGER) AS bucket,
       COUNT(*) AS order_rows
FROM o GROUP BY 1
"""


def shipping_distances(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct orders with a located zip and their nearest depot and distance (km).

    The nearest depot is found once per zip, not per order. ``columns`` names
    further order columns to carry along.
    """
    zips = (read_table(spark, data_dir, "zip_areas").select("zip", "lat", "lon")
            .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    nearest = nearest_site(zips, "lat", "lon", read_table(spark, data_dir, "depots"),
                           "depot_id", "lat", "lon", unit="km").drop("lat", "lon")
    docs = (readers.order_docs(spark, data_dir)
            .select("_id", "order_id", "total_amount", F.col("shipping_address.zip").alias("zip"), *columns)
            .filter(F.col("zip").isNotNull()))
    return distinct_documents(docs).join(nearest, "zip")


def shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance from each order's shipping zip to its nearest depot."""
    return shipping_distances(spark, data_dir).select(
        "_id", "order_id", "zip", F.col("nearest_depot_id").alias("depot_id"), "distance_km")


NEAREST_DEPOT_CTE_SQL = """
WITH d AS (SELECT DISTINCT ON (_id) _id, order_id, total_amount,
                  shipping_address.zip AS zip FROM order_docs),
z AS (SELECT d.*, a.lat, a.lon FROM d JOIN zip_areas a ON d.zip = a.zip
      WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL),
p AS (SELECT z._id, z.order_id, z.total_amount, z.zip, t.depot_id,
             2 * 3961.0 * asin(sqrt(pow(sin((radians(t.lat) - radians(z.lat)) / 2), 2)
                 + cos(radians(z.lat)) * cos(radians(t.lat))
                   * pow(sin((radians(t.lon) - radians(z.lon)) / 2), 2))) * 1.60934
                 AS distance_km
      FROM z, depots t),
n AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY distance_km, depot_id) AS rn
      FROM p)
"""

SHIPPING_DISTANCE_SQL = NEAREST_DEPOT_CTE_SQL + """
SELECT _id, order_id, zip, depot_id, distance_km FROM n WHERE rn = 1
"""


def distance_by_ticket_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average distance to the nearest depot per order value band."""
    dist = shipping_distances(spark, data_dir)
    band = ticket_band(F.col("total_amount").cast("decimal(12,2)"))
    return dist.groupBy(band.alias("ticket_categoria")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("distance_km").alias("avg_distance_km"))


DISTANCE_BY_TICKET_BAND_SQL = NEAREST_DEPOT_CTE_SQL + """
, b AS (SELECT CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(12,2)) AS amount, distance_km
        FROM n WHERE rn = 1)
SELECT CASE WHEN amount < 100 THEN 'baixo' WHEN amount < 500 THEN 'medio'
            WHEN amount < 2000 THEN 'alto' ELSE 'premium' END AS ticket_categoria,
       COUNT(*) AS orders, AVG(distance_km) AS avg_distance_km
FROM b GROUP BY 1
"""


def distinct_hits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Page views with exact copies removed (one row per ``hit_id``)."""
    hits = read_table(spark, data_dir, "web_hits")
    if columns:
        hits = hits.select("hit_id", *columns)
    return hits.dropDuplicates(["hit_id"])


def hit_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host and path of each page view's URL by plain text rules."""
    hits = distinct_hits(spark, data_dir, "url")
    return hits.select("hit_id", url_host("url").alias("url_host"),
                       url_path("url").alias("url_path"))


HIT_URL_PARTS_SQL = """
WITH h AS (SELECT DISTINCT hit_id, url FROM web_hits),
s AS (SELECT hit_id,
             replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '')
                 AS host_text,
             replace(replace(url, 'http://', ''), 'https://', '') AS path_text
      FROM h)
SELECT hit_id,
       split_part(split_part(host_text, '/', 1), '?', 1) AS url_host,
       CASE WHEN instr(path_text, '/') > 0
                THEN split_part(substr(path_text, instr(path_text, '/') + 1), '?', 1)
            WHEN instr(path_text, '?') > 0 THEN ''
            ELSE path_text END AS url_path
FROM s
"""


def hit_url_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw utm_source, utm_medium, page and ref values of each page view's URL."""
    hits = distinct_hits(spark, data_dir, "url")
    return hits.select("hit_id", *[url_parameter("url", p).alias(p) for p in URL_PARAMETERS])


def _param_sql(p: str) -> str:
    key = f"{p}="
    return (f"CASE WHEN instr(url, '{key}') > 0 THEN nullif(split_part(substr(url, "
            f"instr(url, '{key}') + {len(key)}), '&', 1), '') END AS {p}")


HIT_URL_PARAMETERS_SQL = ("WITH h AS (SELECT DISTINCT hit_id, url FROM web_hits) SELECT hit_id, "
                          + ", ".join(_param_sql(p) for p in URL_PARAMETERS) + " FROM h")


def utm_source_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed orders and their value per utm_source of the session's first page view.

    The first view of each session is found with ``min_by`` over (seq,
    hit_id), an aggregate that combines map-side, so a very long session
    costs no more than a short one. Conversions then join the per-session
    source and the newest order versions on their keys.
    """
    hits = read_table(spark, data_dir, "web_hits")
    first = hits.groupBy("session_id").agg(
        F.min_by("url", F.struct("seq", "hit_id")).alias("first_url"))
    sources = first.select("session_id", url_parameter("first_url", "utm_source")
                           .alias("utm_source"))
    conversions = (hits.filter(F.col("order_id").isNotNull())
                   .select("hit_id", "session_id", "order_id").dropDuplicates(["hit_id"]))
    latest = readers.newest_order_versions(readers.order_docs(spark, data_dir)).select(
        F.col("order_id").alias("__order"), "total_amount")
    matched = (conversions.join(sources, "session_id", "left")
               .join(latest, F.col("order_id") == F.col("__order"), "inner"))
    return matched.groupBy("utm_source").agg(F.count(F.lit(1)).alias("orders"),
                                             F.sum("total_amount").alias("revenue"))


UTM_SOURCE_REVENUE_SQL = """
WITH h AS (SELECT DISTINCT * FROM web_hits),
f AS (SELECT session_id, arg_min(url, (seq, hit_id)) AS first_url FROM h GROUP BY session_id),
s AS (SELECT session_id, """ + _param_sql("utm_source").replace("url", "first_url").replace(
    "AS utm_source", "AS utm_source") + """ FROM f),
c AS (SELECT hit_id, session_id, order_id FROM h WHERE order_id IS NOT NULL),
l AS (""" + NEWEST_ORDER_VERSIONS_SQL + """)
SELECT s.utm_source, COUNT(*) AS orders, SUM(l.total_amount) AS revenue
FROM c LEFT JOIN s ON c.session_id = s.session_id JOIN l ON c.order_id = l.order_id
GROUP BY s.utm_source
"""
