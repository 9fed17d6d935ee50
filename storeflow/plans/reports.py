"""Reshaped and aggregated views of the order data.

Pivots, unpivots, grouped totals, newest-version tables and unions. All
aggregations group on the output key with Spark's partial aggregation, so a
bulk account or a popular state is combined inside each input partition
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeflow.functions.business import ORDER_STATUSES
from storeflow.operators.reshape import (
    blank_to_null,
    column_values,
    pivot,
    select_except,
    union_relations,
    unpivot,
)
from storeflow.plans import readers
from storeflow.plans.core import (
    CURATED_ORDERS_SELECT_SQL,
    CURATED_ORDERS_SQL,
    CUSTOMER_SUMMARY_SELECT_SQL,
    CUSTOMER_SUMMARY_SQL,
    STAGED_CUSTOMERS_SQL,
    STAGED_ORDERS_SQL,
)
from storeflow.plans.checks import NEWEST_CUSTOMER_VERSIONS_SQL, NEWEST_ORDER_VERSIONS_SQL
from storeflow.plans.marts import curated_orders, customer_summary
from storeflow.plans.params import DEFAULT_RUN_TS
from storeflow.plans.staging import stage_customers, stage_orders
from storeflow.sources.catalog import register_tables, union_matching
from storeflow.sources.collections import read_table, table_path
from storeflow.sources.tables import publish_table, read_published
from storeflow.workspace import run_folder, work_root

# Product categories of the catalogue, one pivot column each.
PRODUCT_CATEGORIES = ["perifericos", "monitores", "moveis", "audio", "cabos", "energia",
                      "acessorios", "iluminacao"]

_O = "WITH o AS (" + STAGED_ORDERS_SQL + ") "


def orders_without_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders without customer name and e-mail, other columns in order."""
    return select_except(readers.staged_orders(spark, data_dir),
                         exclude=["CUSTOMER_NAME", "customer_email"])


ORDERS_WITHOUT_PII_SQL = _O + "SELECT * EXCLUDE (customer_name, customer_email) FROM o"


def customers_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer documents with empty strings turned into NULL in text columns."""
    return blank_to_null(read_table(spark, data_dir, "customer_docs"))


CUSTOMERS_BLANK_TO_NULL_SQL = """
SELECT nullif(_id, '') AS _id, nullif(customer_id, '') AS customer_id, nullif(name, '') AS name,
       nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(segment, '') AS segment,
       created_at, _extracted_at
FROM customer_docs
"""


def revenue_by_state_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows and revenue per shipping state and order status."""
    return readers.staged_orders(spark, data_dir).groupBy("shipping_state", "order_status").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))


REVENUE_BY_STATE_STATUS_SQL = _O + """
SELECT shipping_state, order_status, COUNT(*) AS order_rows,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
FROM o GROUP BY shipping_state, order_status
"""


def status_counts_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts per customer, one column per order status (0 when none)."""
    out = pivot(readers.staged_orders(spark, data_dir), ["customer_id"], "order_status",
                ["completed", "processing", "cancelled", "pending", "refunded"])
    return out.select("customer_id", *[F.col(s).cast("bigint").alias(s) for s in
                                       ["completed", "processing", "cancelled", "pending",
                                        "refunded"]])


STATUS_COUNTS_BY_CUSTOMER_SQL = _O + """
SELECT customer_id,
       COUNT(*) FILTER (WHERE order_status = 'completed') AS completed,
       COUNT(*) FILTER (WHERE order_status = 'processing') AS processing,
       COUNT(*) FILTER (WHERE order_status = 'cancelled') AS cancelled,
       COUNT(*) FILTER (WHERE order_status = 'pending') AS pending,
       COUNT(*) FILTER (WHERE order_status = 'refunded') AS refunded
FROM o GROUP BY customer_id
"""


def category_qty_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered item quantity per shipping state, one column per product category.

    Item entries are exploded from the staged rows and matched to the
    catalogue, which Spark broadcasts while it is small.
    """
    entries = (readers.staged_orders(spark, data_dir)
               .select("shipping_state", F.explode("items_raw").alias("item"))
               .select("shipping_state", F.col("item.product_id").alias("product_id"),
                       F.col("item.qty").alias("qty")))
    products = read_table(spark, data_dir, "products").select("product_id", "category")
    matched = entries.join(products, "product_id", "left")
    out = pivot(matched, ["shipping_state"], "category", PRODUCT_CATEGORIES,
                then_value=F.coalesce(F.col("qty"), F.lit(0)))
    return out.select("shipping_state",
                      *[F.col(c).cast("bigint").alias(c) for c in PRODUCT_CATEGORIES])


CATEGORY_QTY_BY_STATE_SQL = _O + """
, e AS (SELECT o.shipping_state, u.item.product_id AS product_id, u.item.qty AS qty
        FROM o, LATERAL (SELECT unnest(o.items_raw) AS item) u),
m AS (SELECT e.shipping_state, e.qty, p.category FROM e LEFT JOIN products p
      ON e.product_id = p.product_id)
SELECT shipping_state,
""" + ",\n".join(
    f"  CAST(COALESCE(SUM(CASE WHEN category = '{c}' THEN COALESCE(qty, 0) ELSE 0 END), 0)"
    f" AS BIGINT) AS {c}" for c in PRODUCT_CATEGORIES) + """
FROM m GROUP BY shipping_state
"""


def customer_summary_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer summary as (customer_id, field_name, value) rows, values as text."""
    return unpivot(readers.summary(spark, data_dir), cast_to="string",
                   exclude=["customer_id"], remove=["_transformed_at"])


_SUMMARY_FIELDS = ["customer_name", "customer_email", "phone", "segment", "customer_created_at",
                   "total_orders", "completed_orders", "cancelled_orders", "lifetime_value",
                   "avg_order_value", "max_order_value", "first_order_at", "last_order_at",
                   "conversion_rate_pct", "rfm_segment"]

CUSTOMER_SUMMARY_LONG_SQL = ("WITH s AS (" + CUSTOMER_SUMMARY_SQL + ") " + "\nUNION ALL\n".join(
    f"SELECT customer_id, '{f}' AS field_name, CAST({f} AS VARCHAR) AS value FROM s"
    for f in _SUMMARY_FIELDS))


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each order, as a whole document."""
    return readers.newest_order_versions(readers.order_docs(spark, data_dir))


LATEST_ORDER_VERSIONS_SQL = NEWEST_ORDER_VERSIONS_SQL


def latest_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently landed version of each customer, as a whole document."""
    return readers.newest_customer_versions(readers.customer_docs(spark, data_dir))


LATEST_CUSTOMER_VERSIONS_SQL = NEWEST_CUSTOMER_VERSIONS_SQL


def top_shipping_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent shipping city values with their ranks and counts."""
    top = column_values(readers.staged_orders(spark, data_dir), "shipping_city",
                        max_records=k)
    w = Window.orderBy(F.col("n_rows").desc(), F.col("shipping_city").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "shipping_city",
                      F.col("n_rows").alias("order_rows"))


TOP_SHIPPING_CITIES_SQL = _O + """
SELECT CAST(row_number() OVER (ORDER BY order_rows DESC, shipping_city NULLS LAST) AS INTEGER)
       AS rank, shipping_city, order_rows
FROM (SELECT shipping_city, COUNT(*) AS order_rows FROM o GROUP BY shipping_city)
ORDER BY rank LIMIT 10
"""


def monthly_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per creation month, one column per status plus ``other``."""
    stg = readers.staged_orders(spark, data_dir)
    status = F.col("order_status")
    month = F.trunc(F.to_date("order_created_at"), "month").alias("order_month")
    counts = [F.count_if(status == s).alias(s) for s in ORDER_STATUSES]
    ordered = ["completed", "processing", "cancelled", "pending", "refunded"]
    other = F.count_if(status.isNull() | ~status.isin(ORDER_STATUSES)).alias("other")
    return stg.groupBy(month).agg(*counts, other).select("order_month", *ordered, "other")


MONTHLY_STATUS_PIVOT_SQL = _O + """
SELECT CAST(date_trunc('month', order_created_at) AS DATE) AS order_month,
       COUNT(*) FILTER (WHERE order_status = 'completed') AS completed,
       COUNT(*) FILTER (WHERE order_status = 'processing') AS processing,
       COUNT(*) FILTER (WHERE order_status = 'cancelled') AS cancelled,
       COUNT(*) FILTER (WHERE order_status = 'pending') AS pending,
       COUNT(*) FILTER (WHERE order_status = 'refunded') AS refunded,
       COUNT(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN
                        ('pending', 'processing', 'completed', 'cancelled', 'refunded'))
           AS other
FROM o GROUP BY 1
"""


def vip_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipping state: VIP order rows, their value, and all rows."""
    cur = readers.curated(spark, data_dir)
    vip = F.coalesce(F.col("is_vip_order"), F.lit(False))
    return cur.groupBy("shipping_state").agg(
        F.count_if(vip).alias("vip_rows"),
        F.coalesce(F.sum(F.when(vip, F.col("total_amount"))), F.lit(0))
        .cast("decimal(22,2)").alias("vip_revenue"),
        F.count(F.lit(1)).alias("all_rows"))


VIP_ORDERS_BY_STATE_SQL = "WITH co AS (" + CURATED_ORDERS_SQL + ") " + """
SELECT shipping_state, COUNT(*) FILTER (WHERE is_vip_order) AS vip_rows,
       CAST(COALESCE(SUM(CASE WHEN is_vip_order THEN total_amount END), 0) AS DECIMAL(22,2))
           AS vip_revenue,
       COUNT(*) AS all_rows
FROM co GROUP BY shipping_state
"""


def rfm_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per value segment and their share of all summary rows."""
    counts = readers.summary(spark, data_dir).groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy(F.lit(1)))
    return counts.select("rfm_segment", "customers",
                         (F.col("customers") / total).alias("share"))


RFM_SEGMENT_MIX_SQL = "WITH s AS (" + CUSTOMER_SUMMARY_SQL + ") " + """
SELECT rfm_segment, COUNT(*) AS customers,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM s) AS share
FROM s GROUP BY rfm_segment
"""


def union_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order documents and the archived export in one table, by column name."""
    return union_relations(
        [("order_docs", read_table(spark, data_dir, "order_docs")),
         ("archived_orders", read_table(spark, data_dir, "archived_orders"))],
        include=["order_id", "customer_id", "status", "currency"])


UNION_ORDER_EXPORTS_SQL = """
SELECT 'order_docs' AS _source_relation, order_id, customer_id, status, currency
FROM order_docs
UNION ALL
SELECT 'archived_orders', order_id, customer_id, status, currency FROM archived_orders
"""


def union_order_shards(spark: SparkSession, data_dir: str,
                       database: str = "landed_orders", pattern: str = "%order%") -> DataFrame:
    """Register the folder's order tables in a namespace, then union every table
    whose name matches ``pattern``, tagged with its qualified name."""
    register_tables(spark, database, {
        "order_docs": table_path(data_dir, "order_docs"),
        "archived_orders": table_path(data_dir, "archived_orders"),
    }, location=f"{work_root(spark)}/catalog/{database}.db")
    return union_matching(spark, database, pattern)


def curated_from_latest(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Curated orders over the newest version of each order and customer, written
    by full overwrite: one row per order id."""
    docs = readers.order_docs(spark, data_dir)
    orders = stage_orders(readers.newest_order_versions(docs), run_ts)
    customers = stage_customers(
        readers.newest_customer_versions(readers.customer_docs(spark, data_dir)), run_ts)
    root = run_folder(spark, "curated")
    publish_table(curated_orders(orders, customers, run_ts,
                                 hot_key_share=readers.HOT_CUSTOMER_SHARE,
                                 hot_key_source=docs.select("customer_id")),
                  root, "curated_orders_latest")
    return read_published(spark, root, "curated_orders_latest")


def summary_from_latest(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Customer summary over the newest versions, written by full overwrite: one
    row per customer id, each order counted once."""
    orders = stage_orders(readers.newest_order_versions(readers.order_docs(spark, data_dir)), run_ts)
    customers = stage_customers(
        readers.newest_customer_versions(readers.customer_docs(spark, data_dir)), run_ts)
    root = run_folder(spark, "curated")
    publish_table(customer_summary(orders, customers, run_ts), root, "customer_summary_latest")
    return read_published(spark, root, "customer_summary_latest")


def _latest_sql(select_sql: str) -> str:
    orders = STAGED_ORDERS_SQL.replace("FROM order_docs", "FROM (" + NEWEST_ORDER_VERSIONS_SQL + ")")
    customers = STAGED_CUSTOMERS_SQL.replace(
        "FROM customer_docs", "FROM (" + NEWEST_CUSTOMER_VERSIONS_SQL + ")")
    return "WITH o AS (" + orders + "), c AS (" + customers + ")" + select_sql


CURATED_FROM_LATEST_SQL = _latest_sql(CURATED_ORDERS_SELECT_SQL)
SUMMARY_FROM_LATEST_SQL = _latest_sql(CUSTOMER_SUMMARY_SELECT_SQL)
