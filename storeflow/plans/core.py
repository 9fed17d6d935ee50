"""The daily order analytics jobs over a data folder.

Each function here takes ``(spark, data_dir)``, reads the folder's landed
tables and returns the job's result as a DataFrame. Jobs that publish a table
write it under a fresh run folder of the shared work root and return the
table as read back, so the result is exactly what readers will see.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables (as DuckDB runs it); the test suite compares the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeflow.plans import readers
from storeflow.plans.marts import preview_orders, report_customers, report_orders
from storeflow.plans.suites import curated_report, staging_report
from storeflow.sources.collections import read_collection, table_path
from storeflow.sources.schemas import CUSTOMER_DOC, ORDER_DOC
from storeflow.sources.tables import land_full_refresh, publish_table, publish_view, read_published
from storeflow.workspace import run_folder

# ----------------------------------------------------------------- SQL forms

STAGED_ORDERS_SQL = """
SELECT order_id, customer_id, customer_name, customer_email,
       status AS order_status,
       CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(12,2)) AS total_amount,
       currency,
       shipping_address.city AS shipping_city,
       shipping_address.state AS shipping_state,
       shipping_address.zip AS shipping_zip,
       items AS items_raw,
       created_at AS order_created_at,
       updated_at AS order_updated_at,
       _extracted_at,
       TIMESTAMPTZ '2025-02-01 06:00:00+00' AS _loaded_at
FROM order_docs
"""

STAGED_CUSTOMERS_SQL = """
SELECT customer_id, name AS customer_name, email AS customer_email, phone, segment,
       created_at AS customer_created_at, _extracted_at,
       TIMESTAMPTZ '2025-02-01 06:00:00+00' AS _loaded_at
FROM customer_docs
"""

CURATED_ORDERS_SELECT_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.total_amount, o.currency,
       o.shipping_city, o.shipping_state, o.shipping_zip,
       o.order_created_at, o.order_updated_at,
       c.customer_name, c.customer_email, c.phone AS customer_phone,
       c.segment AS customer_segment, c.customer_created_at,
       CASE WHEN o.total_amount < 100 THEN 'baixo'
            WHEN o.total_amount < 500 THEN 'medio'
            WHEN o.total_amount < 2000 THEN 'alto'
            ELSE 'premium' END AS ticket_categoria,
       o.order_status = 'completed' AS is_completed,
       o.order_status = 'cancelled' AS is_cancelled,
       c.segment = 'premium' AS is_premium_customer,
       (o.total_amount >= 1000 AND c.segment = 'premium') AS is_vip_order,
       CAST(epoch_us(o.order_updated_at) - epoch_us(o.order_created_at) AS DOUBLE)
           / CAST(3600000000 AS DOUBLE) AS processing_hours,
       o._extracted_at,
       TIMESTAMPTZ '2025-02-01 06:00:00+00' AS _transformed_at
FROM o LEFT JOIN c ON o.customer_id = c.customer_id
"""

CURATED_ORDERS_SQL = (
    "WITH o AS (" + STAGED_ORDERS_SQL + "), c AS (" + STAGED_CUSTOMERS_SQL + ")"
    + CURATED_ORDERS_SELECT_SQL)

CUSTOMER_SUMMARY_SELECT_SQL = """
, m AS (
  SELECT customer_id,
         COUNT(*) AS total_orders,
         COUNT(*) FILTER (WHERE order_status = 'completed') AS completed_orders,
         COUNT(*) FILTER (WHERE order_status = 'cancelled') AS cancelled_orders,
         SUM(CASE WHEN order_status = 'completed'
                  THEN CAST(total_amount * 100 AS BIGINT) END) AS rev_cents,
         COUNT(CASE WHEN order_status = 'completed' THEN total_amount END) AS n_amounts,
         MAX(total_amount) AS max_order_value,
         MIN(order_created_at) AS first_order_at,
         MAX(order_created_at) AS last_order_at
  FROM o GROUP BY customer_id),
s AS (
  SELECT c.customer_id, c.customer_name, c.customer_email, c.phone, c.segment,
         c.customer_created_at,
         CAST(COALESCE(m.total_orders, 0) AS BIGINT) AS total_orders,
         CAST(COALESCE(m.completed_orders, 0) AS BIGINT) AS completed_orders,
         CAST(COALESCE(m.cancelled_orders, 0) AS BIGINT) AS cancelled_orders,
         CAST(CAST(COALESCE(m.rev_cents, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2))
             AS lifetime_value,
         CASE WHEN m.n_amounts > 0 THEN CAST(
             CAST(sign(m.rev_cents) * ((abs(m.rev_cents) * 20000 + m.n_amounts)
                                       // (2 * m.n_amounts)) AS DECIMAL(38,0))
             * 0.000001 AS DECIMAL(16,6)) END AS avg_order_value,
         m.max_order_value, m.first_order_at, m.last_order_at,
         CASE WHEN COALESCE(m.total_orders, 0) = 0 THEN CAST(0 AS DECIMAL(5,2))
              ELSE CAST(CAST((m.completed_orders * 20000 + m.total_orders)
                             // (2 * m.total_orders) AS DECIMAL(10,0)) * 0.01
                        AS DECIMAL(5,2)) END AS conversion_rate_pct
  FROM c LEFT JOIN m ON c.customer_id = m.customer_id)
SELECT customer_id, customer_name, customer_email, phone, segment, customer_created_at,
       total_orders, completed_orders, cancelled_orders, lifetime_value, avg_order_value,
       max_order_value, first_order_at, last_order_at, conversion_rate_pct,
       CASE WHEN lifetime_value >= 3000 THEN 'champion'
            WHEN lifetime_value >= 1000 THEN 'loyal'
            WHEN lifetime_value >= 300 THEN 'potential'
            ELSE 'new' END AS rfm_segment,
       TIMESTAMPTZ '2025-02-01 06:00:00+00' AS _transformed_at
FROM s
"""

CUSTOMER_SUMMARY_SQL = (
    "WITH o AS (" + STAGED_ORDERS_SQL + "), c AS (" + STAGED_CUSTOMERS_SQL + ")"
    + CUSTOMER_SUMMARY_SELECT_SQL)

STAGING_CHECKS_SQL = (
    "WITH o AS (" + STAGED_ORDERS_SQL + "), c AS (" + STAGED_CUSTOMERS_SQL + "), r AS ("
    """
SELECT 1 AS k, 'stg_orders' AS model, 'not_null' AS "check", 'order_id' AS column_name,
       (SELECT COUNT(*) FROM o WHERE order_id IS NULL) AS failures
UNION ALL SELECT 2, 'stg_orders', 'not_null', 'customer_id',
       (SELECT COUNT(*) FROM o WHERE customer_id IS NULL)
UNION ALL SELECT 3, 'stg_orders', 'not_null', 'total_amount',
       (SELECT COUNT(*) FROM o WHERE total_amount IS NULL)
UNION ALL SELECT 4, 'stg_orders', 'unique', 'order_id',
       (SELECT COUNT(*) FROM (SELECT order_id FROM o WHERE order_id IS NOT NULL
                              GROUP BY order_id HAVING COUNT(*) > 1))
UNION ALL SELECT 5, 'stg_orders', 'accepted_values', 'order_status',
       (SELECT COUNT(DISTINCT order_status) FROM o WHERE order_status NOT IN
        ('pending', 'processing', 'completed', 'cancelled', 'refunded'))
UNION ALL SELECT 6, 'stg_customers', 'not_null', 'customer_id',
       (SELECT COUNT(*) FROM c WHERE customer_id IS NULL)
UNION ALL SELECT 7, 'stg_customers', 'not_null', 'customer_email',
       (SELECT COUNT(*) FROM c WHERE customer_email IS NULL)
UNION ALL SELECT 8, 'stg_customers', 'unique', 'customer_id',
       (SELECT COUNT(*) FROM (SELECT customer_id FROM c WHERE customer_id IS NOT NULL
                              GROUP BY customer_id HAVING COUNT(*) > 1)))
SELECT model, "check", column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM r ORDER BY k
""")

CURATED_CHECKS_SQL = (
    "WITH o AS (" + STAGED_ORDERS_SQL + "), c AS (" + STAGED_CUSTOMERS_SQL + "), "
    "co AS (" + CURATED_ORDERS_SELECT_SQL + "), cs AS (WITH x AS (SELECT 1) "
    + CUSTOMER_SUMMARY_SELECT_SQL + "), r AS ("
    """
SELECT 1 AS k, 'curated_orders' AS model, 'not_null' AS "check", 'order_id' AS column_name,
       (SELECT COUNT(*) FROM co WHERE order_id IS NULL) AS failures
UNION ALL SELECT 2, 'curated_orders', 'not_null', 'is_completed',
       (SELECT COUNT(*) FROM co WHERE is_completed IS NULL)
UNION ALL SELECT 3, 'curated_orders', 'unique', 'order_id',
       (SELECT COUNT(*) FROM (SELECT order_id FROM co WHERE order_id IS NOT NULL
                              GROUP BY order_id HAVING COUNT(*) > 1))
UNION ALL SELECT 4, 'curated_orders', 'accepted_values', 'ticket_categoria',
       (SELECT COUNT(DISTINCT ticket_categoria) FROM co WHERE ticket_categoria NOT IN
        ('baixo', 'medio', 'alto', 'premium'))
UNION ALL SELECT 5, 'curated_customers_summary', 'not_null', 'customer_id',
       (SELECT COUNT(*) FROM cs WHERE customer_id IS NULL)
UNION ALL SELECT 6, 'curated_customers_summary', 'not_null', 'lifetime_value',
       (SELECT COUNT(*) FROM cs WHERE lifetime_value IS NULL)
UNION ALL SELECT 7, 'curated_customers_summary', 'unique', 'customer_id',
       (SELECT COUNT(*) FROM (SELECT customer_id FROM cs WHERE customer_id IS NOT NULL
                              GROUP BY customer_id HAVING COUNT(*) > 1))
UNION ALL SELECT 8, 'curated_customers_summary', 'accepted_values', 'rfm_segment',
       (SELECT COUNT(DISTINCT rfm_segment) FROM cs WHERE rfm_segment NOT IN
        ('champion', 'loyal', 'potential', 'new')))
SELECT model, "check", column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM r ORDER BY k
""")

LAND_ORDER_DOCS_SQL = "SELECT * FROM order_docs"
LAND_CUSTOMER_DOCS_SQL = "SELECT * FROM customer_docs"
STAGE_ORDERS_SQL = STAGED_ORDERS_SQL
STAGE_CUSTOMERS_SQL = STAGED_CUSTOMERS_SQL

ORDER_REPORT_SQL = ("SELECT order_id, customer_name, ticket_categoria, is_vip_order FROM ("
                    + CURATED_ORDERS_SQL + ")")
CUSTOMER_REPORT_SQL = ("SELECT customer_name, total_orders, lifetime_value, rfm_segment FROM ("
                       + CUSTOMER_SUMMARY_SQL + ")")
STAGING_PREVIEW_SQL = ("SELECT order_id, customer_name, order_status, total_amount FROM ("
                       + STAGED_ORDERS_SQL + ") ORDER BY order_id NULLS LAST LIMIT 10")


# ---------------------------------------------------------------------- jobs

def land_order_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order documents by full refresh and return the landed table."""
    docs = read_collection(spark, table_path(data_dir, "order_docs"), ORDER_DOC)
    return land_full_refresh(docs, run_folder(spark, "landing"), "order_docs")


def land_customer_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the customer documents by full refresh and return the landed table."""
    docs = read_collection(spark, table_path(data_dir, "customer_docs"), CUSTOMER_DOC)
    return land_full_refresh(docs, run_folder(spark, "landing"), "customer_docs")


def stage_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged orders, published as the session view ``stg_orders``."""
    return publish_view(readers.staged_orders(spark, data_dir), "stg_orders")


def stage_customers_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged customers, published as the session view ``stg_customers``."""
    return publish_view(readers.staged_customers(spark, data_dir), "stg_customers")


def curated_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the curated orders table in full and return it as written."""
    root = run_folder(spark, "curated")
    publish_table(readers.curated(spark, data_dir), root, "curated_orders")
    return read_published(spark, root, "curated_orders")


def customer_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer summary table in full and return it as written."""
    root = run_folder(spark, "curated")
    publish_table(readers.summary(spark, data_dir), root, "curated_customers_summary")
    return read_published(spark, root, "curated_customers_summary")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's lifetime value and value segment (the summary, unsaved)."""
    return readers.summary(spark, data_dir)


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight staging assertions with failure counts and status."""
    return staging_report(readers.staged_orders(spark, data_dir),
                          readers.staged_customers(spark, data_dir))


def curated_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight curated-table assertions with failure counts and status."""
    return curated_report(readers.curated(spark, data_dir), readers.summary(spark, data_dir))


def staging_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` staged orders in order id order (NULL ids last)."""
    return preview_orders(readers.staged_orders(spark, data_dir), n)


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every curated order with customer name, value band and VIP flag."""
    return report_orders(readers.curated(spark, data_dir))


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer summary row with name, orders, lifetime value and segment."""
    return report_customers(readers.summary(spark, data_dir))
