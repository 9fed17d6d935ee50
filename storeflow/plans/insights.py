"""Further business views built from the curated data and the order versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.business import hours_between
from storeflow.functions.urls import url_path
from storeflow.operators.ordering import with_neighbours
from storeflow.plans import readers
from storeflow.plans.checks import NEWEST_ORDER_VERSIONS_SQL
from storeflow.plans.core import CUSTOMER_SUMMARY_SQL
from storeflow.plans.enrichment import NEAREST_DEPOT_CTE_SQL, shipping_distances
from storeflow.sources.collections import read_table


def customer_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of customer creation: customers, how many ordered, their total
    lifetime value and average conversion rate (customer summary rows)."""
    s = readers.summary(spark, data_dir)
    month = F.trunc(F.to_date("customer_created_at"), "month").alias("cohort_month")
    return s.groupBy(month).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_orders") > 0).alias("ordering_customers"),
        F.sum("lifetime_value").cast("decimal(22,2)").alias("lifetime_value"),
        F.avg(F.col("conversion_rate_pct").cast("double")).alias("avg_conversion_rate_pct"))


CUSTOMER_COHORT_VALUE_SQL = "WITH s AS (" + CUSTOMER_SUMMARY_SQL + ") " + """
SELECT CAST(date_trunc('month', customer_created_at) AS DATE) AS cohort_month,
       COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE total_orders > 0) AS ordering_customers,
       CAST(SUM(lifetime_value) AS DECIMAL(22,2)) AS lifetime_value,
       AVG(CAST(conversion_rate_pct AS DOUBLE)) AS avg_conversion_rate_pct
FROM s GROUP BY 1
"""


def depot_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders (distinct documents with a located zip) and their value per nearest
    distribution centre and creation day."""
    dist = shipping_distances(spark, data_dir, "created_at")
    return dist.groupBy(F.col("nearest_depot_id").alias("depot_id"),
                        F.to_date("created_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("total_amount").cast("decimal(12,2)")).cast("decimal(22,2)")
        .alias("order_value"))


DEPOT_DAILY_LOAD_SQL = NEAREST_DEPOT_CTE_SQL + """
, c AS (SELECT DISTINCT ON (_id) _id, created_at FROM order_docs)
SELECT n.depot_id, CAST(c.created_at AS DATE) AS order_date, COUNT(*) AS orders,
       CAST(SUM(CAST(CAST(n.total_amount AS VARCHAR) AS DECIMAL(12,2))) AS DECIMAL(22,2))
           AS order_value
FROM n JOIN c ON n._id = c._id WHERE n.rn = 1 GROUP BY 1, 2
"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often an order's status moved from one value to another between
    consecutive versions (ordered by update time, NULL first, then landing
    time and ``_id``); exact copies count once."""
    docs = (readers.order_docs(spark, data_dir).filter(F.col("order_id").isNotNull())
            .select("_id", "order_id", "status", "updated_at", "_extracted_at")
            .dropDuplicates(["_id"]))
    order = [F.col("updated_at").asc_nulls_first(), F.col("_extracted_at").asc(),
             F.col("_id").asc()]
    linked = with_neighbours(docs, ["order_id"], order,
                             previous={"from_status": "status", "__prev_id": "_id"})
    moves = linked.filter(F.col("__prev_id").isNotNull()
                          & ~F.col("from_status").eqNullSafe(F.col("status")))
    return moves.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"))


ORDER_STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (_id) _id, order_id, status, updated_at, _extracted_at
           FROM order_docs WHERE order_id IS NOT NULL),
l AS (SELECT status AS to_status,
             lag(status) OVER w AS from_status, lag(_id) OVER w AS prev_id
      FROM d WINDOW w AS (PARTITION BY order_id
                          ORDER BY updated_at NULLS FIRST, _extracted_at, _id))
SELECT from_status, to_status, COUNT(*) AS transitions FROM l
WHERE prev_id IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2
"""


# Funnel steps: name and the first path segment that marks it (None: an order
# confirmation, marked by an order id on the page view).
FUNNEL_STEPS = [("product_view", "produtos"), ("cart", "carrinho"), ("order_confirmed", None)]


def session_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each storefront step, and their share of all sessions.

    Each session is reduced to one row of step flags (an aggregate that
    combines map-side, so a very long session costs no more than a short
    one); one more aggregate counts the sessions per step.
    """
    hits = read_table(spark, data_dir, "web_hits").select("session_id", "url", "order_id")
    segment = F.substring_index(url_path("url"), "/", 1)
    flags = []
    for name, seg in FUNNEL_STEPS:
        cond = F.col("order_id").isNotNull() if seg is None else segment == F.lit(seg)
        flags.append(F.max(cond.cast("int")).alias(name))
    sessions = hits.groupBy("session_id").agg(*flags)
    totals = sessions.agg(F.count(F.lit(1)).alias("__all"),
                          *[F.sum(name).alias(name) for name, _ in FUNNEL_STEPS])
    stack = ", ".join(f"{i + 1}, '{name}', {name}" for i, (name, _) in enumerate(FUNNEL_STEPS))
    return totals.selectExpr(
        f"stack({len(FUNNEL_STEPS)}, {stack}) as (step_order, step, sessions)", "__all").select(
        F.col("step_order").cast("int"), "step", F.col("sessions").cast("bigint"),
        (F.col("sessions") / F.col("__all")).alias("share"))


SESSION_CONVERSION_FUNNEL_SQL = """
WITH h AS (SELECT session_id, order_id,
                  replace(replace(url, 'http://', ''), 'https://', '') AS t FROM web_hits),
p AS (SELECT session_id, order_id,
             split_part(CASE WHEN instr(t, '/') > 0
                             THEN split_part(substr(t, instr(t, '/') + 1), '?', 1)
                             WHEN instr(t, '?') > 0 THEN '' ELSE t END, '/', 1) AS seg
      FROM h),
s AS (SELECT session_id,
             MAX(CASE WHEN seg = 'produtos' THEN 1 ELSE 0 END) AS product_view,
             MAX(CASE WHEN seg = 'carrinho' THEN 1 ELSE 0 END) AS cart,
             MAX(CASE WHEN order_id IS NOT NULL THEN 1 ELSE 0 END) AS order_confirmed
      FROM p GROUP BY session_id)
SELECT 1 AS step_order, 'product_view' AS step, SUM(product_view) AS sessions,
       SUM(product_view) / COUNT(*) AS share FROM s
UNION ALL SELECT 2, 'cart', SUM(cart), SUM(cart) / COUNT(*) FROM s
UNION ALL SELECT 3, 'order_confirmed', SUM(order_confirmed), SUM(order_confirmed) / COUNT(*) FROM s
"""


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with at least two completed orders (newest versions): the
    number of completed orders and the mean and longest gap in days between
    consecutive ones, by creation time then order id.

    The previous order of each customer is found with :func:`with_neighbours`,
    so the bulk account's orders spread over many tasks.
    """
    latest = readers.newest_order_versions(readers.order_docs(spark, data_dir))
    completed = latest.filter((F.col("status") == "completed") & F.col("customer_id").isNotNull()
                              & F.col("created_at").isNotNull()).select(
        "customer_id", "order_id", "created_at")
    linked = with_neighbours(completed, ["customer_id"],
                             [F.col("created_at").asc(), F.col("order_id").asc_nulls_first()],
                             previous={"__prev_created": "created_at"})
    gap_days = hours_between("__prev_created", "created_at") / F.lit(24.0)
    return linked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.avg(gap_days).alias("avg_days_between"),
        F.max(gap_days).alias("max_days_between")).filter(F.col("completed_orders") >= 2)


REPEAT_PURCHASE_INTERVAL_SQL = """
WITH l AS (""" + NEWEST_ORDER_VERSIONS_SQL + """),
c AS (SELECT customer_id, order_id, created_at FROM l
      WHERE status = 'completed' AND customer_id IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT customer_id,
             CAST(epoch_us(created_at) - epoch_us(lag(created_at) OVER w) AS DOUBLE)
                 / CAST(3600000000 AS DOUBLE) / 24.0 AS gap
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, order_id NULLS FIRST))
SELECT customer_id, COUNT(*) AS completed_orders, AVG(gap) AS avg_days_between,
       MAX(gap) AS max_days_between
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
"""
