"""Streaming versions of landing, newest-version upserts and metrics.

Every job reads the order collection as a file stream with a fixed schema
and keeps its progress in a checkpoint folder under the shared work root, so
a stopped job resumes where it left off.

Exactly-once output comes from two mechanisms:

* landing uses Spark's file sink, whose commit log makes each micro-batch's
  files visible once, and a state-store deduplication on ``_id``;
* the upsert jobs use ``foreachBatch`` and commit each micro-batch as the
  table version named after the batch id. A batch replayed after a crash
  finds its version committed and is skipped, so nothing is applied twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.plans.history import order_order
from storeflow.plans.marts import customer_metrics
from storeflow.plans.staging import stage_orders
from storeflow.sources import tables
from storeflow.sources.collections import table_path
from storeflow.sources.schemas import ORDER_DOC
from storeflow.workspace import cut_lineage, run_folder


def stream_path(path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a
    one-file glob (file streams list folders or globs, not plain files)."""
    if path.endswith("/") or os.path.isdir(path) or any(c in path for c in "*?[{"):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def order_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                 format: str = "parquet") -> DataFrame:
    """The order collection as a stream, in file order, with the fixed schema."""
    reader = spark.readStream.format(format).schema(ORDER_DOC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(source))


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# ------------------------------------------------------------------- landing

def land_stream(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Append each distinct ``_id`` to the landed table at ``target`` exactly once.

    Every ``_id`` seen is kept in the state store, which is exact whatever the
    arrival order.
    """
    return _run(stream.dropDuplicates(["_id"]).writeStream.format("parquet").option("path", target)
                .outputMode("append"), checkpoint, available_now)


def streaming_order_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order collection as a stream and return the landed table."""
    root = run_folder(spark, "stream-landing")
    land_stream(order_stream(spark, table_path(data_dir, "order_docs")), f"{root}/order_docs",
                f"{root}/_checkpoint")
    return spark.read.schema(ORDER_DOC).parquet(f"{root}/order_docs")


# ----------------------------------------------------------- newest versions

def _batch_version(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def upsert_newest_orders(batch: DataFrame, root: str, name: str, version: str) -> None:
    """Merge a batch of order versions into table ``name``, newest per order id.

    Only the buckets that hold the batch's orders are written anew.

    ``version`` names the batch; a batch already committed is skipped.
    """
    spark = batch.sparkSession
    if tables.has_version(spark, root, name, version):
        return
    tables.upsert_table(batch, root, name, "order_id", order_order(), tables.version_before(spark, root, name, version), version)


def latest_orders_stream(stream: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True):
    """Keep ``<root>/current_orders`` equal to the newest version of each order."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_newest_orders(batch, root, "current_orders", _batch_version(batch_id))
    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def streaming_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order stream into a current-orders table and return it."""
    root = run_folder(spark, "stream-latest")
    latest_orders_stream(order_stream(spark, table_path(data_dir, "order_docs")), root,
                         f"{root}/_checkpoint")
    return tables.read_published(spark, root, "current_orders")


# ---------------------------------------------------------------- daily counts

def daily_keys_stream(stream: DataFrame, root: str, checkpoint: str,
                      available_now: bool = True):
    """Land the distinct (creation day, _id, order_id) keys of each micro-batch.

    No key is dropped for arriving late, however late: copies and versions
    are resolved when the keys are counted, so the counts equal the batch
    counts whatever the arrival order, and no streaming state has to be
    kept. Each micro-batch is written to a new folder; a batch replayed
    after a restart repeats keys, which are counted once.
    """
    keyed = (stream.filter(F.col("created_at").isNotNull())
             .select(F.to_date("created_at").alias("order_date"), "_id", "order_id"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root}/daily_keys/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        batch.distinct().write.mode("errorifexists").parquet(folder)
    return _run(keyed.writeStream.foreachBatch(apply), checkpoint, available_now)


def daily_counts(keys: DataFrame) -> DataFrame:
    """Distinct versions and distinct non-NULL orders per creation day."""
    return keys.groupBy("order_date").agg(F.count_distinct("_id").alias("versions"),
                                          F.count_distinct("order_id").alias("orders"))


def streaming_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of order versions and distinct orders from the order stream."""
    root = run_folder(spark, "stream-daily")
    daily_keys_stream(order_stream(spark, table_path(data_dir, "order_docs")), root,
                      f"{root}/_checkpoint")
    keys = spark.read.schema("order_date date, _id string, order_id string").parquet(
        f"{root}/daily_keys")
    return daily_counts(keys)


STREAMING_DAILY_ORDERS_SQL = """
SELECT CAST(created_at AS DATE) AS order_date, COUNT(DISTINCT _id) AS versions,
       COUNT(DISTINCT order_id) AS orders
FROM order_docs WHERE created_at IS NOT NULL GROUP BY 1
"""


# ------------------------------------------------------------ customer metrics

METRIC_COLUMNS = ["customer_id", "total_orders", "completed_orders", "cancelled_orders",
                  "lifetime_value", "max_order_value", "first_order_at", "last_order_at"]


def metrics_of(orders_docs: DataFrame) -> DataFrame:
    m = customer_metrics(stage_orders(orders_docs, None))
    return m.select(
        "customer_id", "total_orders", "completed_orders", "cancelled_orders",
        F.coalesce(F.col("completed_revenue"), F.lit(0)).cast("decimal(22,2)")
        .alias("lifetime_value"),
        F.col("max_order_value").cast("decimal(12,2)").alias("max_order_value"),
        "first_order_at", "last_order_at")


def upsert_customer_metrics(batch: DataFrame, root: str, version: str) -> None:
    """Apply a batch of order versions to the current orders and refresh the
    metrics of exactly the customers whose orders changed.

    Only the buckets that hold these customers are written anew."""
    spark = batch.sparkSession
    if tables.has_version(spark, root, "customer_metrics", version):
        return
    prev_orders = tables.version_before(spark, root, "current_orders", version)
    upsert_newest_orders(batch, root, "current_orders", version)
    current = tables.read_published(
        spark, root, "current_orders", tables.find_version(spark, root, "current_orders", version))
    customers = batch.select("customer_id")
    if prev_orders is not None:
        touched = batch.select(F.col("order_id").alias("__k")).distinct()
        old = tables.read_published(spark, root, "current_orders", prev_orders)
        customers = customers.union(
            old.join(touched, old["order_id"].eqNullSafe(touched["__k"]), "left_semi").select("customer_id"))
    customers = cut_lineage(customers.distinct())
    changed = customers.select(F.col("customer_id").alias("__c"))
    fresh = metrics_of(current.join(changed, F.col("customer_id").eqNullSafe(F.col("__c")), "left_semi"))
    tables.replace_rows(fresh.select(*METRIC_COLUMNS), customers, root, "customer_metrics", "customer_id",
                        tables.version_before(spark, root, "customer_metrics", version), version)


def customer_metrics_stream(stream: DataFrame, root: str, checkpoint: str,
                            available_now: bool = True):
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_customer_metrics(batch, root, _batch_version(batch_id))
    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def streaming_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer order metrics kept current from the order stream."""
    root = run_folder(spark, "stream-metrics")
    customer_metrics_stream(order_stream(spark, table_path(data_dir, "order_docs")), root,
                            f"{root}/_checkpoint")
    return tables.read_published(spark, root, "customer_metrics")


_NEWEST_ORDERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY updated_at DESC NULLS LAST, _extracted_at DESC NULLS LAST, _id DESC) AS rn
  FROM order_docs) WHERE rn = 1
"""

STREAMING_ORDER_LANDING_SQL = "SELECT DISTINCT ON (_id) * FROM order_docs"

STREAMING_LATEST_ORDERS_SQL = _NEWEST_ORDERS_SQL

STREAMING_CUSTOMER_METRICS_SQL = """
WITH o AS (SELECT customer_id, status AS order_status,
                  CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(12,2)) AS total_amount,
                  created_at AS order_created_at
           FROM (""" + _NEWEST_ORDERS_SQL + """))
SELECT customer_id, COUNT(*) AS total_orders,
       COUNT(*) FILTER (WHERE order_status = 'completed') AS completed_orders,
       COUNT(*) FILTER (WHERE order_status = 'cancelled') AS cancelled_orders,
       CAST(COALESCE(SUM(CASE WHEN order_status = 'completed' THEN total_amount END), 0)
            AS DECIMAL(22,2)) AS lifetime_value,
       MAX(total_amount) AS max_order_value,
       MIN(order_created_at) AS first_order_at, MAX(order_created_at) AS last_order_at
FROM o GROUP BY customer_id
"""
