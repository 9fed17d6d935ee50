"""Abandoned shopping carts, reported while page views stream in.

A cart view is abandoned if its session neither looks at the cart again nor
orders within the waiting time. Only two hits decide this for a stretch of a
session that is as long as the waiting time: its last cart view or order, and
the first one of the next stretch. Both are plain maxima and minima over
sliding windows. So copies and late hits need no special care, and a session
with very many hits is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from storeflow.sources import tables
from storeflow.sources.collections import table_path
from storeflow.sources.schemas import WEB_HIT
from storeflow.streaming.orders import stream_path
from storeflow.workspace import run_folder

WAIT_SECONDS = 3600
CART_URL = r"^[^?#]*/carrinho/?([?#]|\z)"
TABLE = "session_stretches"
CART_COLUMNS = ["hit_id", "session_id", "customer_id", "hit_at"]


def hit_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Page views as a stream, in file order, with the fixed schema."""
    reader = spark.readStream.schema(WEB_HIT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(source))


def _seconds(n: int) -> Column:
    return F.make_dt_interval(secs=F.lit(n))


def session_stretches(hits: DataFrame, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """What decides about carts, for each session and stretch of ``wait_seconds``.

    Returns ``stretch`` (session and start), ``last`` (the stretch's last cart
    view or order) and ``abandoned``, which is true if ``last`` is a cart view
    that nothing follows in time. Hits without a time are left out.
    """
    cart = F.col("url").rlike(CART_URL)
    marks = hits.where(cart | F.col("order_id").isNotNull()).select(
        *CART_COLUMNS, F.coalesce(cart, F.lit(False)).alias("is_cart"),
        F.window("hit_at", f"{2 * wait_seconds} seconds", f"{wait_seconds} seconds").alias("window"))
    in_stretch = F.col("hit_at") < F.col("window.start") + _seconds(wait_seconds)
    hit = F.struct("hit_at", "hit_id", "customer_id", "is_cart")
    found = marks.groupBy("session_id", "window").agg(
        F.max(F.when(in_stretch, hit)).alias("last"), F.min(F.when(~in_stretch, F.col("hit_at"))).alias("next_at"))
    in_time = F.col("next_at") <= F.col("last.hit_at") + _seconds(wait_seconds)
    return found.select(
        F.struct("session_id", F.col("window.start").alias("start")).alias("stretch"), "last",
        F.coalesce(F.col("last.is_cart") & ~F.coalesce(in_time, F.lit(False)), F.lit(False)).alias("abandoned"))


def abandoned_carts_stream(hits: DataFrame, root: str, checkpoint: str, wait_seconds: int = WAIT_SECONDS,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the report under ``root`` current; :func:`read_abandoned_carts` reads it at any time.

    Every micro-batch writes the stretches that it changed, so a late hit
    withdraws a cart that was reported before. A restart with the same
    ``checkpoint`` resumes, and a batch that was committed is not applied again.
    Hits may be late by any time, so the state keeps one small row for each
    stretch that has a cart view or an order.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, f"batch-{batch_id:012d}"
        if tables.has_version(spark, root, TABLE, version):
            return
        # Kept, since the upsert reads it twice and each reading would update the state anew.
        changed = batch.withColumn("batch", F.lit(batch_id).cast("long")).persist()
        try:
            tables.upsert_table(changed, root, TABLE, "stretch", [F.desc("batch")],
                                tables.version_before(spark, root, TABLE, version), version)
        finally:
            changed.unpersist()

    writer = (session_stretches(hits, wait_seconds).writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """The carts that count as abandoned after the last finished micro-batch."""
    return tables.read_published(spark, root, TABLE).where("abandoned").select(
        "last.hit_id", "stretch.session_id", "last.customer_id", "last.hit_at")


def streaming_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart views that no order or further cart view followed within an hour."""
    root = run_folder(spark, "stream-carts")
    abandoned_carts_stream(hit_stream(spark, table_path(data_dir, "web_hits")), root, f"{root}/_checkpoint")
    return read_abandoned_carts(spark, root)


STREAMING_ABANDONED_CARTS_SQL = r"""
WITH hits AS (
  SELECT DISTINCT ON (hit_id) *, regexp_matches(url, '^[^?#]*/carrinho/?([?#]|\z)') AS is_cart FROM web_hits)
SELECT hit_id, session_id, customer_id, hit_at FROM hits AS cart
WHERE is_cart AND NOT EXISTS (
  SELECT 1 FROM hits AS later
  WHERE later.session_id = cart.session_id AND (later.is_cart OR later.order_id IS NOT NULL)
    AND (later.hit_at > cart.hit_at OR later.hit_at = cart.hit_at AND later.hit_id > cart.hit_id)
    AND later.hit_at <= cart.hit_at + INTERVAL 1 HOUR)
"""
