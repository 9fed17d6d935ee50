"""History jobs: the unified order history, customer dimensions and
incremental maintenance of the curated orders.

Merges keep the newest version per key with the same window rule as the
batch deduplication (a partial top-1 per key before the shuffle), so a
merge of a batch into a table is idempotent and independent of how the
input was split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.business import cast_money
from storeflow.operators.ordering import with_neighbours
from storeflow.functions.parsing import normalise_status, parse_amount, parse_local_time
from storeflow.plans import readers
from storeflow.plans.checks import NEWEST_ORDER_VERSIONS_SQL
from storeflow.plans.marts import curated_orders
from storeflow.plans.params import DEFAULT_RUN_TS
from storeflow.plans.readers import HOT_CUSTOMER_SHARE
from storeflow.plans.staging import stage_customers, stage_orders
from storeflow.sources.collections import read_table
from storeflow.sources import tables
from storeflow.workspace import cut_lineage, run_folder


# --------------------------------------------------------------- order history

def unified_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest current order versions and the archived export as one typed history."""
    current = readers.newest_order_versions(readers.order_docs(spark, data_dir)).select(
        F.lit("current").alias("source"), "order_id", "customer_id",
        normalise_status("status").alias("status"),
        cast_money("total_amount").alias("total_amount"),
        F.col("created_at"))
    archived = read_table(spark, data_dir, "archived_orders").distinct().select(
        F.lit("archived").alias("source"), "order_id", "customer_id",
        normalise_status("status").alias("status"),
        parse_amount("total_amount").alias("total_amount"),
        parse_local_time("created_at").alias("created_at"))
    return current.unionByName(archived)


UNIFIED_ORDER_HISTORY_SQL = """
WITH l AS (""" + NEWEST_ORDER_VERSIONS_SQL + """),
a AS (SELECT DISTINCT * FROM archived_orders),
ac AS (SELECT *, trim(total_amount) AS amt, trim(created_at) AS ts FROM a)
SELECT 'current' AS source, order_id, customer_id,
       CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END
           AS status,
       CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(12,2)) AS total_amount,
       created_at
FROM l
UNION ALL
SELECT 'archived', order_id, customer_id,
       CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END,
       TRY_CAST(CASE WHEN regexp_matches(amt, '^-?[0-9]+(\\.[0-9]+)?$') THEN amt
                     WHEN regexp_matches(amt, '^-?[0-9]{1,3}(\\.[0-9]{3})*,[0-9]+$|^-?[0-9]+,[0-9]+$')
                     THEN replace(replace(amt, '.', ''), ',', '.') END AS DECIMAL(12,2)),
       CASE WHEN regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})$')
                THEN TRY_CAST(regexp_replace(ts, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP)
            WHEN regexp_matches(ts, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$')
                THEN try_strptime(ts, '%d/%m/%Y %H:%M') END
FROM ac
"""


# ---------------------------------------------------------- customer dimension

def customer_order() -> list:
    """Newest customer version first: latest landing, then greatest ``_id``."""
    return [F.col("_extracted_at").desc_nulls_last(), F.col("_id").desc_nulls_last()]


def merge_customer_batches(spark: SparkSession, batches: list[DataFrame], root: str,
                           name: str = "customer_dim") -> DataFrame:
    """Apply customer batches in order to the dimension ``name`` under ``root``.

    Each merge is committed as a new version of the dimension before the next
    batch is read, which also cuts the plan lineage between batches. It writes
    only the buckets that hold the batch's customers.
    """
    for batch in batches:
        tables.upsert_table(batch, root, name, "customer_id", customer_order())
    return tables.read_published(spark, root, name)


def landing_cutoffs(docs: DataFrame, parts: int) -> list:
    """``parts - 1`` landing times splitting ``docs`` into batches of similar size.

    Computed with an approximate percentile of ``_extracted_at``, a single
    aggregate over the table.
    """
    if parts < 2:
        return []
    qs = [i / parts for i in range(1, parts)]
    micros = F.unix_micros(F.col("_extracted_at"))
    row = docs.agg(F.percentile_approx(micros, qs, 10_000).alias("q")).first()
    return sorted(set(row["q"] or []))


def split_by_landing(docs: DataFrame, cutoffs: list) -> list[DataFrame]:
    micros = F.unix_micros(F.col("_extracted_at"))
    bounds = [None, *cutoffs, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > F.lit(lo))
        if hi is not None:
            cond = cond & (micros <= F.lit(hi))
        out.append(docs.filter(cond))
    return out


def merge_customer_dimension(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Upsert the landed customer versions into the customer dimension batch by
    batch (split by landing time); the result keeps the latest landed version
    of each customer id."""
    docs = readers.customer_docs(spark, data_dir)
    parts = split_by_landing(docs, landing_cutoffs(docs, batches))
    return merge_customer_batches(spark, parts, run_folder(spark, "dimension"))


def segment_snapshot(docs: DataFrame) -> DataFrame:
    """Type-2 rows of each customer's segment over its landed versions.

    A row starts at the first version and at each version whose segment
    differs from the previous one (NULL equal to NULL); it is valid until the
    next row starts. Neighbouring versions are linked with
    :func:`with_neighbours`, so a customer id carrying a large share of all
    versions still spreads over many tasks.
    """
    versions = docs.filter(F.col("customer_id").isNotNull()).dropDuplicates(["_id"]).select(
        "customer_id", "segment", "_extracted_at", "_id")
    order = [F.col("_extracted_at").asc(), F.col("_id").asc()]
    linked = with_neighbours(versions, ["customer_id"], order,
                             previous={"__prev_segment": "segment", "__prev_id": "_id"})
    starts = linked.filter(F.col("__prev_id").isNull()
                           | ~F.col("__prev_segment").eqNullSafe(F.col("segment")))
    bounded = with_neighbours(starts.select("customer_id", "segment", "_extracted_at", "_id"),
                              ["customer_id"], order, following={"valid_to": "_extracted_at"},
                              has_next="__has_next")
    return bounded.select("customer_id", "segment", F.col("_extracted_at").alias("valid_from"),
                          "valid_to", (~F.col("__has_next")).alias("is_current"))


def customer_segment_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the segment history of every customer with validity intervals."""
    root = run_folder(spark, "snapshot")
    tables.publish_table(segment_snapshot(readers.customer_docs(spark, data_dir)), root,
                         "customer_segment_snapshot")
    return tables.read_published(spark, root, "customer_segment_snapshot")


CUSTOMER_SEGMENT_SNAPSHOT_SQL = """
WITH v AS (SELECT DISTINCT ON (_id) customer_id, segment, _extracted_at, _id
           FROM customer_docs WHERE customer_id IS NOT NULL),
s AS (SELECT *, row_number() OVER w AS rn, lag(segment) OVER w AS prev FROM v
      WINDOW w AS (PARTITION BY customer_id ORDER BY _extracted_at, _id)),
c AS (SELECT * FROM s WHERE rn = 1 OR prev IS DISTINCT FROM segment)
SELECT customer_id, segment, _extracted_at AS valid_from,
       lead(_extracted_at) OVER w AS valid_to, lead(_extracted_at) OVER w IS NULL AS is_current
FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY _extracted_at, _id)
"""

MERGE_CUSTOMER_DIMENSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY _extracted_at DESC NULLS LAST, _id DESC) AS rn
  FROM customer_docs) WHERE rn = 1
"""


# ---------------------------------------------------- incremental curated orders

def order_order() -> list:
    """Newest order version first: latest update (NULL oldest), landing, ``_id``."""
    return [F.col("updated_at").desc_nulls_last(), F.col("_extracted_at").desc_nulls_last(),
            F.col("_id").desc_nulls_last()]


class IncrementalCurator:
    """Maintain ``curated_orders`` from newest versions, one landing window at a time.

    State under ``root``: the newest order and customer versions, the curated
    table and each collection's cutoff (latest landing time merged so far). Each
    run reads only documents landed after the cutoff (a filter Spark pushes into the
    scan), merges them into the newest-version tables, recomputes curated
    rows only for orders that changed or whose customer changed, writes anew
    only the buckets that hold these, and commits the new tables and cutoff.
    """

    def __init__(self, spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS):
        self.spark, self.root, self.run_ts = spark, root, run_ts

    def _read(self, name: str) -> DataFrame | None:
        if tables.exists(self.spark, self.root, name):
            return tables.read_published(self.spark, self.root, name)
        return None

    def cutoffs(self) -> dict[str, int]:
        """Latest landing time merged so far of each collection."""
        state = self._read("cutoff")
        return {} if state is None else {r["collection"]: r["cutoff"] for r in state.collect()}

    def run(self, orders: DataFrame, customers: DataFrame, upto: int | None = None) -> DataFrame:
        """Merge documents landed after their collection's cutoff (and up to ``upto``).

        Cutoffs are landing times in microseconds since the epoch.
        """
        before = self.cutoffs()

        def landed_since(docs: DataFrame, collection: str) -> DataFrame:
            # Compared as it is stored, the column's filter reaches the scan.
            landed = F.col("_extracted_at")
            if before.get(collection) is not None:
                docs = docs.filter(landed > F.timestamp_micros(F.lit(before[collection])))
            if upto is not None:
                docs = docs.filter(landed <= F.timestamp_micros(F.lit(upto)))
            return docs

        new_o, new_c = landed_since(orders, "orders"), landed_since(customers, "customers")
        tables.upsert_table(new_o, self.root, "latest_orders", "order_id", order_order())
        tables.upsert_table(new_c, self.root, "latest_customers", "customer_id", customer_order())
        lo = tables.read_published(self.spark, self.root, "latest_orders")
        lc = tables.read_published(self.spark, self.root, "latest_customers")

        affected, keys = lo, lo.select("order_id")
        if tables.exists(self.spark, self.root, "curated_orders"):
            touched_customers = new_c.select(F.col("customer_id").alias("__c"))
            by_customer = lo.join(touched_customers, F.col("customer_id") == F.col("__c"), "left_semi")
            keys = cut_lineage(new_o.select("order_id").union(by_customer.select("order_id")).distinct())
            changed = keys.select(F.col("order_id").alias("__k"))
            affected = lo.join(changed, F.col("order_id").eqNullSafe(F.col("__k")), "left_semi")
        fresh = curated_orders(stage_orders(affected, self.run_ts), stage_customers(lc, self.run_ts), self.run_ts,
                               hot_key_share=HOT_CUSTOMER_SHARE, hot_key_source=lo)
        tables.replace_rows(fresh, keys, self.root, "curated_orders", "order_id")
        after = dict(before)
        for collection, docs in (("orders", new_o), ("customers", new_c)):
            latest = docs.agg(F.max(F.unix_micros("_extracted_at"))).first()[0]
            if latest is not None:
                after[collection] = latest
        tables.publish_table(self.spark.createDataFrame(
            list(after.items()), "collection string, cutoff bigint"), self.root, "cutoff")
        return tables.read_published(self.spark, self.root, "curated_orders")


def incremental_curated_orders(spark: SparkSession, data_dir: str,
                               first_share: float = 0.8) -> DataFrame:
    """Build curated orders from the documents landed up to a cutoff, then merge
    the later ones incrementally.

    The cutoff is the ``first_share`` quantile of landing times. The result
    equals the curated orders built at once from the newest versions, and a
    further run with nothing new landed leaves it unchanged.
    """
    orders = readers.order_docs(spark, data_dir)
    customers = readers.customer_docs(spark, data_dir)
    cut = orders.agg(F.percentile_approx(F.unix_micros("_extracted_at"), first_share,
                                         10_000).alias("q")).first()["q"]
    curator = IncrementalCurator(spark, run_folder(spark, "incremental"))
    curator.run(orders, customers, upto=cut)
    return curator.run(orders, customers)
