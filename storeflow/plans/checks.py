"""Single data quality checks over the landed and staged order data.

Each job returns the violations of one check (or a one-row count report), so
a caller can both count failures and inspect the offending rows. The checks
come from :mod:`storeflow.operators.quality`; this module binds them to the
order model's columns and thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.business import ORDER_STATUSES
from storeflow.operators import quality as q
from storeflow.operators.ordering import with_neighbours
from storeflow.plans import readers
from storeflow.plans.core import (
    CURATED_ORDERS_SELECT_SQL,
    STAGED_CUSTOMERS_SQL,
    STAGED_ORDERS_SQL,
)
from storeflow.plans.params import DEFAULT_AS_OF, local_time_column
from storeflow.plans.staging import stage_orders
from storeflow.sources.collections import read_table, table_path
from storeflow.sources.tables import publish_table, read_published
from storeflow.workspace import run_folder

# Status spellings that must never reach staging.
BANNED_STATUSES = ["Completed", "COMPLETED", "canceled", "test"]

# Columns a landed order table must have (compared ignoring case).
ORDER_DOC_COLUMNS = ["_id", "order_id", "customer_id", "customer_name", "customer_email",
                     "status", "total_amount", "currency", "items", "shipping_address",
                     "created_at", "updated_at", "_extracted_at"]

# Minimum share of landed orders that must carry a shipping zip.
MIN_ZIP_SHARE = 0.95
# Minimum share of staged orders per state that must carry a zip.
MIN_STATE_ZIP_SHARE = 0.99
# Maximum age, in days, of a status's newest order relative to the as-of time.
RECENCY_DAYS = 2

_O = "WITH o AS (" + STAGED_ORDERS_SQL + ") "
_OC = "WITH o AS (" + STAGED_ORDERS_SQL + "), c AS (" + STAGED_CUSTOMERS_SQL + ") "


def banned_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each banned status spelling present among staged orders, with its row count."""
    return q.not_accepted_values(readers.staged_orders(spark, data_dir), "order_status",
                                 BANNED_STATUSES)


BANNED_STATUS_VALUES_SQL = _O + """
SELECT order_status, COUNT(*) AS n_rows FROM o
WHERE order_status IN ('Completed', 'COMPLETED', 'canceled', 'test')
GROUP BY order_status
"""


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders whose amount is below zero (NULL passes)."""
    return q.accepted_range(readers.staged_orders(spark, data_dir), "total_amount",
                            min_value=0).select("order_id", "total_amount")


NEGATIVE_AMOUNTS_SQL = _O + "SELECT order_id, total_amount FROM o WHERE total_amount < 0"


def update_before_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders updated before they were created (NULL times pass)."""
    return q.expression_is_true(readers.staged_orders(spark, data_dir),
                                "order_updated_at >= order_created_at").select(
        "order_id", "order_created_at", "order_updated_at")


UPDATE_BEFORE_CREATE_SQL = _O + """
SELECT order_id, order_created_at, order_updated_at FROM o
WHERE order_updated_at < order_created_at
"""


def blank_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer documents whose e-mail is empty after trimming spaces."""
    return q.not_empty_string(read_table(spark, data_dir, "customer_docs"), "email").select(
        "_id", "customer_id", "email")


BLANK_CUSTOMER_EMAILS_SQL = """
SELECT _id, customer_id, email FROM customer_docs WHERE trim(email, ' ') = ''
"""


def states_without_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping states (NULL as one) where no staged order has a zip."""
    return q.at_least_one(readers.staged_orders(spark, data_dir), "shipping_zip",
                          group_by=["shipping_state"], count_name="zip_rows")


STATES_WITHOUT_ZIP_SQL = _O + """
SELECT shipping_state, COUNT(shipping_zip) AS zip_rows FROM o
GROUP BY shipping_state HAVING COUNT(shipping_zip) = 0
"""


def single_currency_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping states whose orders carry exactly one distinct currency value."""
    return q.not_constant(readers.staged_orders(spark, data_dir), "currency",
                          group_by=["shipping_state"])


SINGLE_CURRENCY_STATES_SQL = _O + """
SELECT shipping_state, MIN(currency) AS currency FROM o
GROUP BY shipping_state HAVING COUNT(DISTINCT currency) = 1
"""


def zip_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping states whose share of staged orders with a zip is below 0.99."""
    return q.not_null_proportion(readers.staged_orders(spark, data_dir), "shipping_zip",
                                 MIN_STATE_ZIP_SHARE, 1.0, group_by=["shipping_state"],
                                 share_name="share", rows_name="order_rows")


ZIP_FILL_RATE_SQL = _O + """
SELECT shipping_state, share, order_rows FROM (
  SELECT shipping_state, CAST(COUNT(shipping_zip) AS DOUBLE) / COUNT(*) AS share,
         COUNT(*) AS order_rows
  FROM o GROUP BY shipping_state)
WHERE share < 0.99 OR share > 1
"""


def order_recency(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order statuses whose newest staged order is older than two days before ``as_of``."""
    return q.recency(readers.staged_orders(spark, data_dir), "order_created_at", "day",
                     RECENCY_DAYS, as_of=local_time_column(as_of), group_by=["order_status"])


ORDER_RECENCY_SQL = _O + """
SELECT order_status, MAX(order_created_at) AS most_recent,
       TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 2 DAY AS threshold
FROM o GROUP BY order_status
HAVING MAX(order_created_at) < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 2 DAY
"""


def repeated_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order_id, update time) pairs held by more than one staged row."""
    return q.unique_combination_of_columns(readers.staged_orders(spark, data_dir),
                                           ["order_id", "order_updated_at"])


REPEATED_ORDER_VERSIONS_SQL = _O + """
SELECT order_id, order_updated_at, COUNT(*) AS n_rows FROM o
GROUP BY order_id, order_updated_at HAVING COUNT(*) > 1
"""


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order rows whose customer id matches no staged customer."""
    return q.relationships_where(readers.staged_orders(spark, data_dir), "customer_id",
                                 readers.staged_customers(spark, data_dir),
                                 "customer_id").select("order_id", "customer_id")


ORPHAN_ORDERS_SQL = _OC + """
SELECT order_id, customer_id FROM o
WHERE customer_id IS NOT NULL AND customer_id NOT IN
      (SELECT customer_id FROM c WHERE customer_id IS NOT NULL)
"""


def curated_rowcount_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of curated orders against staged orders, and their difference."""
    return q.row_counts(readers.curated(spark, data_dir),
                        readers.staged_orders(spark, data_dir),
                        name_a="rows_curated", name_b="rows_staged")


CURATED_ROWCOUNT_MATCH_SQL = _OC + """
, co AS (""" + CURATED_ORDERS_SELECT_SQL + """)
SELECT a.n AS rows_curated, b.n AS rows_staged, abs(a.n - b.n) AS failures
FROM (SELECT COUNT(*) AS n FROM co) a, (SELECT COUNT(*) AS n FROM o) b
"""


def fewer_customers_than_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed customer rows must be strictly fewer than landed order rows."""
    return q.row_excess(read_table(spark, data_dir, "customer_docs"),
                        read_table(spark, data_dir, "order_docs"))


FEWER_CUSTOMERS_THAN_ORDERS_SQL = """
SELECT a.n AS rows_a, b.n AS rows_b,
       CASE WHEN a.n < b.n THEN 0 WHEN a.n = b.n THEN 1 ELSE a.n - b.n END AS failures
FROM (SELECT COUNT(*) AS n FROM customer_docs) a, (SELECT COUNT(*) AS n FROM order_docs) b
"""


def customer_id_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer id frequency pairs that differ between staged and curated orders."""
    return q.cardinality_equality(readers.staged_orders(spark, data_dir), "customer_id",
                                  readers.curated(spark, data_dir), "customer_id")


CUSTOMER_ID_CARDINALITY_SQL = _OC + """
, co AS (""" + CURATED_ORDERS_SELECT_SQL + """),
fa AS (SELECT customer_id, COUNT(*) AS num_rows FROM o GROUP BY customer_id),
fb AS (SELECT customer_id, COUNT(*) AS num_rows FROM co GROUP BY customer_id)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM fa EXCEPT SELECT * FROM fb)
UNION ALL
SELECT 'b_minus_a', * FROM (SELECT * FROM fb EXCEPT SELECT * FROM fa)
"""


def staged_vs_latest_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order_id, status, amount) tuples found in only one of staged orders and
    staged newest versions."""
    docs = readers.order_docs(spark, data_dir)
    cols = ["order_id", "order_status", "total_amount"]
    a = stage_orders(docs).select(*cols)
    b = stage_orders(readers.newest_order_versions(docs)).select(*cols)
    return q.equality(a, b)


NEWEST_ORDER_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY updated_at DESC NULLS LAST, _extracted_at DESC NULLS LAST, _id DESC) AS rn
  FROM order_docs) WHERE rn = 1
"""

NEWEST_CUSTOMER_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY _extracted_at DESC NULLS LAST, _id DESC) AS rn
  FROM customer_docs) WHERE rn = 1
"""

STAGED_VS_LATEST_EQUALITY_SQL = (
    "WITH a AS (SELECT order_id, status AS order_status, "
    "CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(12,2)) AS total_amount FROM order_docs), "
    "b AS (SELECT order_id, status AS order_status, "
    "CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(12,2)) AS total_amount FROM ("
    + NEWEST_ORDER_VERSIONS_SQL + ")) "
    """
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
""")


def hit_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views whose sequence number is not the previous one's plus one.

    Each view's predecessor within its session, in (seq, hit_id) order, is
    found by :func:`with_neighbours`, so a session with a huge share of all
    views still spreads over many tasks. Exact copies of a hit carry equal
    values and sit next to the original, so they are dropped after linking
    without a separate deduplication shuffle: the row after a copy still
    sees the right predecessor value.
    """
    hits = read_table(spark, data_dir, "web_hits").select("hit_id", "session_id", "seq")
    linked = with_neighbours(hits, ["session_id"], [F.col("seq").asc(), F.col("hit_id").asc()],
                             previous={"previous_seq": "seq", "__previous_hit": "hit_id"})
    distinct = linked.filter(F.col("__previous_hit").isNull()
                             | (F.col("__previous_hit") != F.col("hit_id")))
    return distinct.filter(F.col("previous_seq").isNotNull()
                           & (F.col("seq") != F.col("previous_seq") + 1)).drop("__previous_hit")


HIT_SEQUENCE_GAPS_SQL = """
WITH h AS (SELECT DISTINCT hit_id, session_id, seq FROM web_hits),
p AS (SELECT hit_id, session_id, seq,
             lag(seq) OVER (PARTITION BY session_id ORDER BY seq, hit_id) AS previous_seq
      FROM h)
SELECT hit_id, session_id, seq, previous_seq FROM p
WHERE previous_seq IS NOT NULL AND seq <> previous_seq + 1
"""


def segment_period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment periods that are empty or reversed, or that overlap the customer's next one."""
    periods = read_table(spark, data_dir, "segment_history")
    upper = F.coalesce(F.col("valid_to"), F.lit("9999-12-31").cast("date"))
    return q.mutually_exclusive_ranges(
        periods, "valid_from", upper, partition_by=["customer_id"], gaps="allowed",
        zero_length_range_allowed=False, tie_breakers=["period_id"],
        spread_groups=True).select(
        "period_id", "customer_id", "valid_from", "valid_to", "lower_ok", "next_ok")


SEGMENT_PERIOD_OVERLAPS_SQL = """
WITH r AS (SELECT *, COALESCE(valid_to, DATE '9999-12-31') AS upper FROM segment_history),
f AS (SELECT *,
        COALESCE(valid_from < upper, FALSE) AS lower_ok,
        CASE WHEN lead(1) OVER w IS NULL THEN TRUE
             ELSE COALESCE(upper <= lead(valid_from) OVER w, FALSE) END AS next_ok
      FROM r
      WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS LAST, upper, period_id))
SELECT period_id, customer_id, valid_from, valid_to, lower_ok, next_ok FROM f
WHERE NOT lower_ok OR NOT next_ok
"""


def landed_columns_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected order-document columns that are missing, and unexpected ones."""
    # The files' own schema: the declared one would always match itself.
    landed = spark.read.parquet(table_path(data_dir, "order_docs"))
    return q.columns_match(landed, ORDER_DOC_COLUMNS)


LANDED_COLUMNS_MATCH_SQL = """
WITH have AS (SELECT column_name FROM (DESCRIBE order_docs)),
want AS (SELECT unnest(['_id', 'order_id', 'customer_id', 'customer_name', 'customer_email',
                        'status', 'total_amount', 'currency', 'items', 'shipping_address',
                        'created_at', 'updated_at', '_extracted_at']) AS column_name)
SELECT column_name, 'missing' AS problem FROM want
WHERE lower(column_name) NOT IN (SELECT lower(column_name) FROM have)
UNION ALL
SELECT column_name, 'unexpected' FROM have
WHERE lower(column_name) NOT IN (SELECT lower(column_name) FROM want)
"""


def raw_order_check_specs(docs: DataFrame, customers: DataFrame) -> list[q.CheckSpec]:
    """The fixed suite of checks on landed order documents, before staging."""
    status = F.col("status")
    zip_share = F.try_divide(F.count("shipping_address.zip").cast("double"),
                             F.count(F.lit(1)).cast("double"))
    return [
        q.CheckSpec("order_docs", "not_null_order_id", None, base=docs,
                    row_failures=F.count_if(F.col("order_id").isNull())),
        q.CheckSpec("order_docs", "not_null_customer_id", None, base=docs,
                    row_failures=F.count_if(F.col("customer_id").isNull())),
        q.CheckSpec("order_docs", "unique_id", None,
                    failures_df=q.count_rows(q.unique(docs, "_id"))),
        q.CheckSpec("order_docs", "accepted_status", None, base=docs,
                    row_failures=F.count_distinct(F.when(
                        status.isNotNull() & ~status.isin(ORDER_STATUSES), status))),
        q.CheckSpec("order_docs", "negative_amount", None, base=docs,
                    row_failures=F.count_if(F.col("total_amount") < 0)),
        q.CheckSpec("order_docs", "update_before_create", None, base=docs,
                    row_failures=F.count_if(F.col("updated_at") < F.col("created_at"))),
        q.CheckSpec("order_docs", "orphan_customer", None,
                    failures_df=q.count_rows(q.relationships_where(
                        docs, "customer_id", customers, "customer_id"))),
        q.CheckSpec("order_docs", "zip_share", None, base=docs,
                    row_failures=F.when(F.coalesce(zip_share < MIN_ZIP_SHARE, F.lit(False)),
                                        F.lit(1)).otherwise(F.lit(0))),
    ]


def raw_order_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report over the landed order documents: check, failures, status."""
    specs = raw_order_check_specs(readers.order_docs(spark, data_dir),
                                  readers.customer_docs(spark, data_dir))
    return q.quality_report(specs).select("check", "failures", "status")


RAW_ORDER_CHECKS_SQL = """
WITH r AS (
SELECT 1 AS k, 'not_null_order_id' AS "check",
       (SELECT COUNT(*) FROM order_docs WHERE order_id IS NULL) AS failures
UNION ALL SELECT 2, 'not_null_customer_id',
       (SELECT COUNT(*) FROM order_docs WHERE customer_id IS NULL)
UNION ALL SELECT 3, 'unique_id',
       (SELECT COUNT(*) FROM (SELECT _id FROM order_docs WHERE _id IS NOT NULL
                              GROUP BY _id HAVING COUNT(*) > 1))
UNION ALL SELECT 4, 'accepted_status',
       (SELECT COUNT(DISTINCT status) FROM order_docs WHERE status NOT IN
        ('pending', 'processing', 'completed', 'cancelled', 'refunded'))
UNION ALL SELECT 5, 'negative_amount',
       (SELECT COUNT(*) FROM order_docs WHERE total_amount < 0)
UNION ALL SELECT 6, 'update_before_create',
       (SELECT COUNT(*) FROM order_docs WHERE updated_at < created_at)
UNION ALL SELECT 7, 'orphan_customer',
       (SELECT COUNT(*) FROM order_docs WHERE customer_id IS NOT NULL AND customer_id NOT IN
        (SELECT customer_id FROM customer_docs WHERE customer_id IS NOT NULL))
UNION ALL SELECT 8, 'zip_share',
       (SELECT CASE WHEN CAST(COUNT(shipping_address.zip) AS DOUBLE) / COUNT(*) < 0.95
                    THEN 1 ELSE 0 END FROM order_docs))
SELECT "check", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM r ORDER BY k
"""

# Validation rules for landed orders, in the order they are tested.
QUARANTINE_RULES = ["null_order_id", "null_customer_id", "null_amount", "negative_amount",
                    "bad_status", "update_before_create"]


def quarantine_reason(docs: DataFrame):
    """The first broken validation rule of an order document, or NULL."""
    status = F.col("status")
    return (F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
            .when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
            .when(F.col("total_amount").isNull(), F.lit("null_amount"))
            .when(F.col("total_amount") < 0, F.lit("negative_amount"))
            .when(status.isNull() | ~status.isin(ORDER_STATUSES), F.lit("bad_status"))
            .when(F.col("updated_at") < F.col("created_at"), F.lit("update_before_create")))


def quarantine_bad_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed orders into clean rows and quarantined rows with a reason.

    Clean rows are published as the landed ``order_docs`` table and the rest
    as ``order_docs_quarantine``; the quarantined rows are returned.
    """
    docs = readers.order_docs(spark, data_dir)
    reason = quarantine_reason(docs)
    root = run_folder(spark, "quarantine")
    publish_table(docs.filter(reason.isNull()), root, "order_docs")
    publish_table(docs.select("_id", "order_id", reason.alias("reason"))
                  .filter(F.col("reason").isNotNull()), root, "order_docs_quarantine")
    return read_published(spark, root, "order_docs_quarantine")


QUARANTINE_BAD_ORDERS_SQL = """
SELECT _id, order_id, reason FROM (
  SELECT _id, order_id,
         CASE WHEN order_id IS NULL THEN 'null_order_id'
              WHEN customer_id IS NULL THEN 'null_customer_id'
              WHEN total_amount IS NULL THEN 'null_amount'
              WHEN total_amount < 0 THEN 'negative_amount'
              WHEN status IS NULL OR status NOT IN
                   ('pending', 'processing', 'completed', 'cancelled', 'refunded')
                   THEN 'bad_status'
              WHEN updated_at < created_at THEN 'update_before_create' END AS reason
  FROM order_docs) WHERE reason IS NOT NULL
"""
