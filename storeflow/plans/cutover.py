"""Comparing the previous order system's exports with the current documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.business import cast_money
from storeflow.functions.parsing import normalise_status, parse_amount, parse_local_time
from storeflow.operators import quality as q
from storeflow.plans import readers
from storeflow.plans.checks import NEWEST_ORDER_VERSIONS_SQL
from storeflow.sources.collections import read_table
from storeflow.workspace import cut_lineage


def _current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.newest_order_versions(readers.order_docs(spark, data_dir)).select(
        "order_id", "customer_id", normalise_status("status").alias("status"),
        cast_money("total_amount").alias("amount"), "created_at")


def _exported_orders(export: DataFrame) -> DataFrame:
    """Typed rows of an export, exact repeats counted once."""
    return export.distinct().select(
        "order_id", "customer_id", normalise_status("status").alias("status"),
        parse_amount("total_amount").alias("amount"), parse_local_time("created_at").alias("created_at"))


def differing_orders(archived: DataFrame, current: DataFrame) -> DataFrame:
    """Archived (order_id, status, amount) whose status or amount is another one in ``current``.

    NULL equals NULL only. Repeated archived rows count once, and order ids found
    on one side only give no row.
    """
    old = archived.select("order_id", F.col("status").alias("archived_status"), F.col("amount").alias("archived_amount")).distinct()
    new = current.select("order_id", F.col("status").alias("current_status"), F.col("amount").alias("current_amount"))
    return old.join(new, "order_id").withColumns({
        "status_differs": ~F.col("archived_status").eqNullSafe(F.col("current_status")),
        "amount_differs": ~F.col("archived_amount").eqNullSafe(F.col("current_amount"))}).where("status_differs or amount_differs")


def archived_vs_current_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of both archived exports that differ from the newest current version."""
    exports = read_table(spark, data_dir, "archived_orders").unionByName(read_table(spark, data_dir, "cutover_orders"))
    return differing_orders(_exported_orders(exports), _current_orders(spark, data_dir))


_AMOUNT_SQL = """TRY_CAST(CASE WHEN regexp_matches(trim(total_amount), '^-?[0-9]+(\\.[0-9]+)?$') THEN trim(total_amount)
    WHEN regexp_matches(trim(total_amount), '^-?[0-9]{1,3}(\\.[0-9]{3})*,[0-9]+$|^-?[0-9]+,[0-9]+$')
    THEN replace(replace(trim(total_amount), '.', ''), ',', '.') END AS DECIMAL(12,2))"""
_STATUS_SQL = "CASE lower(trim(status)) WHEN 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END"
_CURRENT_SQL = (f"SELECT order_id, customer_id, {_STATUS_SQL} AS status, "
                "CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(12,2)) AS amount, created_at FROM (" + NEWEST_ORDER_VERSIONS_SQL + ")")

ARCHIVED_VS_CURRENT_OVERLAP_SQL = f"""
WITH a AS (SELECT DISTINCT order_id, {_STATUS_SQL} AS status, {_AMOUNT_SQL} AS amount
           FROM (SELECT * FROM archived_orders UNION ALL BY NAME SELECT * FROM cutover_orders)),
c AS ({_CURRENT_SQL})
SELECT a.order_id, a.status AS archived_status, a.amount AS archived_amount, c.status AS current_status,
       c.amount AS current_amount, a.status IS DISTINCT FROM c.status AS status_differs,
       a.amount IS DISTINCT FROM c.amount AS amount_differs
FROM a JOIN c ON a.order_id = c.order_id
WHERE a.status IS DISTINCT FROM c.status OR a.amount IS DISTINCT FROM c.amount
"""

# Both systems ran side by side in this month, and only completed orders have to agree.
SIGNED_OFF = "status = 'completed' and created_at >= timestamp_ntz'2024-01-01' and created_at < timestamp_ntz'2024-02-01'"


def sign_off(a: DataFrame, b: DataFrame, where: str | None = None, where_b: str | None = None) -> DataFrame:
    """Failures of four checks that the orders ``a`` are those of ``b``: equal row
    counts, every order known, equal orders per customer and equal amounts.

    ``where`` filters the rows of ``a`` and ``where_b`` those of ``b``. Missing and
    unexpected amounts count, and so does the difference between their numbers.
    """
    a, b = cut_lineage(a), cut_lineage(b)
    one_sided = q.equality(a, b, ["order_id", "amount"], where=where, where_b=where_b)
    only_a, only_b = (F.count_if(F.col("which_diff") == side) for side in ("a_minus_b", "b_minus_a"))
    failures = {
        "equal_rowcount": q.row_counts(a, b, where=where, where_b=where_b).select("failures"),
        "relationships": q.count_rows(q.relationships_where(a, "order_id", b, "order_id", where, where_b)),
        "cardinality_equality": q.count_rows(q.cardinality_equality(a, "customer_id", b, "customer_id", where, where_b)),
        "equality": one_sided.agg((only_a + only_b + F.abs(only_a - only_b)).alias("failures")),
    }
    report = None
    for check, counted in failures.items():
        row = counted.select(F.lit(check).alias("check"), F.col("failures").cast("long").alias("failures"))
        report = row if report is None else report.unionByName(row)
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("error"))


def cutover_signoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the completed orders of the month in which both systems ran against each other."""
    return sign_off(_exported_orders(read_table(spark, data_dir, "cutover_orders")),
                    _current_orders(spark, data_dir), SIGNED_OFF, SIGNED_OFF)


CUTOVER_SIGNOFF_SQL = f"""
WITH x AS (SELECT order_id, customer_id, {_STATUS_SQL} AS status, {_AMOUNT_SQL} AS amount,
                  coalesce(try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(created_at), '%d/%m/%Y %H:%M'),
                           try_strptime(left(trim(created_at), 19), '%Y-%m-%dT%H:%M:%S')) AS created_at
           FROM (SELECT DISTINCT * FROM cutover_orders)),
a AS (SELECT * FROM x WHERE status = 'completed' AND date_trunc('month', created_at) = DATE '2024-01-01'),
b AS (SELECT * FROM ({_CURRENT_SQL}) WHERE status = 'completed' AND date_trunc('month', created_at) = DATE '2024-01-01'),
ca AS (SELECT customer_id, count(*) AS n FROM a GROUP BY 1), cb AS (SELECT customer_id, count(*) AS n FROM b GROUP BY 1),
ea AS (SELECT order_id, amount FROM a EXCEPT SELECT order_id, amount FROM b),
eb AS (SELECT order_id, amount FROM b EXCEPT SELECT order_id, amount FROM a),
r AS (SELECT 'equal_rowcount' AS "check", abs((SELECT count(*) FROM a) - (SELECT count(*) FROM b)) AS failures
      UNION ALL SELECT 'relationships', (SELECT count(*) FROM a WHERE order_id NOT IN (SELECT order_id FROM b WHERE order_id IS NOT NULL))
      UNION ALL SELECT 'cardinality_equality', (SELECT count(*) FROM (FROM ca EXCEPT FROM cb)) + (SELECT count(*) FROM (FROM cb EXCEPT FROM ca))
      UNION ALL SELECT 'equality', (SELECT count(*) FROM ea) + (SELECT count(*) FROM eb)
                                   + abs((SELECT count(*) FROM ea) - (SELECT count(*) FROM eb)))
SELECT *, CASE failures WHEN 0 THEN 'pass' ELSE 'error' END AS status FROM r
"""
