"""One report over every kind of data quality check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.business import ORDER_STATUSES
from storeflow.operators import quality as q
from storeflow.plans import checks, readers
from storeflow.plans.params import DEFAULT_AS_OF

# Checks whose failures are the rows they return.
COUNTED = [
    checks.banned_status_values, checks.negative_amounts, checks.update_before_create,
    checks.blank_customer_emails, checks.states_without_zip, checks.single_currency_states,
    checks.zip_fill_rate, checks.repeated_order_versions, checks.orphan_orders,
    checks.customer_id_cardinality, checks.hit_sequence_gaps, checks.segment_period_overlaps,
    checks.landed_columns_match,
]


def all_checks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure count and status of twenty checks, one of each kind.

    The recency check takes the newest order's creation time as the present.
    Comparing two tables row by row also counts how far their numbers of
    differing rows are apart.
    """
    orders = readers.staged_orders(spark, data_dir)
    newest = orders.agg(F.max("order_created_at")).first()[0] or DEFAULT_AS_OF
    found = {check.__name__: q.count_rows(check(spark, data_dir)) for check in COUNTED}
    found["order_recency"] = q.count_rows(checks.order_recency(spark, data_dir, as_of=newest))
    for check in (checks.curated_rowcount_match, checks.fewer_customers_than_orders):
        found[check.__name__] = check(spark, data_dir).agg(F.sum("failures").alias("failures"))
    only_a = F.count_if(F.col("which_diff") == "a_minus_b")
    only_b = F.count_if(F.col("which_diff") == "b_minus_a")
    found["staged_vs_latest_equality"] = checks.staged_vs_latest_equality(spark, data_dir).agg(
        (only_a + only_b + F.abs(only_a - only_b)).alias("failures"))
    specs = [q.CheckSpec("", name, None, failures_df=failures) for name, failures in found.items()]
    specs += [q.not_null_spec("", orders, "order_id"), q.unique_spec("", orders, "order_id"),
              q.accepted_values_spec("", orders, "order_status", ORDER_STATUSES)]
    return q.quality_report(specs).select("check", "failures", "status")
