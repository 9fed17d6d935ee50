"""Plan and property tests: what Spark will run, not only what it returns."""

import re

import pytest
from pyspark.sql import functions as F

from storeflow.plans import checks, core, enrichment, readers, reports


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


JOBS = [core.staging_checks, core.order_report, core.customer_report,
        reports.category_qty_by_state, reports.status_counts_by_customer,
        enrichment.order_item_lines, enrichment.hit_url_parameters,
        enrichment.order_amount_reconciliation, enrichment.utm_source_revenue,
        checks.raw_order_checks, checks.hit_sequence_gaps]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    text = formatted(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_curated_scans_skip_items(spark, sf001):
    for df in (readers.curated(spark, sf001), readers.summary(spark, sf001)):
        schemas = re.findall(r"ReadSchema: (struct<.*>)", formatted(df))
        assert schemas and all("items" not in s for s in schemas)


def test_filters_reach_the_scan(spark, sf001):
    df = readers.order_docs(spark, sf001).filter(F.col("total_amount") < 0).select("order_id")
    text = formatted(df)
    assert "PushedFilters: [IsNotNull(total_amount), LessThan(total_amount,0.0)]" in text
    assert "ReadSchema: struct<order_id:string,total_amount:double>" in text


def test_newest_versions_limit_before_shuffle(spark, sf001):
    text = formatted(reports.latest_order_versions(spark, sf001))
    assert re.search(r"WindowGroupLimit[\s\S]*Partial", text)


def test_ordered_checks_avoid_single_partition(spark, sf001):
    for df in (checks.hit_sequence_gaps(spark, sf001),
               checks.segment_period_overlaps(spark, sf001)):
        text = formatted(df)
        assert "SinglePartition" not in text.split("BroadcastExchange")[0]


def test_lifetime_value_sums_completed_revenue_of_known_customers(spark, sf001):
    summary = readers.summary(spark, sf001)
    orders = readers.staged_orders(spark, sf001)
    customers = readers.staged_customers(spark, sf001)
    known = orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    # each order counts once per matching customer row
    fan = customers.groupBy("customer_id").count()
    expected = (known.join(fan, "customer_id").filter(F.col("order_status") == "completed")
                .agg(F.sum(F.col("total_amount") * F.col("count"))).first()[0])
    assert summary.agg(F.sum("lifetime_value")).first()[0] == expected


def test_deduplication_is_idempotent(spark, sf001):
    once = readers.newest_order_versions(readers.order_docs(spark, sf001))
    twice = readers.newest_order_versions(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
