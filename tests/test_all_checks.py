from pyspark.sql import functions as F

from storeflow.operators import quality as q
from storeflow.plans import checks
from storeflow.plans.all_checks import all_checks_report
from storeflow.plans.core import staging_checks


def test_report_holds_every_check_once_with_its_failures(spark, sf0001):
    report = {row["check"]: row for row in all_checks_report(spark, sf0001).collect()}
    assert len(report) == 20
    for check in (checks.orphan_orders, checks.zip_fill_rate, checks.landed_columns_match):
        assert report[check.__name__].failures == check(spark, sf0001).count()
    staged = staging_checks(spark, sf0001).where("model = 'stg_orders'").collect()
    for row in staged:
        if row["check"] in ("unique", "accepted_values") or row.column_name == "order_id":
            assert report[row["check"]].failures == row.failures
    assert all((row.status == "pass") == (row.failures == 0) for row in report.values())


def test_two_table_and_range_checks_take_a_filter(spark):
    a, b = spark.range(6).withColumn("end", F.col("id") + 2), spark.range(4)
    assert q.equal_rowcount(a, b, where="id < 4").count() == 0
    assert q.fewer_rows_than(a, b, where="id < 3").count() == 0
    assert q.cardinality_equality(a, "id", b, "id", where="id < 4").count() == 0
    assert q.equality(a.select("id"), b, where="id < 4").count() == 0
    assert q.mutually_exclusive_ranges(a, "id", "end", where="id % 2 = 0").count() == 0
    assert q.mutually_exclusive_ranges(a, "id", "end").count() == 5
