import pytest
from pyspark.sql import functions as F

from storeflow.functions.parsing import normalise_status, parse_amount, parse_local_time
from storeflow.plans import history, reports
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["unified_order_history", "customer_segment_snapshot",
                                  "merge_customer_dimension"])
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(history, name)(spark, sf001), getattr(history, name.upper() + "_SQL"),
                sf001)


def test_incremental_equals_full_build(spark, sf001):
    assert_same(history.incremental_curated_orders(spark, sf001), reports.CURATED_FROM_LATEST_SQL,
                sf001)


def test_dimension_independent_of_batch_split(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/customer_docs.parquet")
    import uuid
    results = []
    for parts in (1, 3, 7):
        batches = history.split_by_landing(docs, history.landing_cutoffs(docs, parts))
        root = f"{spark.sparkContext.getCheckpointDir()}/dim-{uuid.uuid4().hex}"
        dim = history.merge_customer_batches(spark, batches + batches[-1:], root)
        results.append(sorted(map(tuple, dim.collect()), key=repr))
    assert results[0] == results[1] == results[2]


def test_parsers(spark):
    # made-up export values for the test
    rows = [(" 1.234,56 ", "2023-03-22T02:02:17-03:00", " COMPLETED "),
            ("99,995", "18/03/2023 17:42", "canceled"),
            ("n/d", "31/02/2023 10:00", None),
            ("", "2022-08-17 18:09:53", "Pending"),
            ("1234.565", None, "refunded")]
    df = spark.createDataFrame(rows, "a string, t string, s string")
    out = df.select(parse_amount("a").cast("string"), parse_local_time("t").cast("string"),
                    normalise_status("s")).collect()
    assert [tuple(r) for r in out] == [
        ("1234.56", "2023-03-22 02:02:17", "completed"),
        ("100.00", "2023-03-18 17:42:00", "cancelled"),
        (None, None, None),
        (None, "2022-08-17 18:09:53", "pending"),
        ("1234.57", None, "refunded")]


def test_incremental_rerun_changes_nothing(spark, sf001):
    import uuid
    orders = spark.read.parquet(f"{sf001}/order_docs.parquet")
    customers = spark.read.parquet(f"{sf001}/customer_docs.parquet")
    root = f"{spark.sparkContext.getCheckpointDir()}/inc-{uuid.uuid4().hex}"
    curator = history.IncrementalCurator(spark, root)
    micros = orders.agg(F.percentile_approx(F.unix_micros("_extracted_at"), 0.5)).first()[0]
    curator.run(orders, customers, upto=micros)
    first = sorted(map(tuple, curator.run(orders, customers).collect()), key=repr)
    cutoff = curator.cutoffs()
    second = sorted(map(tuple, curator.run(orders, customers).collect()), key=repr)
    assert first == second and curator.cutoffs() == cutoff
