"""Rules of landing, committing and merging, each on rows written out here."""

import datetime as dt

from pyspark.sql import functions as F

from storeflow.plans.checks import landed_columns_match
from storeflow.plans.history import IncrementalCurator
from storeflow.sources import tables
from storeflow.sources.schemas import CUSTOMER_DOC, ORDER_DOC


def test_landed_columns_are_those_of_the_files(spark, tmp_path):
    names = ["_id", "order_id", "customer_id", "customer_name", "customer_email", "STATUS", "total_amount",
             "items", "shipping_address", "created_at", "updated_at", "_extracted_at", "coupon"]
    spark.range(1).select(*[F.lit("x").alias(n) for n in names]).write.parquet(f"{tmp_path}/order_docs.parquet")
    found = sorted(map(tuple, landed_columns_match(spark, str(tmp_path)).collect()))
    assert found == [("coupon", "unexpected"), ("currency", "missing")]


def test_the_newest_commit_is_read_whatever_its_name(spark, tmp_path):
    root = str(tmp_path)
    tables.publish_table(spark.range(3), root, "t", version_prefix="run-2025")
    tables.publish_table(spark.range(5), root, "t", version_prefix="run-2024")
    assert tables.read_published(spark, root, "t").count() == 5
    assert tables.land_full_refresh(spark.range(7), root, "t").count() == 7


def test_a_marker_that_was_never_finished_is_ignored(spark, tmp_path):
    root = str(tmp_path)
    tables.publish_table(spark.range(3), root, "t")
    (tmp_path / "t" / "_commits" / ".99999999999999999999-00000000").write_text("")
    assert tables.read_published(spark, root, "t").count() == 3


def test_orders_landed_before_the_newest_customer_are_merged(spark, tmp_path):
    def docs(schema, rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    def order(number, day):
        return {"_id": f"o{number}", "order_id": f"ORD-{number}", "customer_id": "CUST-1",
                "_extracted_at": dt.datetime(2024, 1, day)}

    customers = docs(CUSTOMER_DOC, [{"_id": "c1", "customer_id": "CUST-1", "_extracted_at": dt.datetime(2024, 1, 20)}])
    curator = IncrementalCurator(spark, str(tmp_path))
    assert curator.run(docs(ORDER_DOC, [order(1, 2)]), customers).count() == 1
    # The second order landed after the first, yet before the customer.
    assert curator.run(docs(ORDER_DOC, [order(1, 2), order(2, 9)]), customers).count() == 2
