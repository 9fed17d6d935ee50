"""Landing the text dump of a document store. All documents here are made up for the tests."""

import datetime as dt

from storeflow.plans import refresh as rf
from storeflow.sources import tables
from storeflow.sources.exports import parse_documents
from storeflow.sources.schemas import CUSTOMER_DOC, ORDER_DOC

RUN = "2025-01-01 06:00:00"
WRAPPED = ('{"_id": {"$oid": "a1"}, "order_id": "O-1", "total_amount": {"$numberDouble": "12.5"}, '
           '"created_at": {"$date": {"$numberLong": "1704110400123"}}, '
           '"updated_at": {"$date": "2024-01-01T10:00:00.5-03:00"}, "unknown": [1], '
           '"items": [{"product_id": "P", "qty": {"$numberInt": "2"}, "price": 3}]}')
PLAIN = ('{"order_id": "O-1", "_id": "a1", "updated_at": "2024-01-01T13:00:00.500Z", "currency": null, '
         '"items": [{"price": 3.0, "qty": 2, "product_id": "P"}], "total_amount": 12.50, '
         '"created_at": "2024-01-01T12:00:00.123Z"}')


def test_wrapped_and_plain_values_are_equal(spark):
    docs, rejected = parse_documents(spark.createDataFrame([(WRAPPED,), (PLAIN,)], "doc string"), ORDER_DOC, RUN)
    first, second = docs.drop("_extracted_at").collect()
    assert first == second
    assert first.created_at == dt.datetime(2024, 1, 1, 12, 0, 0, 123_000)
    assert first.updated_at == dt.datetime(2024, 1, 1, 13, 0, 0, 500_000)
    assert first["items"][0].qty == 2 and first.total_amount == 12.5 and first.shipping_address is None
    assert docs.selectExpr("string(unix_seconds(_extracted_at))").first()[0] == "1735711200"
    assert rejected.count() == 0


def test_lines_that_do_not_fit_are_set_aside_whole(spark):
    bad = [None, "", "[]", "7", '{"order_id": "O-2"', '{"total_amount": "n/a"}', '{"created_at": "soon"}',
           '{"items": [{"qty": 1.5}]}', '{"items": "none"}', '{"order_id": "O-3"} tail', '{},{}']
    good = ["{}", r'{"customer_name": "a {\"$oid\": \"b\"} \u00e9\n"}']
    lines = spark.createDataFrame([(i, doc) for i, doc in enumerate(bad + good)], "line int, doc string")
    docs, rejected = parse_documents(lines, ORDER_DOC, RUN)
    assert sorted(row.line for row in rejected.collect()) == list(range(len(bad)))
    assert {row.customer_name for row in docs.collect()} == {None, 'a {"$oid": "b"} é\n'}


def test_refresh_reads_wrapped_json_files(spark, tmp_path):
    (tmp_path / "orders.json").write_text(WRAPPED + "\n" + '{"order_id"\n')
    (tmp_path / "customers.json").write_text('{"customer_id": "C", "created_at": {"$date": "2024-01-01T00:00:00Z"}}\n')
    sources = {"order_docs": str(tmp_path / "orders.json"), "customer_docs": str(tmp_path / "customers.json")}
    rf.extract(spark, sources, str(tmp_path / "w"), RUN, source_format="json")
    landed = tables.read_published(spark, str(tmp_path / "w/landed"), "order_docs").first()
    assert landed.created_at == dt.datetime(2024, 1, 1, 12, 0, 0, 123_000) and landed._extracted_at is not None
    assert tables.read_published(spark, str(tmp_path / "w/rejected"), "order_docs").count() == 1
    assert tables.read_published(spark, str(tmp_path / "w/landed"), "customer_docs").schema.names == CUSTOMER_DOC.names


def test_every_dumped_order_is_landed_or_set_aside(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/document_dump.parquet").where("collection = 'orders'")
    docs, rejected = parse_documents(lines, ORDER_DOC, RUN)
    assert docs.count() + rejected.count() == lines.count() and docs.count() > 9 * rejected.count()
