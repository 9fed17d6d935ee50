"""Explicit schemas of the landed collections and lookup tables.

Documents are read with these schemas rather than by inference, so that a
missing field becomes a typed NULL column and nested shapes stay fixed.
Every field is nullable: nothing in the source enforces presence.
"""

from __future__ import annotations

from pyspark.sql import types as T

ITEM = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
])

ITEMS = T.ArrayType(ITEM)

ADDRESS = T.StructType([
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
])

ORDER_DOC = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("items", ITEMS),
    T.StructField("shipping_address", ADDRESS),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("_extracted_at", T.TimestampType()),
])

CUSTOMER_DOC = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("_extracted_at", T.TimestampType()),
])

ARCHIVED_ORDER = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("shipping_city", T.StringType()),
    T.StructField("shipping_state", T.StringType()),
    T.StructField("shipping_zip", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

SEGMENT_PERIOD = T.StructType([
    T.StructField("period_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("recorded_at", T.TimestampType()),
])

WEB_HIT = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("hit_at", T.TimestampNTZType()),
    T.StructField("url", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("order_id", T.StringType()),
])

ZIP_AREA = T.StructType([
    T.StructField("zip", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

DEPOT = T.StructType([
    T.StructField("depot_id", T.LongType()),
    T.StructField("depot_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("opened_on", T.DateType()),
])

PRODUCT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("active", T.BooleanType()),
])

TABLE_SCHEMAS = {
    "order_docs": ORDER_DOC,
    "customer_docs": CUSTOMER_DOC,
    "archived_orders": ARCHIVED_ORDER,
    "cutover_orders": ARCHIVED_ORDER,
    "segment_history": SEGMENT_PERIOD,
    "web_hits": WEB_HIT,
    "zip_areas": ZIP_AREA,
    "depots": DEPOT,
    "products": PRODUCT,
}
