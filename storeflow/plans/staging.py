"""Staging views: rename, type and flatten landed documents.

Staging is a single projection over the landed table. It neither filters nor
deduplicates, so repeated and superseded versions reach the checks. Spark
prunes nested fields, so a query that reads only the shipping city scans
only that leaf of the address struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.functions.business import cast_money
from storeflow.functions.documents import address_field
from storeflow.plans.params import run_ts_column

STG_ORDERS_COLUMNS = [
    "order_id", "customer_id", "customer_name", "customer_email", "order_status",
    "total_amount", "currency", "shipping_city", "shipping_state", "shipping_zip",
    "items_raw", "order_created_at", "order_updated_at", "_extracted_at", "_loaded_at",
]

STG_CUSTOMERS_COLUMNS = [
    "customer_id", "customer_name", "customer_email", "phone", "segment",
    "customer_created_at", "_extracted_at", "_loaded_at",
]


def _extracted_at(raw: DataFrame) -> Column:
    """Extraction time, also accepted under the ingestion tool's column name."""
    if "_extracted_at" in raw.columns:
        return F.col("_extracted_at")
    if "_airbyte_emitted_at" in raw.columns:
        return F.col("_airbyte_emitted_at").cast("timestamp")
    return F.lit(None).cast("timestamp")


def _ntz(raw: DataFrame, column: str) -> Column:
    if column not in raw.columns:
        return F.lit(None).cast("timestamp_ntz")
    dtype = raw.schema[column].dataType
    c = F.col(column)
    return c if isinstance(dtype, T.TimestampNTZType) else c.cast("timestamp_ntz")


def stage_orders(raw: DataFrame, run_ts=None) -> DataFrame:
    """Typed staging rows of landed order documents, one per input row."""
    return raw.select(
        F.col("order_id"),
        F.col("customer_id"),
        F.col("customer_name"),
        F.col("customer_email"),
        F.col("status").alias("order_status"),
        cast_money("total_amount").alias("total_amount"),
        F.col("currency"),
        address_field(raw, "shipping_address", "city").alias("shipping_city"),
        address_field(raw, "shipping_address", "state").alias("shipping_state"),
        address_field(raw, "shipping_address", "zip").alias("shipping_zip"),
        F.col("items").alias("items_raw"),
        _ntz(raw, "created_at").alias("order_created_at"),
        _ntz(raw, "updated_at").alias("order_updated_at"),
        _extracted_at(raw).alias("_extracted_at"),
        run_ts_column(run_ts).alias("_loaded_at"),
    )


def stage_customers(raw: DataFrame, run_ts=None) -> DataFrame:
    """Typed staging rows of landed customer documents, one per input row.

    Names and e-mails are copied as they are: no trimming, case folding or
    blank handling, so the checks see the data as landed.
    """
    return raw.select(
        F.col("customer_id"),
        F.col("name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        F.col("phone"),
        F.col("segment"),
        _ntz(raw, "created_at").alias("customer_created_at"),
        _extracted_at(raw).alias("_extracted_at"),
        run_ts_column(run_ts).alias("_loaded_at"),
    )
