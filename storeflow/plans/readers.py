"""Shorthands that read a data folder's tables and stage them.

Every packaged job takes the data folder as an argument and reads its tables
through these helpers, so the stage and curation rules live in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators.dedup import deduplicate
from storeflow.plans.marts import curated_orders, customer_summary
from storeflow.plans.params import DEFAULT_RUN_TS
from storeflow.plans.staging import stage_customers, stage_orders
from storeflow.sources.collections import read_table


def order_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_docs")


def customer_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_docs")


def staged_orders(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return stage_orders(order_docs(spark, data_dir), run_ts)


def staged_customers(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return stage_customers(customer_docs(spark, data_dir), run_ts)


# Customers placing at least this share of all orders are joined map-side.
HOT_CUSTOMER_SHARE = 0.01


def curated(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return curated_orders(staged_orders(spark, data_dir, run_ts),
                          staged_customers(spark, data_dir, run_ts), run_ts,
                          hot_key_share=HOT_CUSTOMER_SHARE)


def summary(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return customer_summary(staged_orders(spark, data_dir, run_ts),
                            staged_customers(spark, data_dir, run_ts), run_ts)


def newest_order_versions(docs: DataFrame) -> DataFrame:
    """One whole document per order id: latest update (NULL oldest), then latest
    landing, then greatest ``_id``. NULL order ids form one group."""
    return deduplicate(docs, ["order_id"], [
        F.col("updated_at").desc_nulls_last(),
        F.col("_extracted_at").desc_nulls_last(),
        F.col("_id").desc_nulls_last(),
    ])


def newest_customer_versions(docs: DataFrame) -> DataFrame:
    """One whole document per customer id: latest landing, then greatest ``_id``."""
    return deduplicate(docs, ["customer_id"], [
        F.col("_extracted_at").desc_nulls_last(),
        F.col("_id").desc_nulls_last(),
    ])
