"""The assertion suites run on the staging views and on the curated tables.

Each suite is a list of checks reported by :func:`quality_report`; row-level
assertions on one table are fused into one aggregation pass over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeflow.functions.business import ORDER_STATUSES
from storeflow.operators.quality import (
    CheckSpec,
    accepted_values_spec,
    not_null_spec,
    quality_report,
    unique_spec,
)

# Value bands and value segments accepted by the curated checks.
TICKET_LABELS = ["baixo", "medio", "alto", "premium"]
SEGMENT_LABELS = ["champion", "loyal", "potential", "new"]

REPORT_SCHEMA = "model string, check string, column_name string, failures bigint, status string"


def staging_suite(stg_orders: DataFrame, stg_customers: DataFrame) -> list[CheckSpec]:
    """Eight assertions on the staging views."""
    return [
        not_null_spec("stg_orders", stg_orders, "order_id"),
        not_null_spec("stg_orders", stg_orders, "customer_id"),
        not_null_spec("stg_orders", stg_orders, "total_amount"),
        unique_spec("stg_orders", stg_orders, "order_id"),
        accepted_values_spec("stg_orders", stg_orders, "order_status", ORDER_STATUSES),
        not_null_spec("stg_customers", stg_customers, "customer_id"),
        not_null_spec("stg_customers", stg_customers, "customer_email"),
        unique_spec("stg_customers", stg_customers, "customer_id"),
    ]


def curated_suite(curated_orders: DataFrame, summary: DataFrame) -> list[CheckSpec]:
    """Eight assertions on the curated tables."""
    return [
        not_null_spec("curated_orders", curated_orders, "order_id"),
        not_null_spec("curated_orders", curated_orders, "is_completed"),
        unique_spec("curated_orders", curated_orders, "order_id"),
        accepted_values_spec("curated_orders", curated_orders, "ticket_categoria", TICKET_LABELS),
        not_null_spec("curated_customers_summary", summary, "customer_id"),
        not_null_spec("curated_customers_summary", summary, "lifetime_value"),
        unique_spec("curated_customers_summary", summary, "customer_id"),
        accepted_values_spec("curated_customers_summary", summary, "rfm_segment", SEGMENT_LABELS),
    ]


def staging_report(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    return quality_report(staging_suite(stg_orders, stg_customers))


def curated_report(curated_orders: DataFrame, summary: DataFrame) -> DataFrame:
    return quality_report(curated_suite(curated_orders, summary))
