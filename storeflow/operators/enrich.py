"""DataFrame-level forms of the column rules, for use with ``DataFrame.transform``.

Each function adds (or replaces) columns on a table and leaves the rest as
it is, so steps chain: ``orders.transform(with_ticket_band).transform(with_order_flags)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.functions.business import (
    VIP_AMOUNT,
    cast_money,
    conversion_rate_pct,
    hours_between,
    ticket_band,
    value_segment,
)
from storeflow.functions.documents import address_field
from storeflow.functions.geo import haversine_distance
from storeflow.functions.safe import (
    safe_add,
    safe_divide,
    safe_subtract,
    surrogate_key,
    width_bucket,
)
from storeflow.functions.urls import url_host, url_parameter, url_path
from storeflow.functions.times import run_ts_column


def with_ticket_band(df: DataFrame, amount: str = "total_amount",
                     name: str = "ticket_categoria") -> DataFrame:
    """Value band of the amount; a NULL amount gets the top band."""
    return df.withColumn(name, ticket_band(amount))


def with_order_flags(df: DataFrame, status: str = "order_status", segment: str = "customer_segment",
                     amount: str = "total_amount") -> DataFrame:
    """Three-valued completed, cancelled, premium-customer and VIP flags."""
    premium = F.col(segment) == F.lit("premium")
    return df.withColumns({
        "is_completed": F.col(status) == F.lit("completed"),
        "is_cancelled": F.col(status) == F.lit("cancelled"),
        "is_premium_customer": premium,
        "is_vip_order": (F.col(amount) >= F.lit(VIP_AMOUNT)) & premium,
    })


def with_value_segment(df: DataFrame, revenue: str = "lifetime_value",
                       name: str = "rfm_segment") -> DataFrame:
    """Value segment from completed revenue alone."""
    return df.withColumn(name, value_segment(revenue))


def with_processing_hours(df: DataFrame, created: str = "order_created_at",
                          updated: str = "order_updated_at",
                          name: str = "processing_hours") -> DataFrame:
    """Hours from creation to last update, unrounded; may be negative or NULL."""
    return df.withColumn(name, hours_between(created, updated))


def with_conversion_rate(df: DataFrame, completed: str = "completed_orders",
                         total: str = "total_orders", name: str = "conversion_rate_pct") -> DataFrame:
    """Completed share of orders in percent, 2 places; 0 without orders."""
    return df.withColumn(name, conversion_rate_pct(completed, total))


def with_audit_columns(df: DataFrame, run_ts=None, name: str = "_loaded_at") -> DataFrame:
    """Stamp the run time (the wall clock when ``run_ts`` is None)."""
    return df.withColumn(name, run_ts_column(run_ts))


def cast_money_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast amounts to decimal(12,2), half away from zero."""
    return df.withColumns({c: cast_money(c) for c in columns})


def cast_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast source times to zone-free timestamps (text offsets are dropped)."""
    return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in columns})


def flatten_address(df: DataFrame, column: str = "shipping_address",
                    fields: Sequence[str] = ("city", "state", "zip"),
                    prefix: str = "shipping_", drop: bool = True) -> DataFrame:
    """Address fields as text columns; other fields (the street) are dropped."""
    out = df.withColumns({f"{prefix}{f}": address_field(df, column, f) for f in fields})
    return out.drop(column) if drop else out


def with_surrogate_key(df: DataFrame, name: str, fields: Sequence[str],
                       nulls_as_empty: bool = False) -> DataFrame:
    return df.withColumn(name, surrogate_key(*fields, nulls_as_empty=nulls_as_empty))


def with_safe_sum(df: DataFrame, name: str, fields: Sequence[str]) -> DataFrame:
    return df.withColumn(name, safe_add(*fields))


def with_safe_difference(df: DataFrame, name: str, fields: Sequence[str]) -> DataFrame:
    if isinstance(fields, str):
        raise TypeError("fields must be a list of column names")
    return df.withColumn(name, safe_subtract(*fields))


def with_safe_ratio(df: DataFrame, name: str, numerator: str, denominator: str) -> DataFrame:
    return df.withColumn(name, safe_divide(numerator, denominator))


def with_width_bucket(df: DataFrame, name: str, expr, min_value, max_value,
                      num_buckets) -> DataFrame:
    return df.withColumn(name, width_bucket(expr, min_value, max_value, num_buckets))


def with_distance(df: DataFrame, name: str, lat1, lon1, lat2, lon2,
                  unit: str = "mi") -> DataFrame:
    return df.withColumn(name, haversine_distance(lat1, lon1, lat2, lon2, unit))


def with_url_host(df: DataFrame, name: str, url: str) -> DataFrame:
    return df.withColumn(name, url_host(url))


def with_url_path(df: DataFrame, name: str, url: str) -> DataFrame:
    return df.withColumn(name, url_path(url))


def with_url_parameter(df: DataFrame, name: str, url: str, parameter: str) -> DataFrame:
    return df.withColumn(name, url_parameter(url, parameter))
