"""NULL-tolerant arithmetic, surrogate keys and histogram buckets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for NULL inside a surrogate key.
SURROGATE_NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_add(*fields) -> Column:
    """Row-wise sum treating NULL as 0; all-NULL gives 0."""
    if not fields:
        raise ValueError("safe_add needs at least one field")
    return reduce(lambda a, b: a + b, [F.coalesce(_c(f), F.lit(0)) for f in fields])


def safe_subtract(*fields) -> Column:
    """First field minus the rest, treating NULL as 0."""
    if len(fields) < 2:
        raise ValueError("safe_subtract needs at least two fields")
    return reduce(lambda a, b: a - b, [F.coalesce(_c(f), F.lit(0)) for f in fields])


def safe_divide(numerator, denominator) -> Column:
    """True division that is NULL when the denominator is 0 or a side is NULL."""
    return F.try_divide(_c(numerator), _c(denominator))


def surrogate_key(*fields, nulls_as_empty: bool = False) -> Column:
    """MD5 hex of the fields as text joined with '-'.

    NULL becomes a fixed token (or '' with ``nulls_as_empty``) so that NULLs
    in different places give different keys.
    """
    token = F.lit("" if nulls_as_empty else SURROGATE_NULL_TOKEN)
    parts = [F.coalesce(_c(f).cast("string"), token) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def width_bucket(value, min_value, max_value, num_buckets) -> Column:
    """Equal-width bucket: 0 below the range, N+1 at or above its top."""
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)
    return F.width_bucket(_c(value), lit(min_value), lit(max_value), lit(num_buckets))
