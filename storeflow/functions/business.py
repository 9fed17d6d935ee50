"""Business rules of the order model as column expressions.

The labels are output data and stay as the business uses them: value bands
``baixo``/``medio``/``alto``/``premium`` (low, medium, high, premium) and
value segments ``champion``/``loyal``/``potential``/``new``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"

# Order statuses accepted by the staging checks, in the business's spelling.
ORDER_STATUSES = ["pending", "processing", "completed", "cancelled", "refunded"]

# Value bands: upper bounds (exclusive) of baixo, medio and alto; above is premium.
TICKET_BANDS = [(100, "baixo"), (500, "medio"), (2000, "alto")]
TICKET_TOP = "premium"

# Value segments: lower bounds (inclusive) on completed revenue; below is new.
VALUE_SEGMENTS = [(3000, "champion"), (1000, "loyal"), (300, "potential")]
VALUE_SEGMENT_BASE = "new"

# An order is VIP from this amount on, when its customer is premium.
VIP_AMOUNT = 1000


def cast_money(col: Column | str) -> Column:
    """Money as decimal(12,2), rounded half away from zero.

    Spark converts a double through its shortest decimal text, so 99.995
    becomes 100.00. Under ANSI mode an amount too large for 12 digits fails
    the job instead of silently turning NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def ticket_band(amount: Column | str, bands=TICKET_BANDS, top: str = TICKET_TOP) -> Column:
    """Value band of an amount. A NULL amount falls through to the top band."""
    a = F.col(amount) if isinstance(amount, str) else amount
    expr = None
    for bound, label in bands:
        cond = a < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))


def value_segment(revenue: Column | str, segments=VALUE_SEGMENTS,
                  base: str = VALUE_SEGMENT_BASE) -> Column:
    """Value segment from completed revenue only (NULL revenue counts as 0)."""
    r = F.coalesce(F.col(revenue) if isinstance(revenue, str) else revenue, F.lit(0))
    expr = None
    for bound, label in segments:
        cond = r >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(base))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``, unrounded, as double.

    Zone-free timestamps are subtracted as an interval, so the result does
    not depend on the session time zone or daylight-saving shifts.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = (e - s).cast("decimal(24,6)") * F.lit(1000000)
    return micros.cast("double") / F.lit(3600000000.0)


def conversion_rate_pct(completed: Column | str, total: Column | str) -> Column:
    """Completed share of orders in percent, 2 places half up; 0 with no orders."""
    c = F.col(completed) if isinstance(completed, str) else completed
    t = F.col(total) if isinstance(total, str) else total
    rate = F.round(c.cast("decimal(20,0)") * F.lit(100) / t, 2)
    return F.when(t == 0, F.lit(0)).otherwise(rate).cast("decimal(5,2)")
