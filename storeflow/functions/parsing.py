"""Parsing of exported text values: Brazilian and plain amounts, several
time layouts, and status spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount layouts: Brazilian '1.234,56' (dot thousands, comma decimals) and plain '1234.56'.
BRAZILIAN_AMOUNT = r"^-?[0-9]{1,3}(\.[0-9]{3})*,[0-9]+$|^-?[0-9]+,[0-9]+$"
PLAIN_AMOUNT = r"^-?[0-9]+(\.[0-9]+)?$"

# Time layouts: 'YYYY-MM-DD HH:MM:SS', ISO 'YYYY-MM-DDTHH:MM:SS±HH:MM', 'DD/MM/YYYY HH:MM'.
SQL_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
ISO_OFFSET_TIME = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)"
                   r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
DAY_FIRST_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"

# Status spellings folded onto the business's spelling after trimming and lower-casing.
STATUS_SYNONYMS = {"canceled": "cancelled"}


def parse_amount(text: Column | str, scale_type: str = "decimal(12,2)") -> Column:
    """Amount text to decimal, half away from zero; other text gives NULL."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    brazilian = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    value = (F.when(t.rlike(PLAIN_AMOUNT), t)
             .when(t.rlike(BRAZILIAN_AMOUNT), brazilian))
    return value.try_cast(scale_type)


def _make(text: Column, pattern: str, order: tuple[int, int, int, int, int, int | None]) -> Column:
    *parts, second = [F.regexp_extract(text, pattern, g) if g else F.lit("0") for g in order]
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(
        *[part.cast("int") for part in parts], second.cast("decimal(16,6)")))


def parse_local_time(text: Column | str) -> Column:
    """Time text in one of the export layouts to a zone-free timestamp.

    An ISO value's offset is dropped (the wall-clock time is kept, with fractions of a second). Text in
    any other layout, or naming an impossible date, gives NULL.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.coalesce(
        _make(t, SQL_TIME, (1, 2, 3, 4, 5, 6)),
        _make(t, ISO_OFFSET_TIME, (1, 2, 3, 4, 5, 6)),
        _make(t, DAY_FIRST_TIME, (3, 2, 1, 4, 5, None)))


def normalise_status(status: Column | str) -> Column:
    """Status trimmed and lower-cased, with synonyms folded."""
    s = F.lower(F.trim(F.col(status) if isinstance(status, str) else status))
    for alias, canonical in STATUS_SYNONYMS.items():
        s = F.when(s == F.lit(alias), F.lit(canonical)).otherwise(s)
    return s
