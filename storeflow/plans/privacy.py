"""Copies of the shop's tables in which people appear under pseudonyms only."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.sources import tables
from storeflow.sources.collections import read_table
from storeflow.workspace import run_folder

SECRET_VARIABLE = "PSEUDONYM_SECRET"
BLOCK_BYTES = 64

# Per table, the columns with personal data and what kind each one holds.
PERSONAL_COLUMNS = {
    "order_docs": {"customer_id": "id", "customer_name": "name", "customer_email": "email"},
    "customer_docs": {"customer_id": "id", "name": "name", "email": "email", "phone": "phone"},
    "web_hits": {"customer_id": "id"},
    "segment_history": {"customer_id": "id"},
}


def pseudonyms(spark: SparkSession, secret: bytes):
    """A function from (column, kind) to its pseudonym: HMAC-SHA256 under ``secret``, cut to 128 bits.

    Equal values of a kind get equal pseudonyms, and without the secret none can be
    worked out from a guess. The key is read from a one-row table, not written into
    the expression, so that it appears in no query plan or event log.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK_BYTES else secret).ljust(BLOCK_BYTES, b"\0")
    pads = spark.createDataFrame(
        [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner_pad binary, outer_pad binary")
    inner, outer = pads.select("inner_pad").scalar(), pads.select("outer_pad").scalar()

    def pseudonym(column: str, kind: str) -> Column:
        message = F.concat(F.lit(f"{kind}:"), F.col(column)).cast("binary")
        first = F.unhex(F.sha2(F.concat(inner, message), 256))
        return F.left(F.sha2(F.concat(outer, first), 256), F.lit(32))
    return pseudonym


def pseudonymise(df: DataFrame, columns: dict[str, str], pseudonym) -> DataFrame:
    """``df`` with pseudonyms in ``columns`` and no street in its shipping address.

    Every row and all other columns stay as they are, and NULL stays NULL.
    """
    changed = {name: pseudonym(name, kind) for name, kind in columns.items()}
    if "shipping_address" in df.columns:
        changed["shipping_address"] = F.col("shipping_address").withField("street", F.lit(None).cast("string"))
    return df.withColumns(changed)


def pseudonymised_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of the four tables that name customers and return that of the orders.

    The secret comes from the environment variable ``PSEUDONYM_SECRET``. Without it
    the run draws one and forgets it, so that its pseudonyms match no other run's.
    """
    secret = os.environ.get(SECRET_VARIABLE, "").encode() or secrets.token_bytes(32)
    pseudonym, root = pseudonyms(spark, secret), run_folder(spark, "pseudonymised")
    for name, columns in PERSONAL_COLUMNS.items():
        tables.publish_table(pseudonymise(read_table(spark, data_dir, name), columns, pseudonym), root, name)
    return tables.read_published(spark, root, "order_docs")
