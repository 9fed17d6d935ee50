"""Access to nested document fields whatever form the landing gave them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def address_field(raw: DataFrame, column: str, key: str) -> Column:
    """Text of one address field, whatever form the address takes.

    Works for a struct, a map and JSON text; a missing key gives NULL.
    """
    if column not in raw.columns:
        return F.lit(None).cast("string")
    dtype = raw.schema[column].dataType
    if isinstance(dtype, T.StructType):
        if key not in dtype.fieldNames():
            return F.lit(None).cast("string")
        return F.col(column)[key].cast("string")
    if isinstance(dtype, T.MapType):
        return F.col(column)[key].cast("string")
    return F.get_json_object(F.col(column).cast("string"), f"$.{key}")
