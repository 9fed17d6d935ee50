"""Documents from the text dump of a document store.

Each line of a dump is one JSON object. Its values may be wrapped with their
type, as in ``{"$date": "2024-03-01T12:00:00Z"}`` or ``{"$numberInt": "3"}``.
Every value is first read as text and then typed by a schema; a line that does
not fit is set aside whole, so that no value is lost without notice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.functions.times import run_ts_column

# A value with its type wrapper. Quotes inside JSON text are escaped, so this
# never matches there. A date may hold a wrapped number in turn.
WRAPPED = (r'\{\s*"\$(?:oid|date|numberInt|numberLong|numberDouble|numberDecimal)"\s*:'
           r'\s*("[^"\\]*"|[-+.\w]+)\s*\}')
NUMBER = r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$"
MILLISECONDS = r"^-?\d+$"
WITH_ZONE = r"(Z|[-+]\d\d:?\d\d)$"
UNREADABLE = "__unreadable"


def _as_text(kind: T.DataType) -> T.DataType:
    """The same nesting with text in place of all other values."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_as_text(kind.elementType))
    return T.StringType()


def _instant(text: Column) -> Column:
    zoned = F.when(text.rlike(WITH_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(MILLISECONDS), F.timestamp_millis(text.try_cast("long"))).otherwise(
        zoned.try_cast("timestamp"))


def _typed(value: Column, kind: T.DataType) -> tuple[Column, Column]:
    """Text values as ``kind``, and whether they fit. A missing value fits and is NULL."""
    if isinstance(kind, T.StructType):
        fields = {f.name: _typed(value[f.name], f.dataType) for f in kind.fields}
        fits = F.lit(True)
        for _, fit in fields.values():
            fits = fits & fit
        return F.when(value.isNotNull(), F.struct(*[out.alias(name) for name, (out, _) in fields.items()])), fits
    if isinstance(kind, T.ArrayType):
        return (F.transform(value, lambda part: _typed(part, kind.elementType)[0]),
                F.coalesce(F.forall(value, lambda part: _typed(part, kind.elementType)[1]), F.lit(True)))
    if isinstance(kind, T.StringType):
        return value, F.lit(True)
    if isinstance(kind, T.NumericType):
        number = F.when(value.rlike(NUMBER), value.try_cast("double"))
        out = number.try_cast(kind)
        return out, value.isNull() | F.coalesce(out == number, F.lit(False))
    out = _instant(value)
    if isinstance(kind, T.TimestampNTZType):
        # The clock time in UTC, whatever the session's time zone is.
        out = F.lit("1970-01-01").cast("timestamp_ntz") + F.unix_micros(out) * F.expr("INTERVAL '0.000001' SECOND")
    return out, value.isNull() | out.isNotNull()


def _parse(lines: DataFrame, schema: T.StructType, run_ts, text_col: str) -> tuple[DataFrame, list[Column]]:
    """All columns of ``lines`` with ``__fits``, and the columns of the typed documents."""
    text_schema = _as_text(schema).add(UNREADABLE, T.StringType())
    # Twice, since a wrapped date may hold a wrapped number.
    plain = F.regexp_replace(F.regexp_replace(text_col, WRAPPED, "$1"), WRAPPED, "$1")
    read = lines.select(
        "*", F.from_json(plain, text_schema, {"columnNameOfCorruptRecord": UNREADABLE}).alias("__text"),
        # In brackets, text after the object is an error or a second element.
        F.try_parse_json(F.concat(F.lit("["), text_col, F.lit("]"))).alias("__parsed"))
    document, fits = _typed(F.col("__text"), schema)
    alone = (F.startswith(F.schema_of_variant("__parsed"), F.lit("ARRAY<OBJECT<"))
             & F.try_variant_get("__parsed", "$[1]", "variant").isNull())
    fits = F.coalesce(alone, F.lit(False)) & F.col(f"__text.{UNREADABLE}").isNull() & fits
    parsed = read.select(*lines.columns, document.alias("__document"), fits.alias("__fits"))
    columns = [F.col(f"__document.{name}") for name in schema.names]
    if run_ts is not None and "_extracted_at" in schema.names:
        at = schema.names.index("_extracted_at")
        columns[at] = F.coalesce(columns[at], run_ts).alias("_extracted_at")
    return parsed, columns


def parse_documents(lines: DataFrame, schema: T.StructType, run_ts=None,
                    text_col: str = "doc", keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split the lines of a dump into typed documents and unreadable lines.

    Documents have the columns of ``schema``, after those of ``lines`` that ``keep``
    names; ``_extracted_at`` is ``run_ts`` where a document has none. Missing keys and JSON null give NULL, unknown
    keys are ignored, and repeated lines stay. A line that is not a complete
    JSON object, or has other text where a number or time belongs, is among the
    second result's rows, which keep all columns of ``lines``.
    """
    parsed, columns = _parse(lines, schema, run_ts_column(run_ts), text_col)
    return parsed.where("__fits").select(*keep, *columns), parsed.where("not __fits").select(*lines.columns)


def parse_all_documents(lines: DataFrame, schema: T.StructType, text_col: str = "doc") -> DataFrame:
    """Typed documents of a dump in which every line must fit; reading fails at one that does not."""
    parsed, columns = _parse(lines, schema, None, text_col)
    message = F.concat(F.lit("line does not fit the schema: "), F.substring(text_col, 1, 200))
    return parsed.where(F.when(F.col("__fits"), True).otherwise(F.raise_error(message).cast("boolean"))).select(*columns)
