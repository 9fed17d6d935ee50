"""Data quality checks that return their violations as DataFrames.

Each check returns the offending rows (or groups) as a lazy DataFrame, so
violations stay distributed; only :func:`quality_report` reduces them to one
failure count per check. Checks take an optional ``where`` filter that is
applied to the input first; checks of two tables take ``where_b`` for the second
one. NULL handling follows the usual rules of such
checks: most let NULL pass, and grouped checks treat NULL keys as one group.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.operators.ordering import with_neighbours


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _filtered(df: DataFrame, where) -> DataFrame:
    return df if where is None else df.filter(where)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


# --------------------------------------------------------------------- row checks

def not_null(df: DataFrame, column: str, where=None) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return _filtered(df, where).filter(_q(column).isNull())


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                   inclusive: bool = True, where=None) -> DataFrame:
    """Rows outside the bounds (literals or columns); NULL passes."""
    c = _q(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < _lit(min_value)) if inclusive else (c <= _lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > _lit(max_value)) if inclusive else (c >= _lit(max_value)))
    return _filtered(df, where).filter(F.coalesce(bad, F.lit(False)))


def expression_is_true(df: DataFrame, expression: str | Column, column: str | None = None,
                       where=None) -> DataFrame:
    """Rows where the expression is FALSE; a NULL result passes.

    With ``column``, the expression text is appended to it, as in ``">= 1"``.
    """
    if column is not None:
        expression = F.expr(f"`{column}` {expression}")
    elif isinstance(expression, str):
        expression = F.expr(expression)
    return _filtered(df, where).filter(~F.coalesce(expression, F.lit(True)))


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True,
                     where=None) -> DataFrame:
    """Rows equal to '' (after trimming spaces when asked); NULL passes."""
    c = F.trim(_q(column)) if trim_whitespace else _q(column)
    return _filtered(df, where).filter(c == F.lit(""))


def relationships_where(df: DataFrame, column: str, to: DataFrame, field: str,
                        from_condition=None, to_condition=None) -> DataFrame:
    """Child rows whose non-NULL key has no parent, after filtering both sides.

    Planned as a left anti join; repeated orphans each count. Adaptive
    execution splits a skewed child partition.
    """
    child = _filtered(df, from_condition).filter(_q(column).isNotNull())
    parent = _filtered(to, to_condition).select(_q(field).alias("__parent_key"))
    return child.join(parent, _q(column) == F.col("__parent_key"), "left_anti")


# --------------------------------------------------------------- value checks

def unique(df: DataFrame, column: str, where=None) -> DataFrame:
    """Each non-NULL value that occurs more than once, with ``n_rows``."""
    return (_filtered(df, where).filter(_q(column).isNotNull())
            .groupBy(_q(column).alias(column)).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1))


def accepted_values(df: DataFrame, column: str, values: Sequence, where=None) -> DataFrame:
    """Each distinct non-NULL value outside ``values``, with ``n_rows``."""
    c = _q(column)
    return (_filtered(df, where).filter(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("n_rows")))


def not_accepted_values(df: DataFrame, column: str, values: Sequence, where=None) -> DataFrame:
    """Each distinct value that is in ``values`` (a banned list), with ``n_rows``."""
    c = _q(column)
    return (_filtered(df, where).filter(c.isin(list(values)))
            .groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("n_rows")))


def unique_combination_of_columns(df: DataFrame, columns: Sequence[str], where=None) -> DataFrame:
    """Each key tuple held by more than one row; NULLs group together."""
    return (_filtered(df, where).groupBy(*[_q(c).alias(c) for c in columns])
            .agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1))


# ------------------------------------------------------------- grouped checks

def _groups(group_by: Sequence[str]) -> list[Column]:
    return [_q(g).alias(g) for g in group_by]


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = (),
                 where=None, count_name: str = "n_values") -> DataFrame:
    """Groups (or the whole table) without any non-NULL value of ``column``.

    Every group is checked. Ungrouped, an empty table fails.
    """
    counted = (_filtered(df, where).groupBy(*_groups(group_by))
               .agg(F.count(_q(column)).alias(count_name)))
    return counted.filter(F.col(count_name) == 0)


def not_constant(df: DataFrame, column: str, group_by: Sequence[str] = (),
                 where=None) -> DataFrame:
    """Groups whose non-NULL values of ``column`` have exactly one distinct value.

    The single value is returned under the column's name. All-NULL groups pass.
    """
    counted = (_filtered(df, where).groupBy(*_groups(group_by))
               .agg(F.count_distinct(_q(column)).alias("__distinct"),
                    F.min(_q(column)).alias(column)))
    return counted.filter(F.col("__distinct") == 1).drop("__distinct")


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        group_by: Sequence[str] = (), where=None,
                        share_name: str = "share", rows_name: str = "n_rows") -> DataFrame:
    """Groups whose non-NULL share lies outside ``[at_least, at_most]``."""
    counted = (_filtered(df, where).groupBy(*_groups(group_by))
               .agg(F.count(_q(column)).alias("__filled"), F.count(F.lit(1)).alias(rows_name)))
    share = F.try_divide(F.col("__filled").cast("double"), F.col(rows_name).cast("double"))
    out = counted.select(*[F.col(g) for g in group_by], share.alias(share_name), F.col(rows_name))
    return out.filter((F.col(share_name) < at_least) | (F.col(share_name) > at_most))


def recency(df: DataFrame, field: str, datepart: str, interval: int,
            as_of: Column | None = None, group_by: Sequence[str] = (),
            ignore_time_component: bool = False, where=None) -> DataFrame:
    """Groups whose latest ``field`` is strictly before ``as_of`` minus the interval.

    Returns ``most_recent`` and ``threshold``. Groups with only NULL times pass.
    ``as_of`` is a column (for example a zone-free timestamp literal); by
    default it is the local wall-clock time at query start.
    """
    if as_of is None:
        as_of = F.localtimestamp()
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), as_of)
    latest = F.max(_q(field))
    if ignore_time_component:
        threshold = F.to_date(threshold)
        latest = F.to_date(latest)
    out = (_filtered(df, where).groupBy(*_groups(group_by))
           .agg(latest.alias("most_recent"))
           .withColumn("threshold", threshold))
    return out.filter(F.col("most_recent") < F.col("threshold"))


# -------------------------------------------------------- two-table checks

def _side_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str],
                 name_a: str, name_b: str) -> DataFrame:
    """Row counts of two tables per group, in one scan of each and one aggregate.

    A group missing from one side counts 0 there; NULL keys match each other.
    """
    tag = "__side"
    sa = a.select(*_groups(group_by), F.lit(1).alias(tag))
    sb = b.select(*_groups(group_by), F.lit(2).alias(tag))
    return (sa.unionByName(sb).groupBy(*[F.col(g) for g in group_by])
            .agg(F.count_if(F.col(tag) == 1).alias(name_a),
                 F.count_if(F.col(tag) == 2).alias(name_b)))


def row_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str] = (),
               name_a: str = "rows_a", name_b: str = "rows_b", where=None, where_b=None) -> DataFrame:
    """Counts of both tables (per group) with ``failures = |a - b|``, equal or not."""
    counts = _side_counts(_filtered(a, where), _filtered(b, where_b), group_by, name_a, name_b)
    return counts.withColumn("failures", F.abs(F.col(name_a) - F.col(name_b)))


def equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str] = (),
                   name_a: str = "rows_a", name_b: str = "rows_b", where=None, where_b=None) -> DataFrame:
    """The rows of :func:`row_counts` whose counts differ."""
    return row_counts(a, b, group_by, name_a, name_b, where, where_b).where("failures <> 0")


def row_excess(a: DataFrame, b: DataFrame, group_by: Sequence[str] = (),
               name_a: str = "rows_a", name_b: str = "rows_b", where=None, where_b=None) -> DataFrame:
    """Counts with ``failures``: 0 when a < b, 1 when equal, else a - b."""
    counts = _side_counts(_filtered(a, where), _filtered(b, where_b), group_by, name_a, name_b)
    ca, cb = F.col(name_a), F.col(name_b)
    failures = F.when(ca < cb, F.lit(0)).when(ca == cb, F.lit(1)).otherwise(ca - cb)
    return counts.withColumn("failures", failures.cast("bigint"))


def fewer_rows_than(a: DataFrame, b: DataFrame, group_by: Sequence[str] = (),
                    name_a: str = "rows_a", name_b: str = "rows_b", where=None, where_b=None) -> DataFrame:
    """The rows of :func:`row_excess` where ``a`` has not fewer rows than ``b``."""
    return row_excess(a, b, group_by, name_a, name_b, where, where_b).where("failures <> 0")


def cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str, where=None,
                         where_b=None) -> DataFrame:
    """(value, num_rows) pairs of the two frequency tables found on one side only.

    Both tables are read once and counted together.
    """
    sides = _filtered(a, where).select(_q(column).alias(column), F.lit(1).alias("__side")).unionByName(
        _filtered(b, where_b).select(_q(field).alias(column), F.lit(2).alias("__side")))
    counts = sides.groupBy(_q(column)).agg(F.count_if(F.col("__side") == 1).alias("__a"),
                                           F.count_if(F.col("__side") == 2).alias("__b"))
    found = F.explode(F.array(F.struct(F.lit("a_minus_b").alias("which_diff"), F.col("__a").alias("num_rows")),
                              F.struct(F.lit("b_minus_a").alias("which_diff"), F.col("__b").alias("num_rows"))))
    return (counts.where("__a <> __b").select(_q(column), found.alias("__found")).where("__found.num_rows > 0")
            .select("__found.which_diff", _q(column), "__found.num_rows"))


def equality(a: DataFrame, b: DataFrame, compare_columns: Sequence[str] | None = None,
             exclude_columns: Sequence[str] | None = None,
             precision: int | None = None, where=None, where_b=None) -> DataFrame:
    """Distinct rows found on one side only, tagged ``which_diff``.

    Both tables are read once and grouped together; NULL equals NULL.

    ``precision`` rounds float and decimal columns before comparing (0 means
    no rounding). Map columns are compared through their sorted entries.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        drop = {c.lower() for c in (exclude_columns or [])}
        cols = [c for c in a.columns if c.lower() not in drop]
        other = [c for c in b.columns if c.lower() not in drop]
        if {c.lower() for c in cols} != {c.lower() for c in other}:
            raise ValueError("the two tables have different columns; pass compare_columns")

    def prepared(df: DataFrame) -> DataFrame:
        types = {f.name.lower(): f.dataType for f in df.schema.fields}
        out = []
        for c in cols:
            dt = types[c.lower()]
            col = _q(c)
            if precision and isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
                col = F.round(col, precision)
            elif isinstance(dt, T.MapType):
                col = F.array_sort(F.map_entries(col))
            out.append(col.alias(c))
        return df.select(*out)

    both = prepared(_filtered(a, where)).withColumn("__side", F.lit("a_minus_b")).unionByName(
        prepared(_filtered(b, where_b)).withColumn("__side", F.lit("b_minus_a")))
    return (both.groupBy(*[_q(c) for c in cols]).agg(F.min("__side").alias("which_diff"), F.max("__side").alias("__last"))
            .where("which_diff = __last").select("which_diff", *[_q(c) for c in cols]))


# ------------------------------------------------------------- ordered checks

def sequential_values(df: DataFrame, column: str, interval: int = 1,
                      datepart: str | None = None, group_by: Sequence[str] = (),
                      order_by: Sequence[str] = (), where=None,
                      spread_groups: bool | None = None) -> DataFrame:
    """Rows that are not their predecessor plus the step (gaps and repeats fail).

    Rows are ordered by ``column`` then ``order_by`` within each group; the
    first row and NULLs pass. Adds ``previous_<column>``.

    Ungrouped (and with ``spread_groups``), the predecessor is found with
    :func:`with_neighbours`, which never puts a whole table or group into one
    task; otherwise a window per group is used.
    """
    prev = f"previous_{column}"
    rows = _filtered(df, where)
    order = [_q(column).asc_nulls_last(), *[_q(o).asc() for o in order_by]]
    if spread_groups or (spread_groups is None and not group_by):
        with_prev = with_neighbours(rows, list(group_by), order, previous={prev: column})
    else:
        w = Window.partitionBy(*[_q(g) for g in group_by]).orderBy(*order)
        with_prev = rows.withColumn(prev, F.lag(_q(column)).over(w))
    if datepart:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), F.col(prev))
    else:
        expected = F.col(prev) + F.lit(interval)
    return with_prev.filter(F.col(prev).isNotNull() & (_q(column) != expected))


def mutually_exclusive_ranges(df: DataFrame, lower: str | Column, upper: str | Column,
                              partition_by: Sequence[str] = (), gaps: str = "allowed",
                              zero_length_range_allowed: bool = False,
                              tie_breakers: Sequence[str] = (),
                              spread_groups: bool | None = None, where=None) -> DataFrame:
    """Ranges that are empty or reversed, or that overlap (or touch/gap) the next one.

    Within each partition, rows are ordered by lower bound (NULL last), upper
    bound and ``tie_breakers``. ``lower_ok`` is lower < upper (or <= when zero
    length is allowed). ``next_ok`` compares upper with the next lower: <= for
    ``gaps='allowed'``, = for ``'not_allowed'`` and < for ``'required'``; the
    last row passes it. NULL bounds fail. Rows failing either rule are returned
    with both flags. Ungrouped (and with ``spread_groups``) the next row is
    found without funnelling a group into one task.
    """
    lo = _q(lower) if isinstance(lower, str) else lower
    hi = _q(upper) if isinstance(upper, str) else upper
    cmp_next = {"allowed": operator.le, "not_allowed": operator.eq,
                "required": operator.lt}[gaps]
    cmp_self = operator.le if zero_length_range_allowed else operator.lt
    bounded = _filtered(df, where).select("*", lo.alias("__lo"), hi.alias("__hi"))
    order = [F.col("__lo").asc_nulls_last(), F.col("__hi").asc_nulls_last(),
             *[_q(t).asc() for t in tie_breakers]]
    if spread_groups or (spread_groups is None and not partition_by):
        linked = with_neighbours(bounded, list(partition_by), order,
                                 following={"__next_lo": "__lo"}, has_next="__has_next")
    else:
        w = Window.partitionBy(*[_q(p) for p in partition_by]).orderBy(*order)
        linked = bounded.select("*", F.lead("__lo").over(w).alias("__next_lo"),
                                F.lead(F.lit(1)).over(w).isNotNull().alias("__has_next"))
    lower_ok = F.coalesce(cmp_self(F.col("__lo"), F.col("__hi")), F.lit(False))
    next_ok = F.when(~F.col("__has_next"), F.lit(True)).otherwise(
        F.coalesce(cmp_next(F.col("__hi"), F.col("__next_lo")), F.lit(False)))
    flagged = linked.select(*[F.col(f"`{c}`") for c in df.columns],
                            lower_ok.alias("lower_ok"), next_ok.alias("next_ok"))
    return flagged.filter(~F.col("lower_ok") | ~F.col("next_ok"))


# ------------------------------------------------------------- schema checks

def columns_match(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Expected columns that are missing and present columns that are unexpected.

    Names are compared ignoring case. The comparison reads only the schema.
    """
    have = {c.lower(): c for c in df.columns}
    want = {c.lower(): c for c in expected}
    rows = [(want[k], "missing") for k in want if k not in have]
    rows += [(have[k], "unexpected") for k in have if k not in want]
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("problem", T.StringType())])
    return df.sparkSession.createDataFrame(rows, schema)


# ------------------------------------------------------------------- reports

_THRESHOLD = re.compile(r"^\s*(==|=|!=|<>|>=|<=|>|<)\s*(-?\d+(\.\d+)?)\s*$")
_OPS = {"=": operator.eq, "==": operator.eq, "!=": operator.ne, "<>": operator.ne,
        ">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}


def _threshold(expr: str, failures: Column) -> Column:
    m = _THRESHOLD.match(expr)
    if not m:
        raise ValueError(f"bad threshold {expr!r}")
    return _OPS[m.group(1)](failures, F.lit(float(m.group(2))))


@dataclass
class CheckSpec:
    """One named check in a report.

    ``failures`` is either a one-row DataFrame with a ``failures`` column or
    an aggregate Column over ``base`` (row-level checks on the same ``base``
    are fused into a single aggregation pass).
    """

    model: str
    check: str
    column_name: str | None
    base: DataFrame | None = None
    row_failures: Column | None = None
    failures_df: DataFrame | None = None
    severity: str = "error"
    warn_if: str = "!=0"
    error_if: str = "!=0"
    extra: dict = field(default_factory=dict)


def count_rows(violations: DataFrame) -> DataFrame:
    """Failure count of a violations frame: its number of rows."""
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def not_null_spec(model: str, df: DataFrame, column: str) -> CheckSpec:
    return CheckSpec(model, "not_null", column, base=df,
                     row_failures=F.count_if(_q(column).isNull()))


def unique_spec(model: str, df: DataFrame, column: str) -> CheckSpec:
    return CheckSpec(model, "unique", column, failures_df=count_rows(unique(df, column)))


def accepted_values_spec(model: str, df: DataFrame, column: str, values: Sequence) -> CheckSpec:
    c = _q(column)
    outside = F.when(c.isNotNull() & ~c.isin(list(values)), c)
    return CheckSpec(model, "accepted_values", column, base=df,
                     row_failures=F.count_distinct(outside))


def quality_report(specs: Sequence[CheckSpec]) -> DataFrame:
    """One row per check: model, check, column_name, failures and status.

    Row-level checks over the same table run as one aggregation; the others
    contribute one small aggregate each. Status is 'pass', or the severity
    ('warn'/'error') whose threshold the failure count meets.
    """
    pieces: list[DataFrame] = []
    fused: dict[int, list[tuple[int, CheckSpec]]] = {}
    for i, spec in enumerate(specs):
        if spec.row_failures is not None:
            fused.setdefault(id(spec.base), []).append((i, spec))
        else:
            pieces.append(spec.failures_df.select(F.lit(i).alias("__order"),
                                                  F.col("failures").cast("bigint")))
    for group in fused.values():
        base = group[0][1].base
        agg = base.agg(*[s.row_failures.cast("bigint").alias(f"f{i}") for i, s in group])
        stack = ", ".join(f"{i}, f{i}" for i, _ in group)
        pieces.append(agg.selectExpr(f"stack({len(group)}, {stack}) as (__order, failures)"))
    failures = pieces[0]
    for p in pieces[1:]:
        failures = failures.unionByName(p)
    meta = [(i, s.model, s.check, s.column_name, s.severity, s.warn_if, s.error_if)
            for i, s in enumerate(specs)]
    meta_schema = ("__order int, model string, check string, column_name string, "
                   "severity string, warn_if string, error_if string")
    labels = failures.sparkSession.createDataFrame(meta, meta_schema)
    joined = F.broadcast(labels).join(failures, "__order", "left")
    f = F.col("failures")
    status = F.lit("pass")
    for i, s in enumerate(specs):
        is_error = s.severity == "error"
        err = _threshold(s.error_if, f) if is_error else F.lit(False)
        warn = _threshold(s.warn_if, f)
        status = F.when((F.col("__order") == i) & err, F.lit("error")).when(
            (F.col("__order") == i) & warn, F.lit("warn")).otherwise(status)
    return (joined.select("__order", "model", "check", "column_name", f.alias("failures"),
                          status.alias("status"))
            .orderBy("__order").drop("__order"))
