"""Data-quality checks.

Every check returns the violating rows (or values); an empty result means
the check passes.  Row-level checks are filters and run inside the scan;
only key, group and reference checks shuffle.  NULL passes value checks,
as a database CHECK constraint would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.common import as_of_ts


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null(df: DataFrame, cols, id_col: str = "id") -> DataFrame:
    """(id, column_name) for every NULL in the listed columns, in one scan."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (df.select(F.col(id_col).alias("id"), F.explode(flags).alias("column_name"))
            .where(F.col("column_name").isNotNull()))


def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def accepted_values(df: DataFrame, col, values) -> DataFrame:
    """Distinct values outside `values` (NULL passes), with row counts."""
    c = _c(col)
    return (df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def not_accepted_values(df: DataFrame, col, values) -> DataFrame:
    """Distinct forbidden values present, with row counts."""
    c = _c(col)
    return (df.where(c.isin(list(values))).groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def relationships(df: DataFrame, col: str, to: DataFrame, field: str,
                  from_condition=None, to_condition=None) -> DataFrame:
    """Rows whose non-NULL `col` has no match in `to[field]`."""
    child = df.where(F.col(col).isNotNull())
    if from_condition is not None:
        child = child.where(from_condition)
    parent = to if to_condition is None else to.where(to_condition)
    parent = parent.select(F.col(field).alias("_parent")).distinct()
    return child.join(parent, child[col] == parent["_parent"], "left_anti")


def accepted_range(df: DataFrame, col: str, lo=None, hi=None, inclusive: bool = True) -> DataFrame:
    """Rows whose value falls outside [lo, hi] (or (lo, hi)); NULL passes."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c < lo) if inclusive else (c <= lo))
    if hi is not None:
        bad = bad | ((c > hi) if inclusive else (c >= hi))
    return df.where(F.coalesce(bad, F.lit(False)))


def expression_is_true(df: DataFrame, expr) -> DataFrame:
    """Rows where the expression is false (NULL passes)."""
    e = F.expr(expr) if isinstance(expr, str) else expr
    return df.where(~F.coalesce(e, F.lit(True)))


def unique_combination(df: DataFrame, cols) -> DataFrame:
    """Column tuples seen more than once (NULL equals NULL), with counts."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


# Groups of rows that are compared by digest before any row is.
DIGEST_GROUPS = 4096


def _digest_groups(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`df` with each row's `_group`, and an order-free digest of every group."""
    # Hashes pass over nulls, so where they stand is hashed as well.
    nested = [f.name for f in df.schema if isinstance(f.dataType, (T.StructType, T.ArrayType))]
    values = [F.to_json(F.struct(c)) if c in nested else F.col(c) for c in df.columns]
    values += [F.col(c).isNull() for c in df.columns]
    grouped = df.withColumn("_group", F.pmod(F.xxhash64(*values), F.lit(DIGEST_GROUPS)))
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)"))
    return grouped, grouped.groupBy("_group").agg(
        F.struct(F.count(F.lit(1)), total(1), total(2)).alias("digest"))


def equality(a: DataFrame, b: DataFrame, cols) -> DataFrame:
    """Two-way set difference over `cols`, tagged with the side holding the row.

    Rows fall into groups by their hash, and only groups whose digests differ are
    compared row by row: equal tables shuffle a few thousand short rows each.
    """
    (a2, digests_a), (b2, digests_b) = (_digest_groups(t.select(*cols)) for t in (a, b))
    differ = (digests_a.withColumnRenamed("digest", "other").join(digests_b, "_group", "full")
              .where(~F.col("digest").eqNullSafe(F.col("other"))).select("_group"))
    # At most DIGEST_GROUPS numbers.
    a2, b2 = (t.join(F.broadcast(differ), "_group", "left_semi").select(*cols) for t in (a2, b2))
    return (a2.subtract(b2).withColumn("side", F.lit("a"))
            .unionByName(b2.subtract(a2).withColumn("side", F.lit("b")))
            .select("side", *cols))


def cardinality_equality(a: DataFrame, col: str, b: DataFrame, field: str) -> DataFrame:
    """(value, count) pairs present on one side only, tagged with the side."""
    ca = a.groupBy(F.col(col).alias(col)).agg(F.count(F.lit(1)).alias("occurrences"))
    cb = b.groupBy(F.col(field).alias(col)).agg(F.count(F.lit(1)).alias("occurrences"))
    return equality(ca, cb, [col, "occurrences"])


def _group_counts(a: DataFrame, b: DataFrame, group_by) -> DataFrame:
    ca = a.groupBy(*group_by).agg(F.count(F.lit(1)).alias("count_a"))
    cb = b.groupBy(*group_by).agg(F.count(F.lit(1)).alias("count_b"))
    cond = [ca[g].eqNullSafe(cb[g]) for g in group_by]
    joined = ca.join(cb, cond, "full")
    return joined.select(*[F.coalesce(ca[g], cb[g]).alias(g) for g in group_by],
                         F.coalesce("count_a", F.lit(0)).alias("count_a"),
                         F.coalesce("count_b", F.lit(0)).alias("count_b"))


def equal_rowcount(a: DataFrame, b: DataFrame, group_by) -> DataFrame:
    """Groups whose row counts differ; a group missing on one side counts 0."""
    return _group_counts(a, b, group_by).where(F.col("count_a") != F.col("count_b"))


def fewer_rows_than(a: DataFrame, b: DataFrame, group_by) -> DataFrame:
    """Groups where `a` does not have strictly fewer rows than `b`."""
    return _group_counts(a, b, group_by).where(F.col("count_a") >= F.col("count_b"))


def at_least_one(df: DataFrame, col: str, group_by) -> DataFrame:
    """Groups with no non-NULL value of `col`, with their row counts."""
    return (df.groupBy(*group_by)
            .agg(F.count(col).alias("_non_null"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("_non_null") == 0).drop("_non_null"))


def not_constant(df: DataFrame, col: str, group_by) -> DataFrame:
    """Groups whose non-NULL values of `col` are all one value."""
    return (df.groupBy(*group_by)
            .agg(F.count_distinct(col).alias("_n"), F.max(col).alias(col))
            .where(F.col("_n") == 1).drop("_n"))


def not_empty_string(df: DataFrame, col: str, trim: bool = True) -> DataFrame:
    c = F.trim(F.col(col)) if trim else F.col(col)
    return df.where(c == "")


def not_null_proportion(df: DataFrame, col: str, at_least: float, at_most: float = 1.0,
                        group_by=()) -> DataFrame:
    """Groups whose share of non-NULL `col` lies outside [at_least, at_most]."""
    g = df.groupBy(*group_by) if group_by else df.groupBy()
    out = g.agg(F.try_divide(F.count(col).cast("double"),
                             F.count(F.lit(1)).cast("double")).alias("proportion"))
    return out.where((F.col("proportion") < at_least) | (F.col("proportion") > at_most))


def recency(df: DataFrame, col: str, group_by=(), as_of=None,
            interval: dt.timedelta = dt.timedelta(days=1), ignore_time: bool = False) -> DataFrame:
    """Groups whose newest `col` is before `as_of - interval`; with `ignore_time` by their dates."""
    limit = as_of_ts(as_of) - F.make_dt_interval(F.lit(interval.days), F.lit(0), F.lit(0),
                                                  F.lit(interval.seconds))
    g = df.groupBy(*group_by) if group_by else df.groupBy()
    newest = F.col("newest")
    late = F.to_date(newest) < F.to_date(limit) if ignore_time else newest < limit
    return g.agg(F.max(col).alias("newest")).where(newest.isNull() | late)


def next_in_order(df: DataFrame, partition_by, order_by, value: str,
                  bucket: Column) -> DataFrame:
    """Add `_next`: `value` of the following row per partition in `order_by` order.

    Rows are first split into buckets (for example the day of a timestamp), so
    no task holds a whole partition; the last row of a bucket takes the first
    row of the next non-empty bucket, found on the small bucket-level table.
    `bucket` must be non-decreasing in the `order_by` order.
    """
    part = list(partition_by)
    order = list(order_by)
    df = df.withColumn("_b", bucket)
    w = Window.partitionBy(*part, "_b").orderBy(*order)
    df = df.withColumn("_next", F.lead(value).over(w))
    firsts = (df.groupBy(*part, "_b")
              .agg(F.min_by(F.col(value), F.struct(*order)).alias("_first")))
    wb = Window.partitionBy(*part).orderBy("_b")
    carry = firsts.select(*part, "_b", F.lead("_first").over(wb).alias("_carry"))
    cond = [df[c].eqNullSafe(carry[c]) for c in part] + [df["_b"] == carry["_b"]]
    out = df.join(carry, cond, "left").select(
        df["*"], carry["_carry"]).withColumn("_next", F.coalesce("_next", "_carry"))
    return out.drop("_carry", "_b")


def mutually_exclusive_ranges(df: DataFrame, lo: str, hi: str, partition_by, order_by=None,
                              gaps: str = "allowed", zero_length: bool = True) -> DataFrame:
    """Rows whose range is inverted or does not fit with the start of the next range.

    Adds `reason`: `inverted`; `overlap`, if the range runs past the next start, or meets it
    where gaps are `required`; `gap`, if it ends before the next start and gaps are
    `not_allowed`; `zero_length`, unless such ranges pass.
    The next range is found within day buckets of the range start, so one
    busy partition key never lands whole in a single task.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError(f"gaps must be allowed, not_allowed or required, not {gaps!r}")
    order = order_by or [lo]
    start, end, following = F.col(lo), F.col(hi), F.col("_next")
    found = [F.when(end < start, "inverted"),
             F.when((end >= following) if gaps == "required" else (end > following), "overlap")]
    if gaps == "not_allowed":
        found.append(F.when(end < following, "gap"))
    if not zero_length:
        found.append(F.when(end == start, "zero_length"))
    df = next_in_order(df, partition_by, order, lo, F.to_date(start))
    return df.withColumn("reason", F.explode(F.array_compact(F.array(*found)))).drop("_next")


def sequential_values(df: DataFrame, col: str, group_by, interval: int = 1, unit: str | None = None) -> DataFrame:
    """Rows (not first in group) whose value is not the previous value plus `interval`.

    For times, `unit` names what the interval counts: HOUR, DAY, MONTH and so on.
    """
    w = Window.partitionBy(*group_by).orderBy(col)
    previous = F.col("previous_value")
    expected = previous + interval if unit is None else F.timestamp_add(unit, F.lit(interval), previous)
    return (df.withColumn("previous_value", F.lag(col).over(w))
            .where(previous.isNotNull() & (F.col(col) != expected)))
