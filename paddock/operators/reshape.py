"""Reshaping and generic table helpers: pivot, unpivot, unions, spines, top values.

These are the table-level utilities an analyst reaches for around the
racing model.  All are built-in Spark operators; `pivot` uses conditional
aggregates so an absent value gives 0 rather than NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def slugify(value: str) -> str:
    """Lower-case, non-word characters to `_`, leading digit prefixed with `_`."""
    s = re.sub(r"[^a-z0-9_]+", "_", str(value).lower().replace(" ", "_").replace("-", "_"))
    return "_" + s if s[:1].isdigit() else s


def pivot(df: DataFrame, keys, column: str, values, agg: str = "sum", cmp: str = "=",
          then_value=1, else_value=0, prefix: str = "", suffix: str = "",
          quote_identifiers: bool = False) -> DataFrame:
    """One conditional aggregate column per value of `column`.

    `agg(case when column <cmp> value then then_value else else_value end)`,
    so a key without a value gets `else_value` (0 by default).
    """
    fn = getattr(F, agg)
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, ">": lambda a, b: a > b,
           "<": lambda a, b: a < b, ">=": lambda a, b: a >= b, "<=": lambda a, b: a <= b}
    cols = []
    for v in values:
        cond = ops[cmp](F.col(column), F.lit(v))
        name = f"{prefix}{v}{suffix}" if quote_identifiers else slugify(f"{prefix}{v}{suffix}")
        cols.append(fn(F.when(cond, then_value).otherwise(else_value)).alias(name))
    return df.groupBy(*keys).agg(*cols)


def unpivot(df: DataFrame, exclude, cast_to: str = "string", remove=(), field_name: str = "field_name",
            value_name: str = "value") -> DataFrame:
    """Columns to rows: one row per kept row and non-excluded column; NULLs kept."""
    exclude = list(exclude)
    values = [c for c in df.columns if c not in exclude and c not in set(remove)]
    src = df.select(*exclude, *[F.col(c).cast(cast_to).alias(c) for c in values])
    return src.unpivot(exclude, values, field_name, value_name)


def tables_like(names, pattern: str, exclude: str = "") -> list[str]:
    """Names that match an SQL LIKE pattern in any case, without those that match `exclude`."""
    def regex(like):
        return re.compile("".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in like), re.I | re.S)
    return [n for n in names if regex(pattern).fullmatch(n) and not regex(exclude).fullmatch(n)]


def union_tables(tables: dict, source_column: str = "_source_relation", include=None,
                 exclude=(), column_override=None, where: str | None = None) -> DataFrame:
    """Union over the superset of columns, with a column naming each row's table.

    A column's type is its type in the first table that has it; absent
    columns are NULL of that type.  `where` (SQL over a table's own columns) picks the
    rows of each table; `include` may come from `tables_like`.
    """
    names = [n for n in tables if (include is None or n in include) and n not in exclude]
    if where is not None:
        tables = {n: tables[n].where(where) for n in names}
    types, order = {}, []
    for n in names:
        for f in tables[n].schema.fields:
            key = f.name.lower()
            if key not in types:
                types[key] = (f.name, (column_override or {}).get(f.name, f.dataType))
                order.append(key)
    out = None
    for n in names:
        df = tables[n]
        have = {c.lower(): c for c in df.columns}
        cols = [F.lit(n).alias(source_column)]
        for key in order:
            name, typ = types[key]
            src = F.col(have[key]) if key in have else F.lit(None)
            cols.append(src.cast(typ).alias(name))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def generate_series(spark, upper_bound: int) -> DataFrame:
    """Integers 1 to `upper_bound` as `generated_number`."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def date_spine(df: DataFrame, start_col: Column, end_col: Column, name: str = "day", unit: str = "day") -> DataFrame:
    """One row per day, or other `unit` of time, from `start_col` to `end_col`, end excluded.

    The bounds are aggregates of `df` (e.g. min and max of a date column);
    the times are generated by `sequence` on the executors.  Units shorter than a day
    give times, others what the bounds are.
    """
    if unit in ("hour", "minute", "second"):
        start_col, end_col = start_col.cast("timestamp_ntz"), end_col.cast("timestamp_ntz")
    bounds = df.agg(start_col.alias("_s"), end_col.alias("_e"))
    return (bounds.where(F.col("_s") < F.col("_e"))
            .select(F.explode(F.sequence(F.col("_s"), F.col("_e"), F.expr(f"interval 1 {unit}"))).alias(name), "_e")
            .where(F.col(name) < F.col("_e")).drop("_e"))


def top_values(df: DataFrame, column: str, limit: int = 10) -> DataFrame:
    """Distinct non-NULL values, most frequent first, ties by value ascending."""
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .orderBy(F.col("occurrences").desc(), F.col("value").asc()).limit(limit))


def select_except(df: DataFrame, exclude=(), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but `exclude` (case-insensitive), optionally renamed."""
    ex = {e.lower() for e in exclude}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns
                       if c.lower() not in ex])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Every string value exactly '' becomes NULL; other values unchanged."""
    return df.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def bucketize(c, lo: float, hi: float, n: int) -> Column:
    """Equal-width bucket 1..n of [lo, hi); 0 below `lo`, n + 1 at or above `hi`."""
    c = F.col(c) if isinstance(c, str) else c
    inner = (F.floor((c - F.lit(lo)) / F.lit(hi - lo) * n) + 1).cast("int")
    return F.when(c.isNull(), None).when(c < lo, 0).when(c >= hi, n + 1).otherwise(inner)


def safe_add(*cols) -> Column:
    return sum((F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)) for c in cols),
               F.lit(0))


def safe_subtract(a, b) -> Column:
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))


def safe_divide(a, b) -> Column:
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.try_divide(a.cast("double"), F.when(b != 0, b).cast("double"))


EARTH_RADIUS_MILES = 3961.0
MILES_TO_KM = 1.60934


def haversine(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance with a 3961-mile radius; `km` multiplies by 1.60934."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    la1, lo1, la2, lo2 = (F.radians(c(x)) for x in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    d = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))
    return d * MILES_TO_KM if unit == "km" else d


def deduplicate(df: DataFrame, partition_by, order_by) -> DataFrame:
    """First row per key by `order_by` (Columns with direction)."""
    from pyspark.sql import Window
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")



# Reference SQL (DuckDB) for stored items per day pivoted by type.
DAILY_ITEM_TYPE_PIVOT_SQL = r"""
select created_at::date as day,
       count(*) filter (where item_type = 'race_entry') as race_entry,
       count(*) filter (where item_type = 'race_card') as race_card,
       count(*) filter (where item_type = 'race_result') as race_result,
       count(*) filter (where item_type = 'race_payout') as race_payout,
       count(*) filter (where item_type = 'hrn_speed_result') as hrn_speed_result,
       count(*) filter (where item_type = 'track_info') as track_info,
       count(*) filter (where item_type = 'news') as news
from raw_scraped_data group by 1
"""
