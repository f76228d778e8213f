"""Small building blocks shared by the table operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Clock used when a job is not given one: the end of the stored data's span.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def as_of_ts(as_of=None) -> Column:
    """`as_of` (datetime, date or ISO text) as a `timestamp_ntz` literal."""
    value = as_of if as_of is not None else DEFAULT_AS_OF
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_date(as_of=None) -> Column:
    return F.to_date(as_of_ts(as_of))


def latest_per_key(df: DataFrame, keys, order_desc) -> DataFrame:
    """Keep one row per key: the first by the given columns, descending.

    Planned as a window with a group limit, so each map task already drops
    all but its top row per key before the shuffle.  NULL key values form
    their own group.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_desc])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def lookup_key(df: DataFrame, name_col: str, dim: DataFrame, dim_name: str, dim_key: str,
               out: str) -> DataFrame:
    """Add `out`: the dimension key of `name_col`, NULL when the name is absent.

    The dimension is unique on its name, so the left join never multiplies
    rows.  Spark broadcasts it when its measured size is small and falls back
    to a shuffle join otherwise.
    """
    right = dim.select(F.col(dim_name).alias("_lk_name"), F.col(dim_key).alias(out))
    return (df.join(right, df[name_col] == right["_lk_name"], "left").drop("_lk_name"))


def with_activity(df: DataFrame, last_seen_col: str, as_of=None) -> DataFrame:
    """`is_active`: last seen within 365 days before `as_of` (NULL gives false)."""
    cond = F.col(last_seen_col) >= F.date_sub(as_of_date(as_of), 365)
    return df.withColumn("is_active", F.coalesce(cond, F.lit(False)))


def union_all(dfs) -> DataFrame:
    """Union by name, pairing inputs level by level.

    A left-deep chain of n unions re-analyses its growing plan n times; the
    balanced pairing analyses each branch only about log n times.
    """
    dfs = list(dfs)
    while len(dfs) > 1:
        dfs = [dfs[i].unionByName(dfs[i + 1]) if i + 1 < len(dfs) else dfs[i]
               for i in range(0, len(dfs), 2)]
    return dfs[0]
